"""Edge-case test tables. All data is synthetic, and malformed values are intentional."""

from __future__ import annotations

import random
from datetime import date

from stockflow.config import MonthRange
from tests.packing import HEADER, corrupt_byte, build_archive, build_text_archive
from tests.tables import link, movement, posted

MONTHS = list(MonthRange(202110, 202412))
WAGES = (
    "1500,00",
    "1.500,00",
    "2000,50",
    "950,25",
    "1412,5",
    "1412",
    "1412.50",
    ",50",
    "0,005",
    "0,00",
    "-10,00",
    "-0,005",
    "+5,00",
    " 12,00",
    "12,00\n",
    "1.23,00",
    "12,",
    "",
    "-",
    ",",
    "N/D",
    "١٢,٠٠",
    "1e3",
    "999999999999,99",
    "999999999999,995",
    "1000000000000",
    "9" * 30 + ",99",
    "0" * 45 + "7,00",
    "a combinar " * 500,
    None,
)
# Maps each column to (typical values, edge-case values).
MOVEMENT_VALUES = {
    "sigla_uf": ((33, 33, 35), (99, None, -1)),
    "id_municipio": ((330010, 330010, 330020, 350010), (None, -15, 2**62 + 1)),
    "grau_instrucao": ((1, 7), (80, None, -3)),
    "raca": ((1, 2), (None, 9)),
    "sexo": ((1, 3), (None,)),
    "saldo_movimentacao": ((1, 1, -1), (0, 2, None, -(2**31))),
    "salario": (WAGES[:4], WAGES),
    "secao": (("A", "C"), ("Z", "c", "", None)),
    "ocupacao": (("010203", "10203", "555555"), ("", "1 2", None)),
    "idade": ((30,), (0, 999, None, -(2**31))),
    "horas": ((44,), (0, None)),
}
EDGE_CASE_MONTHS = (
    202213,
    202300,
    2023,
    20221,
    2022011,
    203206,
    -20225,
    0,
    2**31 - 1,
    None,
)
LINK_VALUES = {
    "ano": ((2021, 2022), (2020, None)),
    "sigla_uf": (("RJ", "SP"), ("rj", "XX", None)),
    "vinculo_ativo_3112": (("1", "1", "0"), ("01", " 1", None)),
    "id_municipio": (
        ("3300100", "3300209", "3500105", "3309999"),
        (
            "",
            "ignorado",
            "330010",
            " 33001",
            "-15",
            "+12",
            "3.3e+5",
            "12\t",
            "33001\n",
            None,
        ),
    ),
    "sexo": (("1", "2"), ("-1", "9", "2 ", None)),
    "raca_cor": (("2", "4"), ("1", "6", "8", "9", "-1", "99", None)),
    "grau_instrucao_apos_2005": (
        ("1", "7"),
        ("-1", " -01", "07", " 5", "80", "n/d", "7.0", "1234567890", "", None),
    ),
    "cnae_2_subclasse": (
        ("0100001", "0200002"),
        ("0300003", "0400004", "100001", None),
    ),
    "idade": ((20, 40, 60), (0, None)),
    "valor_remuneracao_media": (
        (1500.25, 2750.5),
        (0.0, -4.0, float("inf"), float("-inf"), float("nan"), None),
    ),
}
# A duplicated Monday (also a municipal holiday), a Saturday, two municipal weekdays, a null date.
HOLIDAYS = [
    (date(2023, 5, 1), None),
    (date(2023, 5, 1), None),
    (date(2023, 5, 1), 330010),
    (date(2023, 6, 3), None),
    (date(2022, 3, 1), 330010),
    (date(2022, 3, 2), 330010),
    (None, None),
]
DICTIONARY = [
    ("sexo", "1", "Masculino"),
    ("sexo", "1", "Masculino"),
    ("sexo", "1", "Homem"),
    ("sexo", "2", None),
    ("sexo", "9", "Ignorado"),
    ("sexo", None, "Sem código"),
    ("Sexo", "2", "Feminino"),
    ("sexo ", "2", "Feminino"),
    (None, "2", "Feminino"),
    ("raca_cor", "2", "Branca"),
    ("raca_cor", "4", "É preta"),
    ("raca_cor", "4", "preta"),
    ("raca_cor", "8", "Branca"),
    ("grau_instrucao_apos_2005", "7", "Médio " * 300),
    ("id_municipio", "ignorado", None),
    ("idade", "1", "Jovem"),
]
DIRECTORY = [
    ("0100001", "A", "\ufffd\ufffdgua e \ufffd\ufffdgua"),
    ("0100001", "C", "Indústria"),
    ("0100002", "A", "Água e Água"),
    ("0100003", "A", "Agro"),
    ("0100004", "A", "\ufffdgua"),
    ("0200002", "C", "Indústria "),
    ("0200002", "C", None),
    ("0200002", "C", None),
    ("0200002", None, "Sem seção"),
    ("0300003", None, None),
    ("0400004", "K", None),
    (None, "B", "Minas"),
]


def _sample_values(rng: random.Random, column_pools: dict) -> dict:
    return {
        name: rng.choice(pools[rng.random() < 0.15])
        for name, pools in column_pools.items()
    }


def edge_case_movements(count: int = 2500) -> list[dict]:
    rng, rows = random.Random(7), []
    for _ in range(count):
        feed = rng.choice(("mov", "mov", "mov", "fora", "exc"))
        event_month = rng.choice(MONTHS)
        delay = int(rng.random() < 0.1) if feed == "mov" else rng.randrange(-1, 15)
        release = MONTHS[
            max(0, min(MONTHS.index(event_month) + delay, len(MONTHS) - 1))
        ]
        month = rng.choice(EDGE_CASE_MONTHS) if rng.random() < 0.04 else event_month
        if (feed, month) != ("mov", 202303):
            filing = _sample_values(rng, MOVEMENT_VALUES)
            rows.append(
                movement(**filing, feed=feed, release_month=release, ano_mes=month)
            )
    for row in rng.sample(rows, count // 8):
        for feed in rng.choices(("mov", "fora", "exc"), k=3):
            rows.append(row | {"feed": feed, "release_month": rng.choice(MONTHS)})
    off_grid = dict(id_municipio=339990, grau_instrucao=4, raca=5, sexo=9)
    rows += [
        movement(feed="fora", release_month=202410, **{k: v})
        for k, v in off_grid.items()
    ]
    return rows + [movement(salario=wage) for wage in WAGES]


def edge_case_server_files() -> dict[str, bytes]:
    hire = "33;202201;330010;7;1;1;1;1.500,00"
    separation = "33;202201;330010;7;1;1;-1;1412,5"
    valid_archive = build_text_archive(
        hire, hire, separation, "35;202201;350010;7;1;1;1;10,00", ""
    )
    edge_case_archive = build_text_archive(
        "",
        "33;202202;330020;07; 1 ;+3;1; 12,00 ",
        "33;202202;330020",
        "",
        " ",
        ";;;;;;;",
        '33;202213;NA;?;"NA";"";0;NA',
        "33;202202;1234567890;7.0;1e0;\t1;2;;surplus;fields",
        '33;202202;330020;7;1;1;1;"a;b ""c"""',
        "33;202202;330020;7;1;1;;back\\slash",
        "#33;1",
        end="\r\n",
    )
    reordered_header = ";".join(["observação", *reversed(HEADER.split(";"))])
    long_quoted_field = '"' + 'see ""annex""; ' * 5000 + '"'
    return {
        "2021/202112/MOV202112.7z": valid_archive,
        "2022/202201/MOV202201.7z": valid_archive,
        "2022/202201/MOV202201_2.7z": valid_archive,
        "2022/202201/EXC202201_007.7z": build_text_archive(
            hire, header="\ufeff" + HEADER
        ),
        "2022/202202/MOV202202.7z": edge_case_archive,
        "2022/202202/FOR202202.7z": build_text_archive(
            f"{long_quoted_field};900,00;1;1;1;7;330010;202201;33",
            header=reordered_header,
        ),
        "2022/202202/EXC202202.7z": build_text_archive(
            '"' + hire.replace(";", '";"') + '"',
            header='"' + HEADER.replace(";", '";"') + '"',
        ),
        "2022/202203/FOR202203.7z": build_text_archive(*[hire] * 3000),
        "2022/202203/MOV202203.7z": build_text_archive(),
        "2022/202204/MOV202204_1.7z": b"",
        "2022/202204/MOV202204_2.7z": valid_archive[:-9],
        "2022/202204/MOV202204_3.7z": corrupt_byte(valid_archive, 60),
        "2022/202204/MOV202204_4.7z": b"<html>try again later</html>" * 3,
        "2022/202205/MOV202205_1.7z": build_text_archive(hire, encoding="latin-1"),
        "2022/202205/MOV202205_2.7z": build_text_archive(
            hire, header=HEADER.replace(";", ",")
        ),
        "2022/202205/MOV202205_3.7z": build_text_archive(hire, header=HEADER + ";sexo"),
        "2022/202205/MOV202205_4.7z": build_text_archive(
            hire, header=HEADER.replace("uf", "UF")
        ),
        "2022/202206/MOV202206_1.7z": build_archive(
            {"a.txt": b"notice\n", "b.txt": HEADER.encode()}
        ),
        "2022/202206/MOV202206_2.7z": build_archive(
            {
                "../../../out.txt": f"{HEADER}\n{hire}\xff".encode()[:-1],
                "b.txt": b"\n33",
            },
            True,
        ),
        "2024/202410/FOR202410.7z": valid_archive,
        "2024/202411/MOV202411.7z": build_archive(
            {"a": HEADER.encode() + b";n\xe3o\r\n33;;;;;;;1,00\r"}
        ),
        **dict.fromkeys(
            (
                "2022/202201/mov202201.7z",
                "2022/202201/MOV202201.7z.tmp",
                "2022/202201/old/MOV202201.7z",
                "2022/202201/PREVMOV202201.7z",
                "2022/202201/MOV202202.7z",
                "2023/202201/MOV202201.7z",
                "2022/202213/MOV202213.7z",
                "2022/202201/MOV202201_.7z",
                "2022/202201/MOV202201.7z\n",
                "readme.txt",
            ),
            valid_archive,
        ),
    }


def edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    label_cols = ("nome_coluna", "chave", "valor")
    industry_cols = ("subclasse", "secao", "descricao_secao")
    return {
        "movements": edge_case_movements(),
        "census_links": [link(**_sample_values(rng, LINK_VALUES)) for _ in range(3000)],
        "release_archives": posted(edge_case_server_files()),
        "code_dictionary": [dict(zip(label_cols, row)) for row in DICTIONARY],
        "industry_directory": [dict(zip(industry_cols, row)) for row in DIRECTORY],
        "holidays": [
            dict(data=day, id_municipio=municipality) for day, municipality in HOLIDAYS
        ],
    }
