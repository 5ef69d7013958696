"""Feed names, labels, column groups and input table schemas."""

ON_TIME = "mov"
LATE = "fora"
CANCELLED = "exc"
FEEDS = (ON_TIME, LATE, CANCELLED)

HIRE = "Admitido"
SEPARATION = "Demitido"

# Feed codes for white, black, brown, Asian and indigenous; other codes mean race is undeclared.
DECLARED_RACES = (1, 2, 3, 4, 5)

# Identifies one monthly release of a feed.
RELEASE_KEY = ("feed", "release_month")
MUNICIPALITY_KEY = ("id_municipio",)
DEMOGRAPHICS = ("grau_instrucao", "raca", "sexo")
# Identifies one time series in the panel.
CELL_KEY = (*MUNICIPALITY_KEY, *DEMOGRAPHICS)
# The grain at which the three feeds are reconciled.
FLOW_KEY = ("ano_mes", *CELL_KEY, "movimentacao")
# All fields an employer files. A cancellation repeats all of them; there is no other identifier.
FILING_COLUMNS = (
    "sigla_uf",
    "ano_mes",
    *CELL_KEY,
    "saldo_movimentacao",
    "salario",
    "secao",
    "ocupacao",
    "idade",
    "horas",
)

CELL_SCHEMA = "id_municipio bigint, grau_instrucao int, raca int, sexo int"
FILING_SCHEMA = (
    f"sigla_uf int, ano_mes int, {CELL_SCHEMA}, saldo_movimentacao int, salario string, "
    "secao string, ocupacao string, idade int, horas int"
)

TABLE_SCHEMAS = {
    "movements": f"feed string, release_month int, {FILING_SCHEMA}",
    "census_links": (
        "ano int, sigla_uf string, vinculo_ativo_3112 string, id_municipio string, sexo string, "
        "raca_cor string, grau_instrucao_apos_2005 string, cnae_2_subclasse string, idade int, "
        "valor_remuneracao_media double"
    ),
    "release_archives": "path string, modified_at timestamp, content binary",
    "code_dictionary": "nome_coluna string, chave string, valor string",
    "industry_directory": (
        "subclasse string, descricao_subclasse string, secao string, descricao_secao string"
    ),
    "holidays": "data date, id_municipio bigint, nome string",
}
