"""Helpers to build small input tables. All rows are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockflow.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def movement(**changes) -> dict:
    """Build a movement row for a hire filed on time, with optional field overrides."""
    month = changes.get("ano_mes") or 202201
    defaults = dict(
        feed="mov",
        release_month=month,
        sigla_uf=33,
        ano_mes=month,
        id_municipio=330010,
        grau_instrucao=7,
        raca=1,
        sexo=1,
        saldo_movimentacao=1,
        salario="1500,00",
        secao="C",
        ocupacao="010203",
        idade=30,
        horas=44,
    )
    return defaults | changes


def link(**changes) -> dict:
    """Build an active census link in the same cell as `movement()`, with optional overrides."""
    defaults = dict(
        ano=2021,
        sigla_uf="RJ",
        vinculo_ativo_3112="1",
        id_municipio="3300100",
        sexo="1",
        raca_cor="2",
        grau_instrucao_apos_2005="7",
        cnae_2_subclasse="0100001",
        idade=30,
        valor_remuneracao_media=2000.0,
    )
    return defaults | changes


def posted(server_files: Mapping[str, bytes]) -> list[dict]:
    """Build mirror table rows for the given files, with modification times one minute apart."""
    return [
        dict(
            path=path,
            content=content,
            modified_at=datetime.fromtimestamp(1.7e9 + 60 * n, UTC),
        )
        for n, (path, content) in enumerate(server_files.items())
    ]


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_to_table(
    data_dir: Path, name: str, rows: Iterable[Mapping], split_by: Sequence[str] = ()
) -> None:
    """Append one file to a Parquet dataset directory, or one per partition that receives rows."""
    pq.write_to_dataset(
        arrow_table(name, rows), data_dir / f"{name}.parquet", list(split_by)
    )


def write_server_files(root: Path, server_files: Mapping[str, bytes]) -> str:
    """Write files under `root` using the directory layout of the publisher's server."""
    for path, content in server_files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
