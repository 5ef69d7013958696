"""Helpers for small test corpora. All texts, insults and benchmark items are synthetic."""

from __future__ import annotations

import base64
import os
import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.bpe import SPLIT_PATTERN
from stockflow.llm.queries import RANK_FILE

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id=pa.int64(),
            text=pa.string(),
            lang=pa.string(),
            source=pa.string(),
            n_chars=pa.int64(),
        )
    ),
    "labels": pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())),
    "benchmark": pa.schema(dict(item_id=pa.int64(), text=pa.string())),
}
_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "vi", "zo", "pe")


def prose(seed: int, words: int = 60, syllables: tuple[str, ...] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words; different seeds produce no common passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(words)
    )
    return " ".join(
        rng.choice(("the", "of", "and")) if n % 4 == 1 else word + "." * (n % 12 == 11)
        for n, word in enumerate(random_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty and blank texts, unusual characters, very long texts, duplicate rows and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "x"),
    (904, "12 345 ... !!"),
    (905, "Ünï çode İß 漢字 🙂🙂 \x00 \x1c\x85 <|endoftext|>"),
    (906, "z" * 40_000),
    (907, prose(907, 12_000)),
    (908, "la " * 5_000),
    (909, prose(909)),
    (909, prose(909)),
    (909, prose(910)),
    (None, prose(909)),
    (None, None),
    (-(2**63), prose(911)),
    (2**63 - 1, prose(911)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    records = [dict(doc_id=doc_id, text=text) for doc_id, text in rows]
    table = pa.Table.from_pylist(records, SCHEMAS["documents"]).select(
        ["doc_id", "text"]
    )
    return spark.createDataFrame(table).coalesce(2)


def write_corpus(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the three corpus tables to a folder; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, ()))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_texts(data_dir: str) -> list[tuple[int, str | None]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir)]


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection.sql(sql).to_arrow_table()


def reference_encoder() -> Callable[[str | None], list[int]]:
    """Build a tiktoken reference encoder from the default tokenizer's rank file."""
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def get_query_plan(df: DataFrame) -> str:
    """Return the DataFrame's final physical plan, or its initial plan if it has not run yet."""
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
