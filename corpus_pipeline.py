"""From raw documents to token ids: toxicity, near-duplicates, repeats, benchmark leaks, encoding.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including extra columns of any name. Null text
is treated as empty, nulls in other columns pass through, long texts are not truncated, and empty
input produces empty output. Ties between documents are broken by the lowest `doc_id`.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import bpe
from stockflow.llm.decontamination import Benchmark, drop_contaminated
from stockflow.llm.queries import (
    read_corpus_table,
    load_default_tokenizer,
    fit_default_toxicity_model,
)
from stockflow.llm.simhash import SimHashConfig, drop_near_duplicates
from stockflow.llm.substrings import drop_repeated_passages
from stockflow.llm.toxicity import drop_toxic
from stockflow.session import build_session
from stockflow.workspace import IterationTable, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(docs, fit_default_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document of each near-duplicate cluster.

    Duplicate rows belong to the same cluster, and all empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, update `n_chars` and drop emptied documents."""
    return drop_repeated_passages(docs, length_column="n_chars")


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with BPE, replacing `text` with `token_ids` and `n_tokens`.

    `round_trip` indicates whether the token ids decode to the original text.
    """
    decoded_df = bpe.encode_and_decode(docs, load_default_tokenizer(spark))
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    counted_df = decoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    return counted_df.withColumn("round_trip", F.col("decoded") == original_bytes).drop(
        "text", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_table = IterationTable("corpus")
    for _, stage in STAGES:
        docs = checkpoint_table.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    with temporary_tables():
        run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
