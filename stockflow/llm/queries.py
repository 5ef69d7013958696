"""Named queries that run each corpus operator on the full `documents` table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.llm import bpe
from stockflow.llm.decontamination import Benchmark, find_contamination
from stockflow.llm.expressions import text_or_empty
from stockflow.llm.language import fit_language_model, identify_languages
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.quality_network import fit_quality_model, score_quality
from stockflow.llm.quality_rules import apply_quality_rules
from stockflow.llm.simhash import find_near_duplicates
from stockflow.llm.substrings import strip_repeated_passages
from stockflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from stockflow.llm.training import in_fold

RANK_FILE = "byte_bpe_50k.tiktoken"

# (number of folds, fold held out for evaluation) for each classifier.
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (5, 0)
LANGUAGE_HOLD_OUT = (4, 2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from `data_dir`."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.read(spark, os.path.join(directory, RANK_FILE))


def fit_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the documents in `data_dir`, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    return fit_toxicity_model(_read_texts(spark, data_dir), labels)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on labelled documents and predict every document's probability of good quality."""
    documents = _read_texts(spark, data_dir)
    is_held_out = in_fold(*QUALITY_HOLD_OUT)
    network = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        score_quality(documents, network), is_held_out, threshold=0.7
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the best match."""
    best_match = F.get("licenses", 0)
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("licenses").alias("n_licenses"),
        F.array_join(F.sort_array("licenses.license"), ",").alias("licenses"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarise the matched items."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the weighted quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_results = apply_quality_rules(_read_texts(spark, data_dir))
    return rule_results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and predict every document's toxicity probability."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), fit_default_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(*TOXICITY_HOLD_OUT), threshold=0.5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return strip_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train classifiers on labelled documents and predict every document's language from its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    tokenizer = load_default_tokenizer(spark, tokenizer_dir)
    return bpe.encode_and_decode(
        _read_texts(spark, data_dir), tokenizer, packed=True
    ).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
