"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import inf
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockflow.llm.expressions import text_or_empty
from stockflow.workspace import materialize, temporary_tables

MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and total bytes of text in a training sample."""

    rows: int = 4000
    text_bytes: int = 12 << 20


class Example(NamedTuple):
    """A document's full UTF-8 text and its label."""

    text: bytes
    label: Any


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of `doc_id` as text, modulo `n_folds`, is `fold`; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _sample_balanced_ids(labels: DataFrame, max_rows: int) -> list[Row]:
    """Sample ids by hash. Scaling the hash by class size interleaves the classes evenly."""
    class_sizes = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    class_size = F.coalesce(
        *(F.when(F.col("label") == label, n) for label, n in class_sizes), F.lit(0)
    )
    approx_rank = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53 * class_size
    # The filter is only an optimisation, so the top-k need not fetch `max_rows` per partition.
    candidates = labels.withColumn("turn", approx_rank).filter(
        F.col("turn") <= 2 * max_rows + 100
    )
    return candidates.distinct().orderBy("turn", "doc_id", "label").take(max_rows)


def _doc_id_filter(rows: Iterable[Row]) -> Column:
    """Build an IN predicate that, unlike a join, is pushed down to skip most of a large corpus."""
    ids = ", ".join(f"{row.doc_id:d}L" for row in rows)
    return F.expr(f"doc_id IN ({ids or 'NULL'})")


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, limits: SampleLimits
) -> list[Example]:
    """Collect a sample of full documents with their `label_column` from `labels`, by `doc_id`.

    Classes are as balanced as their sizes allow, and the sample does not depend on row order or
    partitioning. Rows with a null id or label are excluded. If an id has several texts, the one
    that sorts first is used. A text that would exceed the byte limit is skipped.
    """
    sampled = _sample_balanced_ids(
        labels.select("doc_id", F.col(label_column).alias("label")).dropna(),
        limits.rows,
    )
    first_text = F.min(text_or_empty().cast("binary")).alias("text")
    with temporary_tables():
        candidates = (
            documents.filter(_doc_id_filter(sampled)).groupBy("doc_id").agg(first_text)
        )
        candidates = materialize(candidates, "examples")
        sizes = dict(candidates.select("doc_id", F.length("text")).collect())
        remaining_bytes, selected = limits.text_bytes, []
        for row in sampled:
            if sizes.get(row.doc_id, inf) <= remaining_bytes:
                remaining_bytes -= sizes[row.doc_id]
                selected.append(row)
        texts = dict(candidates.filter(_doc_id_filter(selected)).collect())
    return [Example(bytes(texts[row.doc_id]), row.label) for row in selected]
