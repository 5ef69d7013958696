"""Exact-size stratified random sampling that is independent of row order.

Each row gets a pseudorandom number from a hash of its contents, and the lowest in each stratum are
selected. Following Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013), rows
above a rejection threshold are filtered out first, so the sort is only about as large as the sample.
Selection uses only the strata and 128-bit digests; a second scan fetches the selected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import quotient, row_hash
from stockflow.operators.distribution import with_cumulative_weight
from stockflow.operators.joins import join_null_safe, bloom_prefilter
from stockflow.workspace import materialize

# The probability that a stratum has too few candidates, which fails the job, is below exp(-40).
_CONFIDENCE = 40
_ROWS_PER_SLICE = 100_000


def _random_number(copy: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("_hash", copy.cast("bigint")), 11) / 2.0**53


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample `ceil(size / one_in)` rows from each stratum and add a sampling `weight` column.

    All rows in a stratum are equally likely, and duplicate rows are sampled independently.
    """
    stratum_size = F.col("_size")
    sample_size = F.col("_quota")
    margin = _CONFIDENCE + F.sqrt(_CONFIDENCE**2 + 2 * _CONFIDENCE * sample_size)
    quotas = materialize(
        rows.groupBy(*strata)
        .agg(F.count("*").alias("_size"))
        .withColumn("_quota", quotient(stratum_size + one_in - 1, one_in))
        .withColumn("_cutoff", (sample_size + margin) / stratum_size),
        "sample-quotas",
    )
    digest_cols = ["_hash", "_check"]
    hashed = rows.withColumns(
        {
            "_hash": row_hash(rows.columns, seed),
            "_check": row_hash(rows.columns[::-1], ~seed),
        }
    )
    # Count duplicates, then enumerate them in chunks, since a row may be heavily duplicated.
    digest_counts = hashed.groupBy(*strata, *digest_cols).agg(
        F.count("*").alias("_copies")
    )
    num_copies = F.col("_copies")
    chunk_start = F.col("_first_copy")
    chunk_end = F.least(chunk_start + _ROWS_PER_SLICE - 1, num_copies)
    candidates = materialize(
        join_null_safe(digest_counts, quotas, strata, "left")
        .filter((num_copies > 1) | (_random_number(F.lit(1)) < F.col("_cutoff")))
        .withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(_ROWS_PER_SLICE))),
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_hash", chunk_start
        )
        .withColumn("_copy", F.explode(F.sequence(chunk_start, chunk_end)))
        .withColumn("_number", _random_number(F.col("_copy")))
        .filter(F.col("_number") < F.col("_cutoff"))
        .select(
            *strata,
            *digest_cols,
            stratum_size,
            sample_size,
            "_number",
            F.lit(1).alias("_one"),
        ),
        "sample-candidates",
    )
    bucket = F.floor(F.col("_number") * stratum_size / _ROWS_PER_SLICE)
    ranked = with_cumulative_weight(
        candidates, strata, ["_number", "_hash"], "_one", bucket
    )
    shortfall_error = F.raise_error(
        "a stratum has too few candidates; use another seed"
    )
    is_sampled = F.when(F.col("total") < sample_size, shortfall_error).otherwise(
        F.col("cumulative") <= sample_size
    )
    sampled = ranked.filter(is_sampled).select(
        *digest_cols, (stratum_size / sample_size).alias("weight")
    )
    sampled = materialize(sampled, "sample-digests")
    prefiltered = bloom_prefilter(
        hashed, F.col("_check"), sampled.select("_check")
    ).distinct()
    return prefiltered.join(sampled, digest_cols).select(*rows.columns, "weight")
