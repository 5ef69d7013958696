"""Approximate hiring statistics that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.analytics.wages import filter_paid_hires
from stockflow.functions.months import is_month, to_ordinal
from stockflow.functions.movements import is_filed_hire
from stockflow.functions.wages import cents_to_decimal

PERCENTILES = (10, 50, 90, 99)
# A KLL sketch of this size has a rank error of at most 0.08% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4000
# A theta sketch of 2^13 hashes is exact up to that cardinality, with a 1.1% standard error beyond.
_LOG_DISTINCT_SKETCH_SIZE = 13
# Merge frequency sketches in two stages, so no single task receives every partition's sketch.
_SKETCH_MERGE_PARTITIONS = 256


def approx_wage_quantiles(movements: DataFrame) -> DataFrame:
    """Estimate hiring wage percentiles per year, by section and overall."""
    section_sketches = (
        filter_paid_hires(movements)
        .groupBy("ano", "secao")
        .agg(
            F.count("*").alias("hires"),
            F.kll_sketch_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    level = F.when(F.grouping("secao") == 1, "all").otherwise("section")
    ranks = F.lit([percent / 100 for percent in PERCENTILES])
    return (
        section_sketches.groupingSets([["ano", "secao"], ["ano"]], "ano", "secao")
        .agg(
            level.alias("level"),
            F.sum("hires").alias("hires"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("cents", F.kll_sketch_get_quantile_bigint("sketch", ranks))
        .select(
            "level",
            "ano",
            "secao",
            "hires",
            *(
                cents_to_decimal(F.col("cents")[i]).alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def approx_hiring_breadth(movements: DataFrame) -> DataFrame:
    """Estimate distinct markets with hires per state, monthly and over a rolling 12-month window.

    A market is a (municipality, section, occupation) combination. A theta sketch retains the
    smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    market_cols = ["id_municipio", "secao", "ocupacao"]
    time_window = Window.partitionBy("sigla_uf").orderBy(to_ordinal("ano_mes"))
    rolling_window = time_window.rangeBetween(-11, 0)
    rolling_sketch = F.theta_union_agg("sketch", _LOG_DISTINCT_SKETCH_SIZE).over(
        rolling_window
    )
    return (
        movements.filter(is_filed_hire() & is_month("ano_mes"))
        .dropna(subset=market_cols)
        .select("sigla_uf", "ano_mes", F.xxhash64(*market_cols).alias("market"))
        .groupBy("sigla_uf", "ano_mes")
        .agg(
            F.count("*").alias("hires"),
            F.theta_sketch_agg("market", _LOG_DISTINCT_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "sigla_uf",
            "ano_mes",
            "hires",
            F.theta_sketch_estimate("sketch").alias("markets"),
            F.theta_sketch_estimate(rolling_sketch).alias("markets_12_months"),
        )
    )


def approx_top_hiring_niches(
    movements: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the (municipality, occupation) pairs that account for at least `min_share` of hires.

    There are no false negatives. Counts may be overestimated by up to `0.35 * min_share` of total
    hires, so a few pairs somewhat below the threshold may also be returned.
    """
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    key_parts = F.split("item", " ", 2)
    return (
        movements.filter(is_filed_hire())
        .dropna(subset=["id_municipio", "ocupacao"])
        .select(
            F.concat_ws(" ", "id_municipio", "ocupacao").alias("niche"),
            (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("hires"),
            F.expr(f"approx_top_k_accumulate(niche, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that input with no hires yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("hires").alias("total_hires"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .selectExpr("total_hires", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= F.floor(F.col("total_hires") * min_share))
        .select(
            key_parts[0].cast("bigint").alias("id_municipio"),
            key_parts[1].alias("ocupacao"),
            "total_hires",
            F.col("count").alias("hires"),
        )
    )
