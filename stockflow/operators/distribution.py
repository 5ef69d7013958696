"""Exact weighted ranks, percentiles and inequality measures for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.series import running_total


def with_cumulative_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add each group's inclusive running weight (`cumulative`) and total weight (`total`).

    Without `bucket`, each group is sorted in a single task, which suits groups of bounded size.
    If given, `bucket` must be a coarse value that is non-decreasing in the sort order. Each bucket
    is then sorted separately, preceded by an offset row holding the weight of all earlier buckets.
    """
    if bucket is None:
        group_window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                "cumulative": running_total(
                    weight_col, group_window.orderBy(*order_cols)
                ),
                "total": F.sum(weight_col).over(group_window),
            }
        )
    bucketed = df.withColumn("_band", bucket)
    bucket_totals = bucketed.groupBy(*group_cols, "_band").agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets = with_cumulative_weight(
        bucket_totals, group_cols, ["_band"], weight_col
    ).select(
        *group_cols,
        "_band",
        (F.col("cumulative") - F.col(weight_col)).alias(weight_col),
        "total",
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(
        "_is_row", *order_cols
    )
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumn("_is_row", F.isnull("total"))
        .withColumns(
            {
                "cumulative": running_total(weight_col, bucket_window),
                "total": running_total("total", bucket_window),
            }
        )
        .filter("_is_row")
        .select(*df.columns, "cumulative", "total")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative weight reaches `percent` % of the total."""
    return F.min(
        F.when(F.col("cumulative") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def gini(value_col: str, weight_col: str) -> Column:
    """Aggregate positive values to their Gini coefficient, using cumulative weights.

    In the sum of all pairwise differences, a value is added once for each row below it and
    subtracted once for each row above it, so no self-join is needed.
    """
    weighted_value = F.col(value_col).cast("double") * F.col(weight_col)
    below = F.col("cumulative") - F.col(weight_col)
    above = F.col("total") - F.col("cumulative")
    return F.sum(weighted_value * (below - above)) / (
        F.sum(weight_col) * F.sum(weighted_value)
    )
