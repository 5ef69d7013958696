"""Statistical disclosure control: suppress small counts that could identify individual workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.schema import CELL_KEY, MUNICIPALITY_KEY


def suppress_small_cells(
    stocks: DataFrame, threshold: int = 5, min_spread: int = 3
) -> DataFrame:
    """Return `estoque` at cell and municipality `level`, set to null where `withheld` is true.

    Primary suppression applies to non-zero stocks whose absolute value is below `threshold`. In a
    municipality with such a cell, secondary suppression continues from the smallest cell up until
    two suppressed stocks differ by at least `min_spread`. Failing that, the total is suppressed too.

    The rule depends only on stocks, never on codes, and does not report suppression reasons.
    Permuting the suppressed stocks among their cells leaves the output unchanged, so even a reader
    who knows the rule cannot narrow one to a range below `min_spread`. Do not publish other margins
    of the same cells.
    """
    if min_spread < 1:
        raise ValueError("the spread must be at least 1")
    stock = F.nullif("estoque", F.lit(0))
    abs_stock = F.abs("estoque")
    is_small = abs_stock.between(1, threshold - 1)
    municipality_window = Window.partitionBy(*MUNICIPALITY_KEY)
    preceding_window = municipality_window.orderBy(abs_stock).rangeBetween(
        Window.unboundedPreceding, -1
    )
    running_spread = F.coalesce(
        F.max(stock).over(preceding_window) - F.min(stock).over(preceding_window),
        F.lit(0),
    )
    is_secondary = (
        F.bool_or(is_small).over(municipality_window)
        & (abs_stock > 0)
        & (running_spread < min_spread)
    )

    is_cell = F.col("level") == "cell"
    has_suppression = F.col("hides")
    is_suppressed = (
        has_suppression & (is_cell | (F.col("spread") < min_spread))
    ) | is_small
    return (
        stocks.withColumn("hides", is_small | is_secondary)
        .groupingSets([CELL_KEY, MUNICIPALITY_KEY], *CELL_KEY)
        .agg(
            F.when(F.grouping_id() == 0, "cell")
            .otherwise("municipality")
            .alias("level"),
            F.bool_or("hides").alias("hides"),
            (F.max(stock) - F.min(stock)).alias("spread"),
            F.sum("estoque").alias("estoque"),
        )
        .select(
            "level",
            *CELL_KEY,
            F.when(~is_suppressed, F.col("estoque")).alias("estoque"),
            is_suppressed.alias("withheld"),
        )
    )
