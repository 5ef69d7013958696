"""Clean microdata: the filings that remain after each cancellation removes one matching filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.sizing import small_tasks
from stockflow.schema import CANCELLED, FILING_COLUMNS
from stockflow.sinks.datasets import write_split_by_flag


def apply_cancellations(
    movements: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the remaining filings and the unmatched cancellations.

    Rows have no unique key, so identical filings are interchangeable and are matched by count:
    `copies` is `filed` minus `cancelled`. Remaining filings are written to
    `<output_dir>/filings/surplus=false`, and unmatched cancellations (negative `copies`) to
    `.../surplus=true`.
    """
    is_cancellation = F.col("feed") == CANCELLED
    net_counts = (
        movements.groupBy(*FILING_COLUMNS)
        .agg(
            F.count_if(~is_cancellation).alias("filed"),
            F.count_if(is_cancellation).alias("cancelled"),
        )
        .withColumn("copies", F.col("filed") - F.col("cancelled"))
        .filter(F.col("copies") != 0)
    )
    # Duplicates are rare, so each task holds nearly all of its input rows on both sides of the
    # shuffle. Partial aggregation still helps: it prevents skew from heavily duplicated filings.
    with small_tasks(movements):
        return write_split_by_flag(
            net_counts, output_dir, "filings", "surplus", F.col("copies") < 0
        )
