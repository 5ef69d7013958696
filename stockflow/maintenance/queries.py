"""Named queries for data revisions. `PanelStore` and `FlowTable` have their own commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import NATIONAL_RUN, Run
from stockflow.maintenance import cancellations, restatement
from stockflow.sources.tables import Tables
from stockflow.workspace import new_folder


def panel_restatement(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Return the published panel rows revised by the latest month's releases."""
    tables = Tables(spark, data_dir)
    return restatement.panel_restatement(tables.movements, tables.census_links, run)


def surviving_movements(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the filings that remain after each cancellation removes one matching filing."""
    movements = Tables(spark, data_dir).movements
    folder = folder or new_folder(spark, "microdata")
    remaining_filings, _ = cancellations.apply_cancellations(movements, folder)
    return remaining_filings
