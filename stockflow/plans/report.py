"""The end-to-end pipeline from source archives to the published panel, plus additional exports."""

from __future__ import annotations

from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import Run
from stockflow.functions.columns import sums
from stockflow.plans import census, flows, literal, panel
from stockflow.schema import CELL_KEY, FEEDS
from stockflow.sinks.datasets import write_dataset
from stockflow.sinks.workbooks import write_workbooks
from stockflow.sources.records import ingest

# Name template for published reports and its two access date formats.
NAME_PATTERN = "Estoque_{first}_a_{last}_acesso_{accessed}"
SHORT_DATE = "%d-%m-%y"
LONG_DATE = "%d-%m-%Y"

PANEL_ORDER = ("ano", "mes", *CELL_KEY)


class ReconciliationMode(StrEnum):
    """Whether to count each filing once or use the legacy calculation in `plans.literal`."""

    CORRECTED = "corrected"
    LITERAL = "literal"


def report_name(
    first_year: int, access_date: date, date_format: str = SHORT_DATE
) -> str:
    """Return the name of a report covering four years from `first_year`."""
    formatted_date = access_date.strftime(date_format)
    return NAME_PATTERN.format(
        first=first_year, last=first_year + 3, accessed=formatted_date
    )


def build_panel(
    movements: DataFrame,
    links: DataFrame,
    run: Run,
    mode: ReconciliationMode = ReconciliationMode.CORRECTED,
) -> DataFrame:
    """Build the run's cell-level panel in the given reconciliation mode."""
    if ReconciliationMode(mode) is ReconciliationMode.CORRECTED:
        return panel.stock_panel(movements, links, run)
    baseline = census.census_baseline(links, run.census_year, run.state)
    return literal.stock_panel(flows.run_totals(movements, run), baseline, run)


def stock_report(
    links: DataFrame,
    run: Run,
    source_root: str,
    output_folder: str,
    mode: ReconciliationMode = ReconciliationMode.CORRECTED,
    file_format: str = "parquet",
    prefix: str = "",
    connections: int | None = None,
) -> DataFrame:
    """Fetch a run's archives, build its panel and write it sorted by year and month.

    The output folder receives the landed archives, their status log and the dated report.
    A rerun fetches only new, republished or corrupt archives and overwrites only that report.
    See `fetch_releases` for `source_root`, `prefix` and `connections`. Returns the written rows.
    """
    spark, state = links.sparkSession, run.state_code
    ingested = ingest(
        spark, source_root, output_folder, run.months, prefix, connections, FEEDS, state
    )
    panel_df = build_panel(ingested.records, links, run, mode).orderBy(*PANEL_ORDER)
    name = report_name(run.census_year, run.run_date)
    return write_dataset(panel_df, output_folder, name, file_format=file_format)


def export_by_year(
    panel_df: DataFrame, output_folder: str, first_year: int, access_date: date
) -> DataFrame:
    """Write a panel from `first_year` on, partitioned by year; return the output's control totals.

    The year filter is applied after the panel is built, so stocks and lags use the full history.
    """
    name = report_name(first_year, access_date, LONG_DATE)
    written = write_dataset(
        panel_df.filter(F.col("ano") >= first_year), output_folder, name, ["ano"]
    )
    (lag_column,) = (
        column for column in panel_df.columns if column.startswith("estoque_lag_")
    )
    return (
        written.groupBy("ano", "mes")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(lag_column)).alias("null_lags"),
            *sums("admitido", "demitido", "estoque"),
        )
        .groupBy("ano")
        .agg(
            F.lit(name).alias("dataset"),
            *sums("row_count", "null_lags", "admitido", "demitido"),
            F.max_by("estoque", "mes").alias("closing_stock"),
        )
    )


def export_workbooks(panel_df: DataFrame, output_folder: str, run: Run) -> DataFrame:
    """Export a panel as one workbook per municipality; return control totals per workbook."""
    name = report_name(run.census_year, run.run_date)
    closing_stock = F.when(panel.panel_month() == run.months.last, F.col("estoque"))
    folder = files.join(output_folder, f"{name}_xlsx")
    written = write_workbooks(
        panel_df, folder, name, "id_municipio", PANEL_ORDER, closing_stock
    )
    return written.withColumnRenamed("control_total", "closing_stock")
