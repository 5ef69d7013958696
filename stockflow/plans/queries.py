"""Named queries for the panel and its stages.

Queries that write files use `folder`, which defaults to a new working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import NATIONAL_RUN, NEW_YEAR_RUN, STATE_RUN, Run
from stockflow.plans import census, disclosure, flows, literal, lookups, panel, report
from stockflow.plans.report import ReconciliationMode
from stockflow.sinks.datasets import overwrite_release_partitions
from stockflow.sources.records import ingest
from stockflow.sources.tables import Tables
from stockflow.workspace import new_folder

# Month and cell of the panel row that is manually checked in each edition.
SPOT_CHECK_MONTH = 202408
SPOT_CHECK_CELL = (330010, 1, 1, 1)


def _run_report(
    tables: Tables, run: Run, mode: ReconciliationMode, folder: str | None
) -> DataFrame:
    source = tables.location("release_archives")
    folder = folder or new_folder(tables.spark, "report")
    return report.stock_report(tables.census_links, run, source, folder, mode)


def stock_report(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN, folder: str | None = None
) -> DataFrame:
    """Run the full pipeline from the archives and return the published panel."""
    return _run_report(
        Tables(spark, data_dir), run, ReconciliationMode.CORRECTED, folder
    )


def stock_report_literal(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN, folder: str | None = None
) -> DataFrame:
    """Run the full pipeline in literal mode to reproduce published legacy figures."""
    return _run_report(Tables(spark, data_dir), run, ReconciliationMode.LITERAL, folder)


def ingest_feeds(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN, folder: str | None = None
) -> DataFrame:
    """Aggregate a run's archives to head counts and wage totals per release, skipping bad files."""
    source = Tables(spark, data_dir).location("release_archives")
    folder = folder or new_folder(spark, "ingest")
    ingested = ingest(spark, source, folder, run.months, state_code=run.state_code)
    totals = flows.run_totals(ingested.records, run).drop("records")
    return totals.drop("sigla_uf") if run.state else totals


def release_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the totals of all releases, from which any panel or earlier edition can be rebuilt."""
    totals = flows.release_totals(Tables(spark, data_dir).movements).drop(
        "salario_literal"
    )
    folder = folder or new_folder(spark, "totals")
    return overwrite_release_partitions(totals, folder, "release_totals")


def reconcile_feeds(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Compute net head count and wages per month, cell and movement type."""
    return flows.reconcile_feeds(Tables(spark, data_dir).movements, run)


def monthly_flows(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Compute net hires, separations and balance per month and cell."""
    return flows.monthly_flows(Tables(spark, data_dir).movements, run)


def census_baseline(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Count opening employment per cell from the census, mapped to the feeds' codes."""
    return census.census_baseline(
        Tables(spark, data_dir).census_links, run.census_year, run.state
    )


def stock_panel(spark: SparkSession, data_dir: str, run: Run = STATE_RUN) -> DataFrame:
    """Compute one state's monthly flows, employment and prior-year employment per cell."""
    tables = Tables(spark, data_dir)
    return panel.stock_panel(tables.movements, tables.census_links, run)


def stock_panel_national(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Build the national panel."""
    return stock_panel(spark, data_dir, run)


def stock_panel_rollover(
    spark: SparkSession, data_dir: str, run: Run = NEW_YEAR_RUN
) -> DataFrame:
    """Build the first panel of a new year, when releases, census and opening month roll over."""
    return stock_panel(spark, data_dir, run)


def cell_lookup(
    spark: SparkSession,
    data_dir: str,
    run: Run = STATE_RUN,
    month: int = SPOT_CHECK_MONTH,
    cell: tuple[int | None, ...] = SPOT_CHECK_CELL,
) -> DataFrame:
    """Return the panel row for one cell and month, computed from that cell's rows only."""
    tables = Tables(spark, data_dir)
    return panel.cell_lookup(tables.movements, tables.census_links, run, month, cell)


def complete_grid(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Return the on-time totals with a zero row for each missing combination of key values."""
    return literal.on_time_grid(
        flows.run_totals(Tables(spark, data_dir).movements, run)
    )


def reconcile_feeds_literal(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Reconcile the three feeds in literal mode, where keys revised in several releases fan out."""
    return literal.reconcile_feeds(
        flows.run_totals(Tables(spark, data_dir).movements, run)
    )


def monthly_flows_literal(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Compute hires, separations and balance per month and cell in literal mode."""
    return literal.monthly_flows(
        flows.run_totals(Tables(spark, data_dir).movements, run), run
    )


def stock_panel_literal(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Build the panel in literal mode."""
    tables = Tables(spark, data_dir)
    return report.build_panel(
        tables.movements, tables.census_links, run, ReconciliationMode.LITERAL
    )


def dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census dictionary's labels for sex, race and education."""
    return lookups.dictionary_entries(Tables(spark, data_dir).code_dictionary)


def industry_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct industry sections, with a known encoding error repaired."""
    return lookups.industry_sections(Tables(spark, data_dir).industry_directory)


def panel_export(
    spark: SparkSession,
    data_dir: str,
    run: Run = NATIONAL_RUN,
    folder: str | None = None,
) -> DataFrame:
    """Write the national panel partitioned by year; return control totals read from the output."""
    panel_df = stock_panel(spark, data_dir, run)
    folder = folder or new_folder(spark, "export")
    return report.export_by_year(panel_df, folder, run.census_year, run.run_date)


def workbook_export(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN, folder: str | None = None
) -> DataFrame:
    """Export one state's panel as one workbook per municipality."""
    panel_df = stock_panel(spark, data_dir, run)
    folder = folder or new_folder(spark, "export")
    return report.export_workbooks(panel_df, folder, run)


def protected_stock_table(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Return closing stocks and municipal totals, suppressing cells that could identify workers."""
    tables = Tables(spark, data_dir)
    stocks = panel.closing_stock(tables.movements, tables.census_links, run)
    return disclosure.suppress_small_cells(stocks)
