"""Named queries for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import NATIONAL_RUN, STATE_RUN, Run
from stockflow.plans import panel
from stockflow.quality import filings, literal_mode, stocks
from stockflow.sources.tables import Tables
from stockflow.workspace import new_folder


def movement_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine movements that fail validation and count violations per release."""
    movements = Tables(spark, data_dir).movements
    return filings.validate_movements(
        movements, folder or new_folder(spark, "validation")
    )


def wage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare corrected and literal parsing of each wage string."""
    return filings.wage_readings(Tables(spark, data_dir).movements)


def release_coverage(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Flag states with missing or low-volume data in each on-time release."""
    return filings.release_coverage(Tables(spark, data_dir).movements, run)


def release_mix_drift(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Measure drift in the education, race, sex and industry distributions of on-time releases."""
    return filings.release_mix_drift(Tables(spark, data_dir).movements, run)


def revision_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly balance as of each release."""
    return filings.revision_triangle(Tables(spark, data_dir).movements)


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays for late filings and cancellations."""
    return filings.filing_delays(Tables(spark, data_dir).movements)


def double_count_audit(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Compare corrected and literal flows per month and municipality."""
    return literal_mode.double_count_audit(Tables(spark, data_dir).movements, run)


def lost_corrections(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Summarize the late filings and cancellations that literal mode drops, by reason."""
    return literal_mode.lost_corrections(Tables(spark, data_dir).movements, run)


def unmapped_census_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census values that are recoded to null."""
    tables = Tables(spark, data_dir)
    return stocks.unmapped_census_codes(tables.census_links, tables.code_dictionary)


def negative_stock_spells(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Find periods of consecutive months in which a cell's computed employment is negative."""
    tables = Tables(spark, data_dir)
    panel_df = panel.stock_panel(tables.movements, tables.census_links, run)
    return stocks.negative_stock_spells(panel_df, run)


def census_benchmark_gap(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compare each cell's rolled-forward stock with the next census."""
    tables = Tables(spark, data_dir)
    return stocks.census_benchmark_gap(tables.movements, tables.census_links, run)
