"""Named queries for the models. Predictive models are evaluated on a holdout year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.analytics import industries
from stockflow.analytics.queries import industry_stock_panel
from stockflow.config import NATIONAL_RUN, MonthRange, Run, add_months
from stockflow.models import forecasts, places, seasonal, stocks, wages, workers
from stockflow.plans import census
from stockflow.plans.flows import filter_by_state
from stockflow.sources.tables import Tables

TRAINING_MONTHS = 36


def _last_december(run: Run) -> int:
    return (run.run_date.year - 1) * 100 + 12


def _read_movements(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return filter_by_state(Tables(spark, data_dir).movements, run)


def benchmarked_stock_panel(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Benchmark monthly stocks to the next census without introducing a discontinuity."""
    tables = Tables(spark, data_dir)
    return stocks.benchmarked_stock_panel(tables.movements, tables.census_links, run)


def rake_negative_stock(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Rake closing stocks to be non-negative, staying close to municipal and demographic totals."""
    tables = Tables(spark, data_dir)
    return stocks.rake_negative_stock(tables.movements, tables.census_links, run)


def municipal_wage_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each municipality's hiring wage level, controlling for occupation."""
    return wages.municipal_wage_premiums(Tables(spark, data_dir).movements)


def municipality_clusters(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Group municipalities into six clusters by industry mix at the census date."""
    tables = Tables(spark, data_dir)
    baseline = industries.industry_baseline(
        tables.census_links, tables.industry_directory, run
    )
    return places.cluster_municipalities(baseline)


def hiring_wage_model(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Predict log wages for this year's hires, including those without a valid wage."""
    return wages.predict_hiring_wages(
        _read_movements(spark, data_dir, run), _last_december(run)
    )


def impute_race(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Estimate race probabilities for imputing undeclared race in this year's filings."""
    return workers.impute_race(
        _read_movements(spark, data_dir, run), _last_december(run)
    )


def separation_risk_model(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Predict the risk that each employment link in the next census ends within that year."""
    tables = Tables(spark, data_dir)
    links = census.filter_links_by_state(tables.census_links, run.state)
    return workers.predict_separation_risk(
        links, tables.industry_directory, run.census_year
    )


def hires_forecast(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Forecast each municipality's hires for this year as of last December, alongside actuals."""
    cutoff = _last_december(run)
    training = MonthRange(add_months(cutoff, 1 - TRAINING_MONTHS), cutoff)
    return forecasts.forecast_hires(_read_movements(spark, data_dir, run), training)


def late_filing_nowcast(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Nowcast last year's monthly late filings as of year end, alongside actuals."""
    return forecasts.nowcast_late_filings(
        _read_movements(spark, data_dir, run), _last_december(run)
    )


def model_based_seasonal_adjustment(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Adjust hires and separations by municipality and section for seasonality and working days."""
    panel = industry_stock_panel(spark, data_dir, run)
    holidays = Tables(spark, data_dir).holidays
    return seasonal.adjust_flows(panel, run, industries.LOCAL_INDUSTRY_KEYS, holidays)
