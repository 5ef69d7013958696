"""Named queries for the indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.analytics import employment, industries, seasonality, sketches, wages
from stockflow.config import NATIONAL_RUN, Run
from stockflow.operators.sampling import stratified_sample
from stockflow.plans.flows import filter_by_state
from stockflow.sources.tables import Tables


def _build_municipal_series(tables: Tables, run: Run) -> DataFrame:
    return employment.build_municipal_series(tables.movements, tables.census_links, run)


def _industry_stock_and_flows(tables: Tables, run: Run) -> DataFrame:
    return industries.industry_stock_and_flows(
        tables.movements, tables.census_links, tables.industry_directory, run
    )


def census_cell_shares(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compute each cell's share of employment at the census date."""
    links = Tables(spark, data_dir).census_links
    return employment.census_cell_shares(links, run.census_year, run.state)


def labelled_census_counts(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Count active jobs by state, section and readable labels for sex, race and education."""
    tables = Tables(spark, data_dir)
    return industries.labelled_census_counts(
        tables.census_links, tables.code_dictionary, tables.industry_directory, run
    )


def census_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted 1% census sample covering every year and municipality."""
    links = Tables(spark, data_dir).census_links
    return stratified_sample(links, ["ano", "id_municipio"], one_in=100, seed=seed)


def stock_growth_rollup(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Roll up monthly employment and year-over-year growth by municipality, state and country."""
    tables = Tables(spark, data_dir)
    return employment.stock_growth_rollup(tables.movements, tables.census_links, run)


def demographic_cube(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Aggregate monthly flows and employment by education, race and sex, with all subtotals."""
    tables = Tables(spark, data_dir)
    return employment.demographic_cube(tables.movements, tables.census_links, run)


def turnover_rates(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compute annual hiring, separation and turnover rates per municipality."""
    tables = Tables(spark, data_dir)
    return employment.turnover_rates(tables.movements, tables.census_links, run)


def cumulative_balances(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compute monthly, year-to-date and rolling 12-month net job change per municipality."""
    return employment.cumulative_balances(Tables(spark, data_dir).movements, run)


def top_job_creators(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Return each state's top five and bottom five municipalities by annual net job change."""
    return employment.top_job_creators(Tables(spark, data_dir).movements, run)


def seasonal_adjustment(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Decompose each municipality's monthly hires into trend and seasonal components."""
    return seasonality.seasonal_adjustment(
        _build_municipal_series(Tables(spark, data_dir), run)
    )


def separation_spikes(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Detect mass layoffs: months in which a municipality's separations far exceed their median."""
    return seasonality.separation_spikes(
        _build_municipal_series(Tables(spark, data_dir), run)
    )


def industry_stock_panel(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Build the monthly panel by municipality and industry section."""
    return industries.industry_stock_panel(
        _industry_stock_and_flows(Tables(spark, data_dir), run), run
    )


def shift_share(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Decompose each municipality's growth into national, industry-mix and local effects."""
    return industries.shift_share(
        _industry_stock_and_flows(Tables(spark, data_dir), run), run
    )


def location_quotients(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Measure each municipality's industry specialisation using location quotients."""
    return industries.location_quotients(
        _industry_stock_and_flows(Tables(spark, data_dir), run), run
    )


def job_reallocation(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compute job creation, destruction, churn and net change per state and year."""
    return industries.job_reallocation(Tables(spark, data_dir).movements, run)


def wage_bill_panel(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compute each municipality's monthly payroll, rolled forward from the census."""
    tables = Tables(spark, data_dir)
    return wages.wage_bill_panel(tables.movements, tables.census_links, run)


def average_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hiring and separation wages and their ratio per municipality and month."""
    return wages.average_wages(Tables(spark, data_dir).movements)


def hiring_wage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hiring wages by race and sex with white men's, overall and within matched jobs."""
    return wages.hiring_wage_gaps(Tables(spark, data_dir).movements)


def wage_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hiring wage percentiles and the Gini coefficient per municipality and year."""
    return wages.wage_inequality(Tables(spark, data_dir).movements)


def fixed_mix_wage_index(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Compute a composition-adjusted monthly index of each state's hiring wages."""
    movements = filter_by_state(Tables(spark, data_dir).movements, run)
    return wages.fixed_mix_wage_index(movements, run.months)


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hiring wage percentiles per year, by section and overall."""
    return sketches.approx_wage_quantiles(Tables(spark, data_dir).movements)


def approx_hiring_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct local job markets with hires per state, monthly and over 12 months."""
    return sketches.approx_hiring_breadth(Tables(spark, data_dir).movements)


def approx_top_hiring_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (municipality, occupation) pairs have the most hires."""
    return sketches.approx_top_hiring_niches(Tables(spark, data_dir).movements)
