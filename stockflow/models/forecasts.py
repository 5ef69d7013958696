"""Hiring forecasts and late-filing nowcasts."""

from __future__ import annotations

from itertools import accumulate
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import MonthRange, add_months
from stockflow.functions.codes import state_of
from stockflow.functions.columns import sums, total
from stockflow.functions.months import (
    explode_months,
    is_month,
    months_between,
    year_and_month,
)
from stockflow.functions.movements import is_on_time_hire
from stockflow.operators.series import fill_months, series_window
from stockflow.schema import LATE, MUNICIPALITY_KEY, ON_TIME
from stockflow.workspace import materialize

MAX_DELAY = 12

# Prior: municipal growth varies around national growth with a standard deviation of 3% per year.
_GROWTH_PRECISION = 0.03**-2
# Pseudocounts at which an observed seasonal pattern or a state's late-filing rate gets 50% weight.
_PRIOR_HIRES = 20.0
_PRIOR_LATE_FILINGS = 10.0
# Reporting gap thresholds: minimum plausible share of a typical month, and significance level.
_MIN_SEASONAL_INDEX = 0.2
_GAP_SIGNIFICANCE = 0.01


def _is_reporting_gap(count: Column, expected: Column) -> Column:
    """Flag implausibly low filing counts, which indicate a state missing from a release.

    Uses the Chernoff bound on the Poisson lower tail, so the test applies to states of any size.
    """
    log_bound = (
        count
        - expected
        + F.when(count > 0, count * F.log(expected / count)).otherwise(0.0)
    )
    return (count < expected * _MIN_SEASONAL_INDEX) & (
        log_bound < log(_GAP_SIGNIFICANCE)
    )


def _seasonal_index(history: DataFrame) -> Column:
    """Return the median ratio of national hires in a row's calendar month to the annual mean."""
    hires = F.col("hires") + _PRIOR_HIRES
    index_by_month = dict(
        history.groupBy(*year_and_month("ano_mes"))
        .agg(F.sum("trained").alias("hires"))
        .withColumn("index", hires / F.avg(hires).over(Window.partitionBy("ano")))
        .groupBy("mes")
        .agg(F.median("index"))
        .collect()
    )
    return F.lit([index_by_month.get(month, 1.0) for month in range(1, 13)])[
        F.col("ano_mes") % 100 - 1
    ]


def _fit_municipal_trends(
    history: DataFrame, training: MonthRange, seasonality: Column
) -> DataFrame:
    """Fit `hires = level * season * (1 + growth * (years - centre))` to each municipality.

    A municipality's unpooled growth estimate is `rise / precision`.
    """
    state_hires = F.col("state_hires")
    median_hires = F.median(state_hires).over(Window.partitionBy("id_municipio"))
    return (
        fill_months(history, MUNICIPALITY_KEY, training)
        .withColumn(
            "state_hires",
            F.sum("trained").over(Window.partitionBy(state_of(), "ano_mes")),
        )
        .withColumn("is_gap", _is_reporting_gap(state_hires, median_hires))
        .filter("NOT is_gap")
        .withColumns(
            {
                "season": seasonality,
                "years": months_between(training.last, "ano_mes") / 12,
            }
        )
        .groupBy("id_municipio")
        .agg(
            F.expr("sum(trained) / sum(season) AS level"),
            F.expr("sum(season * years) / sum(season) AS centre"),
            F.expr("sum(trained * years) - centre * sum(trained) AS rise"),
            F.expr(
                "sum(season * years * years) - centre * centre * sum(season) AS spread"
            ),
        )
        .withColumn("precision", F.col("level") * F.col("spread"))
    )


def forecast_hires(movements: DataFrame, training: MonthRange) -> DataFrame:
    """Forecast each municipality's on-time hires for the twelve months after the training period.

    The forecast is the product of the municipality's level, the national seasonal index and a
    trend that is shrunk toward the national trend when hires are sparse. State reporting gaps are
    treated as missing data rather than zero hires. Includes `actual` and `last_year` for evaluation.
    """
    full_range = MonthRange(training.first, add_months(training.last, 12))
    is_known = F.greatest("ano_mes", "release_month") <= training.last
    counts = materialize(
        movements.filter(is_on_time_hire() & is_month("ano_mes", full_range))
        .filter(F.col("id_municipio").isNotNull())
        .groupBy("id_municipio", "ano_mes")
        .agg(F.count("*").alias("actual"), F.count_if(is_known).alias("trained")),
        "monthly-hires",
    )
    history = counts.filter(F.col("trained") > 0).drop("actual")
    seasonality = _seasonal_index(history)
    trends = materialize(
        _fit_municipal_trends(history, training, seasonality), "trends"
    )

    national_growth = trends.agg(
        F.sum("rise") / (F.sum("precision") + _GROWTH_PRECISION)
    ).scalar()
    weighted_deviation = F.col("rise") - national_growth * F.col("precision")
    growth = national_growth + weighted_deviation / (
        F.col("precision") + _GROWTH_PRECISION
    )
    centered_years = months_between(training.last, "ano_mes") / 12 - F.col("centre")
    forecast = (
        F.col("level")
        * seasonality
        * F.greatest(1 + growth * centered_years, F.lit(0.0))
    )
    return (
        fill_months(counts, MUNICIPALITY_KEY, full_range)
        .withColumn(
            "last_year", F.lag("trained", 12, 0).over(series_window(MUNICIPALITY_KEY))
        )
        .filter(F.col("ano_mes") > training.last)
        .join(trends, "id_municipio")
        .select(
            "id_municipio", "ano_mes", "actual", "last_year", forecast.alias("forecast")
        )
    )


def _cumulative_late_filing_rates(counts: DataFrame) -> list[float]:
    """Return the cumulative national ratio of late to on-time filings, indexed by delay in months.

    The rate at each delay is estimated from all months old enough for that delay to be observed.
    """
    late_count = F.when(F.col("delay") == F.col("at"), F.col("known"))
    rates = dict(
        counts.filter(F.col("age") >= 0)
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.least("age", F.lit(MAX_DELAY))))
        )
        .groupBy("sigla_uf", "ano_mes", "at")
        .agg(total(late_count).alias("late"), F.sum("on_time").alias("on_time"))
        .filter(F.col("on_time") > 0)
        .groupBy("at")
        .agg(F.sum("late") / F.sum("on_time"))
        .collect()
    )
    return list(accumulate(rates.get(delay, 0.0) for delay in range(MAX_DELAY + 1)))


def _filing_counts(movements: DataFrame, known_through: int) -> DataFrame:
    """Count known on-time, known late and total late filings by state, month and delay."""
    is_known = F.col("release_month") <= known_through
    is_late = (F.col("feed") == LATE) & F.col("delay").between(0, MAX_DELAY)
    return materialize(
        movements.filter(F.col("sigla_uf").isNotNull() & is_month("ano_mes"))
        .withColumn("delay", months_between("ano_mes", "release_month"))
        .groupBy("sigla_uf", "ano_mes", "delay")
        .agg(
            months_between("ano_mes", known_through).alias("age"),
            F.count_if(is_known & (F.col("feed") == ON_TIME)).alias("on_time"),
            F.count_if(is_known & is_late).alias("known"),
            F.count_if(is_late).alias("actual"),
        ),
        "filing-counts",
    )


def nowcast_late_filings(movements: DataFrame, known_through: int) -> DataFrame:
    """Predict each state's final late-filing counts for the last twelve known months.

    Uses the Bornhuetter-Ferguson method. For each delay not yet observed, the reported count is
    increased by the month's on-time volume times the national rate at that delay, scaled by the
    state's lateness factor. Only delays of up to `MAX_DELAY` months are included.
    """
    recent_months = MonthRange(add_months(known_through, -11), known_through)
    counts = _filing_counts(movements, known_through)
    rates = _cumulative_late_filing_rates(counts)
    rate_to_date = F.get(
        F.lit(rates),
        F.least(months_between("ano_mes", known_through), F.lit(MAX_DELAY)),
    )
    monthly_counts = counts.groupBy("sigla_uf", "ano_mes").agg(
        F.bool_or(F.col("delay") <= F.col("age")).alias("is_known"),
        *sums("on_time", "known", "actual"),
    )
    on_time = F.col("on_time")
    median_on_time = F.col("usual")
    observed = total(F.when(on_time > 0, F.col("known")))
    expected = total(on_time * rate_to_date)
    state_stats = (
        monthly_counts.filter("is_known")
        .groupBy("sigla_uf")
        .agg(
            ((observed + _PRIOR_LATE_FILINGS) / (expected + _PRIOR_LATE_FILINGS)).alias(
                "lateness"
            ),
            F.median(F.when(is_month("ano_mes", recent_months), on_time)).alias(
                "usual"
            ),
        )
    )
    volume = F.when(
        _is_reporting_gap(on_time, median_on_time), median_on_time
    ).otherwise(on_time)
    return (
        state_stats.withColumn("ano_mes", explode_months(recent_months))
        .join(monthly_counts, ["sigla_uf", "ano_mes"], "left")
        .fillna(0, subset=["on_time", "known", "actual"])
        .withColumn(
            "predicted",
            F.col("known") + volume * (rates[-1] - rate_to_date) * F.col("lateness"),
        )
        .select("sigla_uf", "ano_mes", "known", "actual", "predicted")
    )
