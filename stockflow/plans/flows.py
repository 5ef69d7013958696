"""Reconcile on-time, late and cancelled filings so that each is counted once.

A `filings` argument accepts raw movements or their `release_totals`; results are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.columns import sums, total
from stockflow.functions.months import is_month, year_and_month
from stockflow.functions.movements import (
    feed_weight,
    has_counted_education,
    movement_label,
)
from stockflow.functions.wages import (
    literal_wage_cents,
    sum_cents_as_decimal,
    wage_cents,
)
from stockflow.schema import CELL_KEY, FLOW_KEY, HIRE, RELEASE_KEY, SEPARATION

FLOWS = ("admitido", "demitido", "saldo")


def filter_by_state(filings: DataFrame, run: Run) -> DataFrame:
    """Filter filings to the run's state. National runs are not filtered."""
    return filings.filter(F.col("sigla_uf") == run.state_code) if run.state else filings


def released(filings: DataFrame, run: Run) -> DataFrame:
    """Filter filings to the run's state and release months, regardless of reference month."""
    return filter_by_state(filings, run).filter(is_month("release_month", run.months))


def filter_by_period(filings: DataFrame, run: Run) -> DataFrame:
    """Filter released filings to the run's reference months. The census covers earlier ones."""
    return released(filings, run).filter(is_month("ano_mes", run.months))


def filter_run_filings(filings: DataFrame, run: Run) -> DataFrame:
    """Apply the run's state, period and education filters to select the panel's filings."""
    return filter_by_period(filings, run).filter(
        has_counted_education(run.excluded_education)
    )


def with_movement_type(filings: DataFrame) -> DataFrame:
    """Add the `movimentacao` column if missing. Pre-aggregated totals already have it."""
    if "movimentacao" in filings.columns:
        return filings
    return filings.withColumn("movimentacao", movement_label())


def with_flows(filings: DataFrame) -> DataFrame:
    """Add each row's contribution to hires, separations (negative) and the net balance."""
    amount = F.coalesce(feed_weight() * F.col("saldo_movimentacao"), F.lit(0))
    return (
        with_movement_type(filings)
        .withColumn("saldo", amount)
        .selectExpr(
            "*",
            f"if(movimentacao = '{HIRE}', saldo, 0) AS admitido",
            f"if(movimentacao = '{SEPARATION}', saldo, 0) AS demitido",
        )
    )


def release_totals(movements: DataFrame) -> DataFrame:
    """Aggregate movements by release, state and flow key, without negating cancellations.

    Both corrected and literal wage totals are included; Spark prunes whichever a caller drops.
    """
    return (
        with_movement_type(movements)
        .withColumns({"cents": wage_cents(), "literal_cents": literal_wage_cents()})
        .groupBy(*RELEASE_KEY, "sigla_uf", *FLOW_KEY)
        .agg(
            F.count("*").alias("records"),
            total("saldo_movimentacao").alias("saldo_movimentacao"),
            sum_cents_as_decimal("cents").alias("salario"),
            sum_cents_as_decimal("literal_cents").alias("salario_literal"),
        )
    )


def run_totals(movements: DataFrame, run: Run) -> DataFrame:
    """Return the release totals for the run's state and release months."""
    return release_totals(released(movements, run))


def reconcile_feeds(movements: DataFrame, run: Run) -> DataFrame:
    """Compute net head count and wages per flow key: on-time plus late minus cancelled.

    Uses a single signed sum, so a key revised in multiple releases is not double-counted.
    """
    return (
        with_flows(filter_by_period(movements, run))
        .withColumn("cents", feed_weight() * wage_cents())
        .groupBy(*FLOW_KEY)
        .agg(*sums("saldo"), sum_cents_as_decimal("cents").alias("salario"))
    )


def monthly_flows(
    filings: DataFrame, run: Run, by: tuple[str, ...] = CELL_KEY
) -> DataFrame:
    """Aggregate net hires, separations and balance for each month and group that has filings."""
    return (
        with_flows(filter_run_filings(filings, run))
        .groupBy("ano_mes", *by)
        .agg(*sums(*FLOWS))
        .select(*year_and_month("ano_mes"), *by, *FLOWS)
    )
