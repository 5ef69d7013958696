"""Literal mode: the legacy calculation, kept to reproduce previously published figures.

It differs from corrected mode in five ways.

* Release totals are cross-joined per key instead of summed: each on-time total is combined with
  every late and every cancelled total, so a key revised in several releases is overcounted.
* Rows exist for every combination of the key values in the on-time feed, and corrections outside
  that grid are dropped.
* Months are not validated, and the lag counts rows instead of months.
* The census is always dated December 2021, and census-only cells are not carried forward.
* Wages are parsed by stripping their punctuation.

A `totals` argument takes the result of `flows.run_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.columns import total
from stockflow.functions.months import format_period, split_period, year_and_month
from stockflow.functions.movements import has_counted_education
from stockflow.functions.wages import MONEY_TOTAL_TYPE
from stockflow.operators.grid import Grid, complete_grid, with_zero_rows
from stockflow.operators.series import running_total
from stockflow.plans.flows import FLOWS
from stockflow.plans.panel import opening_entries
from stockflow.schema import (
    CANCELLED,
    CELL_KEY,
    FEEDS,
    FLOW_KEY,
    HIRE,
    LATE,
    ON_TIME,
    SEPARATION,
)
from stockflow.workspace import materialize

OPENING_MONTH = 202112


def on_time(totals: DataFrame) -> DataFrame:
    """Filter totals to the on-time feed, which defines the grid."""
    return totals.filter(F.col("feed") == ON_TIME)


def materialize_head_counts(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the totals with only the required measures, as grids scan them repeatedly."""
    return materialize(
        totals.select("feed", *FLOW_KEY, "saldo_movimentacao", *extra_columns), "totals"
    )


def on_time_grid(totals: DataFrame) -> DataFrame:
    """Return the on-time totals plus a zero row for every missing combination of key values."""
    on_time_totals = on_time(totals).select(
        *FLOW_KEY, "saldo_movimentacao", F.col("salario_literal").alias("salario")
    )
    return complete_grid(on_time_totals, FLOW_KEY, ["saldo_movimentacao", "salario"])


def reconcile_feeds(totals: DataFrame) -> DataFrame:
    """Compute net head count and wages for each combination of a key's totals across the feeds.

    A key has at most one total per release, so the number of releases bounds the fan-out.
    """
    totals = materialize_head_counts(totals, "salario_literal")
    grid = Grid.observed_in(on_time(totals), FLOW_KEY)
    measures = F.struct("saldo_movimentacao", "salario_literal")
    pairings = (
        grid.restrict(totals)
        .groupBy(*FLOW_KEY)
        .agg(
            *(
                F.collect_list(F.when(F.col("feed") == feed, measures)).alias(feed)
                for feed in FEEDS
            )
        )
    )
    for feed in FEEDS:
        pairings = pairings.withColumn(feed, F.explode_outer(feed))

    def compute_net(measure: str) -> Column:
        amounts = {feed: F.coalesce(F.col(feed)[measure], F.lit(0)) for feed in FEEDS}
        return amounts[ON_TIME] + amounts[LATE] - amounts[CANCELLED]

    net_totals = pairings.select(
        *FLOW_KEY,
        compute_net("saldo_movimentacao").alias("saldo"),
        compute_net("salario_literal").cast(MONEY_TOTAL_TYPE).alias("salario"),
    )
    return with_zero_rows(net_totals, grid.absent_from(totals), ["saldo", "salario"])


def _sum_over_pairings() -> Column:
    """Sum a key's net head count over the cross product of its feeds, without exploding rows.

    Each total is weighted by the product of the other two feeds' row counts (at least 1 each).
    """
    amounts, row_counts = {}, {}
    for feed in FEEDS:
        in_feed = F.col("feed") == feed
        amounts[feed] = total(F.when(in_feed, F.col("saldo_movimentacao")))
        row_counts[feed] = F.greatest(F.count_if(in_feed), F.lit(1))
    return (
        amounts[ON_TIME] * row_counts[LATE] * row_counts[CANCELLED]
        + amounts[LATE] * row_counts[ON_TIME] * row_counts[CANCELLED]
        - amounts[CANCELLED] * row_counts[ON_TIME] * row_counts[LATE]
    )


def monthly_flows(
    totals: DataFrame, run: Run, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Aggregate hires, separations and balance for every month and group of the on-time grid.

    `by` must be the cell key or a subset of it that includes `grau_instrucao`.
    """
    totals = materialize_head_counts(totals).withColumn(
        "period", format_period("ano_mes")
    )
    grid = Grid.observed_in(on_time(totals), [*FLOW_KEY, "period"])

    def sum_for_type(movement_type: str) -> Column:
        return total(F.when(F.col("movimentacao") == movement_type, F.col("paired")))

    grid_totals = grid.over(FLOW_KEY).restrict(totals)
    flows = (
        grid_totals.groupBy("period", *FLOW_KEY)
        .agg(_sum_over_pairings().alias("paired"))
        .groupBy("period", *by)
        .agg(
            sum_for_type(HIRE).alias("admitido"),
            sum_for_type(SEPARATION).alias("demitido"),
        )
        .withColumn("saldo", F.col("admitido") + F.col("demitido"))
    )
    return (
        with_zero_rows(
            flows, grid.over(["period", *by]).absent_from(grid_totals), FLOWS
        )
        .filter(has_counted_education(run.excluded_education))
        .select(*split_period("period"), *by, *FLOWS)
    )


def stock_panel(totals: DataFrame, baseline: DataFrame, run: Run) -> DataFrame:
    """Union literal flows with one opening row per census cell; add running and lagged stock."""
    opening = opening_entries(baseline, OPENING_MONTH).select(
        *year_and_month("ano_mes"), *CELL_KEY, *FLOWS, F.lit(True).alias("is_opening")
    )
    entries = (
        monthly_flows(totals, run)
        .withColumn("is_opening", F.lit(False))
        .unionByName(opening)
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(
        F.asc_nulls_last("ano"), F.asc_nulls_last("mes"), "is_opening"
    )
    stock_columns = {
        "estoque": running_total("saldo", cell_window),
        run.lag_column: running_total("saldo", cell_window, rows_back=run.lag),
    }
    return entries.withColumns(stock_columns).drop("is_opening")
