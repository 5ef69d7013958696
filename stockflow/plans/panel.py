"""The employment panel: census stock carried forward month by month with net flows.

Stock is a sum of ledger entries, so coarser-grained panels are aggregated directly from the ledger
instead of from the much larger cell-level panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.columns import sums, total
from stockflow.functions.months import year_and_month
from stockflow.operators.series import accumulate_months
from stockflow.plans import census
from stockflow.plans.flows import FLOWS, filter_run_filings, with_flows
from stockflow.schema import CELL_KEY, CELL_SCHEMA


def flow_entries(
    filings: DataFrame, run: Run, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Build ledger entries for the filings included in the run."""
    return with_flows(filter_run_filings(filings, run)).select(*by, "ano_mes", *FLOWS)


def opening_entries(
    stock: DataFrame, month: int, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Convert stock to opening-balance entries for `month`, with zero hires and separations."""
    return stock.selectExpr(
        *by,
        f"{month} AS ano_mes",
        "0L AS admitido",
        "0L AS demitido",
        "bigint(estoque) AS saldo",
    )


def build_ledger(
    filings: DataFrame, stock: DataFrame, run: Run, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Union the run's flow entries with its opening stock (`estoque` per group)."""
    opening = opening_entries(stock, run.opening_month, by)
    return flow_entries(filings, run, by).unionByName(opening)


def build_census_ledger(
    filings: DataFrame, links: DataFrame, run: Run, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Build the run's ledger using active census employment links as the opening stock."""
    return build_ledger(
        filings, census.recode_active_links(links, run.census_year, run.state), run, by
    )


def stock_at_month_end(month: int) -> Column:
    """Return an aggregate expression that sums ledger balances through the end of `month`."""
    return total(F.when(F.col("ano_mes") <= month, F.col("saldo")))


def closing_stock(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Compute each cell's `estoque` in the run's last month without building the full panel."""
    entries = build_census_ledger(filings, links, run)
    return entries.groupBy(*CELL_KEY).agg(F.sum("saldo").alias("estoque"))


def panel_month() -> Column:
    """Return a panel row's month as yyyyMM."""
    return F.expr("ano * 100 + mes")


def panel_schema(run: Run) -> str:
    """Return the DDL schema of the run's cell-level panel."""
    return (
        f"ano int, mes int, {CELL_SCHEMA}, admitido bigint, demitido bigint, saldo bigint, "
        f"estoque bigint, {run.lag_column} bigint"
    )


def roll_forward(
    entries: DataFrame, run: Run, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Accumulate ledger entries into one row per group and run month, including the opening month.

    Entries are partially aggregated before the first shuffle, so large municipalities do not cause
    skew. Stock may be negative, which indicates a mismatch between the census and the filings.
    """
    monthly = entries.groupBy(*by, "ano_mes").agg(*sums(*FLOWS))
    return (
        accumulate_months(monthly, by, run.panel_months, "saldo", run.lag)
        .select(*year_and_month("ano_mes"), *by, *FLOWS, "running", "lagged")
        .withColumnsRenamed({"running": "estoque", "lagged": run.lag_column})
    )


def stock_panel(
    filings: DataFrame, links: DataFrame, run: Run, by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Compute monthly hires, separations, stock and lagged stock by cell key or a subset of it.

    In the opening month `saldo` holds the census count, so exclude that month when summing
    balances.
    """
    return roll_forward(build_census_ledger(filings, links, run, by), run, by)


def cell_lookup(
    filings: DataFrame,
    links: DataFrame,
    run: Run,
    month: int,
    cell: Sequence[int | None],
) -> DataFrame:
    """Return one panel row, filtering by cell before the roll-forward and by month after it."""
    entries = build_census_ledger(filings, links, run)
    for name, code in zip(CELL_KEY, cell, strict=True):
        entries = entries.filter(F.col(name).eqNullSafe(code))
    return roll_forward(entries, run).filter(panel_month() == month)
