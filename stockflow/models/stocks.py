"""Reconciliation of panel stocks where the census and filings disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import Run, add_months
from stockflow.functions.codes import state_of
from stockflow.functions.columns import total
from stockflow.functions.months import months_between, year_and_month
from stockflow.operators.raking import rake_to_non_negative
from stockflow.operators.series import fill_months
from stockflow.plans import census, panel
from stockflow.schema import CELL_KEY, DEMOGRAPHICS, MUNICIPALITY_KEY


def benchmarked_stock_panel(
    filings: DataFrame, links: DataFrame, run: Run
) -> DataFrame:
    """Return each cell's monthly stock and a `benchmarked_stock` that matches the next census.

    Rebasing the panel on a new census creates a discontinuity in every series. Instead, the
    discrepancy is interpolated linearly over the twelve months up to that census and applied in
    full afterwards. Cells that appear only in the new census are interpolated from zero.
    """
    benchmark_month = add_months(run.opening_month, 12)
    if benchmark_month > run.months.last:
        raise ValueError("the run ends before the next census")
    next_census = census.recode_active_links(
        links, run.census_year + 1, run.state
    ).select(*CELL_KEY, F.lit(benchmark_month).alias("ano_mes"), "estoque")
    monthly = (
        panel.build_census_ledger(filings, links, run)
        .unionByName(next_census, allowMissingColumns=True)
        .groupBy(*CELL_KEY, "ano_mes")
        .agg(
            total("saldo").alias("saldo"),
            (total("estoque") - panel.stock_at_month_end(benchmark_month)).alias(
                "miss"
            ),
        )
        .withColumn("miss", F.sum("miss").over(Window.partitionBy(*CELL_KEY)))
    )
    months_elapsed = F.least(months_between(run.opening_month, "ano_mes"), F.lit(12))
    benchmarked = F.col("estoque") + F.col("miss") * months_elapsed / 12
    stocks = fill_months(
        monthly, (*CELL_KEY, "miss"), run.panel_months, running={"estoque": "saldo"}
    )
    return stocks.select(
        *year_and_month("ano_mes"),
        *CELL_KEY,
        "estoque",
        benchmarked.alias("benchmarked_stock"),
    )


def rake_negative_stock(
    filings: DataFrame, links: DataFrame, run: Run, n_iter: int = 20
) -> DataFrame:
    """Return each cell's closing stock and a non-negative `raked_stock`.

    Raking approximately preserves each state's totals per demographic group. Municipal totals are
    scaled last, so they match most closely.
    """
    closing = panel.closing_stock(filings, links, run).withColumn("state", state_of())
    margins = [DEMOGRAPHICS, MUNICIPALITY_KEY]
    raked = rake_to_non_negative(
        closing, "estoque", "raked_stock", ["state"], margins, n_iter
    )
    return raked.drop("state")
