"""Employment indicators by geography and demographic group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.codes import state_of
from stockflow.functions.columns import ratio, sums
from stockflow.functions.months import year_and_month, year_of
from stockflow.operators.joins import grand_total
from stockflow.operators.series import (
    fill_months,
    moving_total,
    running_total,
    series_window,
)
from stockflow.plans import census, panel
from stockflow.schema import DEMOGRAPHICS, MUNICIPALITY_KEY


def census_cell_shares(
    links: DataFrame, year: int, state: str | None = None
) -> DataFrame:
    """Compute each cell's share of total employment at the census date."""
    cells = census.census_baseline(links, year, state).drop("ano")
    return cells.withColumn("total_links", grand_total(cells, "estoque")).withColumn(
        "share", F.col("estoque") / F.col("total_links")
    )


def stock_growth_rollup(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Roll up monthly employment and its growth over the lag by municipality, state and country."""
    month_cols = ["ano", "mes"]
    grouping_sets = [
        [*month_cols, "state", "id_municipio"],
        [*month_cols, "state"],
        month_cols,
    ]
    level = (
        F.when(F.grouping("state") == 1, "country")
        .when(F.grouping("id_municipio") == 1, "state")
        .otherwise("municipality")
    )
    measures = ("admitido", "demitido", "estoque", run.lag_column)
    growth = ratio(F.col("estoque") - F.col(run.lag_column), run.lag_column)
    return (
        panel.stock_panel(filings, links, run, by=MUNICIPALITY_KEY)
        .withColumn("state", state_of())
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.alias("level"), *sums(*measures))
        .select(
            "level",
            "state",
            "id_municipio",
            *month_cols,
            *measures,
            growth.alias("growth"),
        )
    )


def demographic_cube(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Aggregate monthly flows and employment over every combination of education, race and sex.

    `totalled` is the grouping ID, which distinguishes subtotals from null codes. It is a bitmask
    of the rolled-up dimensions: 4 for education, 2 for race and 1 for sex.
    """
    month_cols = ["ano", "mes"]
    grouping_sets = [month_cols]
    for dimension in DEMOGRAPHICS:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    total_stock = F.when(F.col("totalled") == len(grouping_sets) - 1, F.col("estoque"))
    share = F.try_divide(
        "estoque", F.sum(total_stock).over(Window.partitionBy(*month_cols))
    )
    measures = ("admitido", "demitido", "estoque")
    return (
        panel.stock_panel(filings, links, run, by=DEMOGRAPHICS)
        .groupingSets(grouping_sets, *month_cols, *DEMOGRAPHICS)
        .agg(F.grouping_id().cast("int").alias("totalled"), *sums(*measures))
        .select(
            *month_cols,
            "totalled",
            *DEMOGRAPHICS,
            *measures,
            share.alias("stock_share"),
        )
    )


def build_municipal_series(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Build the municipality-level panel with an `ano_mes` column, excluding the opening month."""
    return (
        panel.stock_panel(filings, links, run, by=MUNICIPALITY_KEY)
        .withColumn("ano_mes", panel.panel_month())
        .filter(F.col("ano_mes") > run.opening_month)
    )


def turnover_rates(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Compute each municipality's annual hires and separations relative to mean employment."""
    return (
        build_municipal_series(filings, links, run)
        .groupBy("id_municipio", "ano")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.sum("admitido").alias("hires"),
            (-F.sum("demitido")).alias("separations"),
            F.avg("estoque").alias("mean_stock"),
        )
        .withColumns(
            {
                "hire_rate": ratio("hires", "mean_stock"),
                "separation_rate": ratio("separations", "mean_stock"),
                "turnover_rate": ratio(F.least("hires", "separations"), "mean_stock"),
            }
        )
    )


def cumulative_balances(filings: DataFrame, run: Run) -> DataFrame:
    """Compute monthly, year-to-date and rolling 12-month net job change per municipality."""
    flows = panel.flow_entries(filings, run, MUNICIPALITY_KEY)
    monthly_balances = flows.groupBy("id_municipio", "ano_mes").agg(*sums("saldo"))
    return (
        fill_months(monthly_balances, MUNICIPALITY_KEY, run.months)
        .select("id_municipio", *year_and_month("ano_mes"), "ano_mes", "saldo")
        .withColumns(
            {
                "saldo_year": running_total(
                    "saldo", series_window(["id_municipio", "ano"])
                ),
                "saldo_12_months": moving_total(
                    "saldo", series_window(MUNICIPALITY_KEY), -11, 0
                ),
            }
        )
        .drop("ano_mes")
    )


def top_job_creators(filings: DataFrame, run: Run, top_n: int = 5) -> DataFrame:
    """Return the top and bottom `top_n` municipalities by net job change per state and year."""
    sort_key = F.when(F.col("side") == "top", -F.col("saldo")).otherwise(F.col("saldo"))
    rank_window = Window.partitionBy("state", "ano", "side").orderBy(
        sort_key, "id_municipio"
    )
    return (
        panel.flow_entries(filings, run, MUNICIPALITY_KEY)
        .filter(F.col("id_municipio").isNotNull())
        .groupBy("id_municipio", year_of("ano_mes").alias("ano"))
        .agg(*sums("saldo"))
        .withColumns({"state": state_of(), "side": F.explode(F.lit(["top", "bottom"]))})
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("state", "ano", "side", "position", "id_municipio", "saldo")
    )
