"""Consistency checks between the census and the filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import Run, add_months
from stockflow.functions.codes import CENSUS_RECODING
from stockflow.functions.columns import total
from stockflow.functions.months import to_ordinal
from stockflow.operators.series import series_window
from stockflow.plans import census, panel
from stockflow.schema import CELL_KEY


def unmapped_census_codes(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count census values that map to no feed code and flag whether the dictionary lists them."""
    unmapped = (
        F.when(
            F.isnull(recode(name)),
            F.struct(F.lit(name).alias("nome_coluna"), F.col(name).alias("chave")),
        )
        for name, (_, recode) in CENSUS_RECODING.items()
    )
    join_keys = ["nome_coluna", "chave"]
    known_codes = (
        dictionary.select(*join_keys)
        .distinct()
        .withColumn("in_dictionary", F.lit(True))
    )
    return (
        links.select("ano", F.explode(F.array(*unmapped)).alias("code"))
        .filter(F.col("code").isNotNull())
        .select("ano", "code.*")
        .groupBy("ano", *join_keys)
        .agg(F.count("*").alias("links"))
        .join(known_codes, join_keys, "left")
        .select(
            "ano",
            *join_keys,
            "links",
            F.isnotnull("in_dictionary").alias("in_dictionary"),
        )
    )


def negative_stock_spells(panel_df: DataFrame, run: Run) -> DataFrame:
    """Return one row per cell and period of consecutive months with negative stock."""
    month = F.col("ano_mes")
    # Gaps and islands: month ordinal minus row number is constant across consecutive months.
    spell_id = to_ordinal("ano_mes") - F.row_number().over(series_window(CELL_KEY))
    return (
        panel_df.filter(F.col("estoque") < 0)
        .withColumn("ano_mes", panel.panel_month())
        .withColumn("stretch", spell_id)
        .groupBy(*CELL_KEY, "stretch")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.min("estoque").alias("lowest_stock"),
            F.min_by(month, F.struct("estoque", month)).alias("lowest_month"),
            (F.max(month) == run.months.last).alias("ongoing"),
        )
        .drop("stretch")
    )


def census_benchmark_gap(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Compare each cell's stock after a year of flows with its count in the next census."""
    next_census = census.recode_active_links(
        links, run.census_year + 1, run.state
    ).select(*CELL_KEY, "estoque")
    found_in = (
        F.when(F.count("estoque") == 0, "panel")
        .when(F.count("ano_mes") == 0, "census")
        .otherwise("both")
    )
    panel_stock = panel.stock_at_month_end(add_months(run.opening_month, 12))
    return (
        panel.build_census_ledger(filings, links, run)
        .unionByName(next_census, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(
            panel_stock.alias("panel_stock"),
            total("estoque").alias("census_stock"),
            (panel_stock - total("estoque")).alias("gap"),
            found_in.alias("found_in"),
        )
    )
