"""Revisions that the latest releases make to previously published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.columns import total
from stockflow.functions.months import year_and_month
from stockflow.operators.series import fill_months
from stockflow.plans import census, panel
from stockflow.schema import CELL_KEY


def panel_restatement(filings: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Return the panel rows for earlier months that the releases of the run's last month revise.

    Avoids building the old and new panels in full. A single pass over the ledger aggregates the
    latest entries separately, and only the revised cells are rolled forward.
    """
    latest_month = run.months.last
    opening_stock = census.recode_active_links(links, run.census_year, run.state)
    ledger = panel.build_ledger(
        filings.withColumn("is_new", F.col("release_month") == latest_month),
        opening_stock.withColumn("is_new", F.lit(False)),
        run,
        by=(*CELL_KEY, "is_new"),
    )
    is_new = F.col("is_new")
    was_published = F.col("ano_mes") < latest_month
    flows_changed = (F.col("admitido_change") != 0) | (F.col("demitido_change") != 0)
    cell_window = Window.partitionBy(*CELL_KEY)
    revised_cells = (
        ledger.groupBy(*CELL_KEY, "ano_mes")
        .agg(
            total(F.when(is_new, F.col("admitido"))).alias("admitido_change"),
            total(F.when(is_new, F.col("demitido"))).alias("demitido_change"),
            total(F.when(~is_new, F.col("saldo"))).alias("old_saldo"),
            F.sum("saldo").alias("new_saldo"),
            F.bool_and(is_new).alias("new_cell"),
        )
        .withColumns(
            {
                "new_cell": F.bool_and("new_cell").over(cell_window),
                "is_revised": F.bool_or(was_published & flows_changed).over(
                    cell_window
                ),
            }
        )
        .filter("is_revised")
        .drop("is_revised")
    )
    stock_cols = {"old_estoque": "old_saldo", "new_estoque": "new_saldo"}
    change_cols = ("admitido_change", "demitido_change")
    return (
        fill_months(
            revised_cells, (*CELL_KEY, "new_cell"), run.panel_months, running=stock_cols
        )
        .filter(
            was_published
            & (flows_changed | (F.col("old_estoque") != F.col("new_estoque")))
        )
        .select(
            *year_and_month("ano_mes"), *CELL_KEY, *change_cols, *stock_cols, "new_cell"
        )
    )
