"""Audits of literal-mode errors, used to explain discontinuities in published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.columns import sums, total
from stockflow.operators.grid import Grid
from stockflow.plans import flows, literal
from stockflow.schema import FLOW_KEY, ON_TIME
from stockflow.workspace import materialize


def double_count_audit(movements: DataFrame, run: Run) -> DataFrame:
    """Compare corrected and literal flows per month and municipality."""
    totals = flows.run_totals(movements, run).drop(
        "records", "salario", "salario_literal"
    )
    totals = materialize(totals, "run-totals")
    corrected = flows.monthly_flows(totals, run, by=("id_municipio",))
    legacy = literal.monthly_flows(totals, run, by=("id_municipio", "grau_instrucao"))
    legacy = legacy.withColumnsRenamed(
        {name: f"{name}_literal" for name in flows.FLOWS}
    )
    measures = ("admitido", "demitido", "admitido_literal", "demitido_literal")
    return (
        corrected.unionByName(legacy, allowMissingColumns=True)
        .groupBy("ano", "mes", "id_municipio")
        .agg(
            *(total(name).alias(name) for name in measures),
            (total("saldo_literal") - total("saldo")).alias("saldo_error"),
        )
    )


def lost_corrections(movements: DataFrame, run: Run) -> DataFrame:
    """Aggregate corrections outside the on-time grid by their first unmatched key column."""
    totals = literal.materialize_head_counts(
        flows.run_totals(movements, run), "records"
    )
    grid = Grid.observed_in(literal.on_time(totals), FLOW_KEY)
    return (
        grid.with_stray_key(totals.filter(F.col("feed") != ON_TIME), "reason")
        .filter(F.col("reason").isNotNull())
        .groupBy("feed", "ano_mes", "reason")
        .agg(*sums("records", "saldo_movimentacao"))
    )
