"""Wage levels, payrolls, gaps and inequality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import MonthRange, Run
from stockflow.functions.columns import (
    prevent_filter_pushdown,
    ratio,
    snap_to_zero,
    sums,
    total,
)
from stockflow.functions.months import is_month, months_between, year_and_month, year_of
from stockflow.functions.movements import feed_weight, is_filed_hire
from stockflow.functions.wages import (
    MONEY_TOTAL_TYPE,
    cents_to_decimal,
    sum_cents_as_decimal,
    wage_cents,
)
from stockflow.operators.distribution import gini, percentile, with_cumulative_weight
from stockflow.operators.series import fill_months, running_total, series_window
from stockflow.plans import census
from stockflow.plans.flows import filter_run_filings
from stockflow.schema import DECLARED_RACES, MUNICIPALITY_KEY

WHITE, MAN, WOMAN = 1, 1, 3
# Each log-scale bucket spans a wage range of about 6% and is ranked by a single task.
_BUCKETS_PER_LOG_UNIT = 16


def filter_positive_wages(movements: DataFrame) -> DataFrame:
    """Filter to movements with a positive wage, adding the wage as a `cents` column."""
    return movements.withColumn("cents", prevent_filter_pushdown(wage_cents())).filter(
        F.col("cents") > 0
    )


def filter_paid_hires(movements: DataFrame) -> DataFrame:
    """Filter to filed hires with a valid month and a positive wage, adding `cents` and `ano`."""
    hires = movements.filter(is_filed_hire() & is_month("ano_mes"))
    return filter_positive_wages(hires).withColumn("ano", year_of("ano_mes"))


def _hire_and_pay_aggregates() -> list[Column]:
    return [
        F.count("*").alias("hires"),
        F.sum(F.col("cents").cast("double")).alias("pay"),
    ]


def wage_bill_panel(movements: DataFrame, links: DataFrame, run: Run) -> DataFrame:
    """Compute each municipality's monthly payroll.

    Payroll is census pay plus cumulative hiring wages minus cumulative separation wages.
    """
    sign = F.col("saldo_movimentacao")
    pay = F.col("valor_remuneracao_media")
    wage_changes = filter_run_filings(movements, run).select(
        "id_municipio", "ano_mes", sign, (feed_weight() * wage_cents()).alias("cents")
    )
    opening_payroll = census.recode_active_links(
        links, run.census_year, run.state
    ).select(
        "id_municipio",
        F.lit(run.opening_month).alias("ano_mes"),
        F.when((pay > 0) & (pay < float("inf")), pay).alias("payroll"),
    )
    monthly_totals = (
        wage_changes.unionByName(opening_payroll, allowMissingColumns=True)
        .groupBy("id_municipio", "ano_mes")
        .agg(
            sum_cents_as_decimal(F.when(sign == 1, F.col("cents"))).alias("hired"),
            sum_cents_as_decimal(F.when(sign != 1, F.col("cents"))).alias("separated"),
            total("payroll").alias("payroll"),
        )
    )
    time_window = series_window(MUNICIPALITY_KEY)
    net_wages = running_total(F.col("hired") - F.col("separated"), time_window).cast(
        "double"
    )
    return fill_months(monthly_totals, MUNICIPALITY_KEY, run.panel_months).select(
        *year_and_month("ano_mes"),
        "id_municipio",
        F.col("hired").cast(MONEY_TOTAL_TYPE).alias("hired_wages"),
        F.col("separated").cast(MONEY_TOTAL_TYPE).alias("separated_wages"),
        snap_to_zero(running_total("payroll", time_window) + net_wages, 0.001).alias(
            "wage_bill"
        ),
    )


def average_wages(movements: DataFrame) -> DataFrame:
    """Compute mean hiring and separation wages per municipality and month, net of cancellations."""
    sign = F.col("saldo_movimentacao")

    def count_movements(direction: int) -> Column:
        return total(F.when(sign == direction, feed_weight()))

    def compute_mean_wage(direction: int) -> Column:
        total_wages = sum_cents_as_decimal(
            F.when(sign == direction, feed_weight() * F.col("cents"))
        )
        return ratio(total_wages.cast("double"), count_movements(direction))

    hire_wage = F.col("hire_wage")
    return (
        filter_positive_wages(movements.filter(is_month("ano_mes") & sign.isin(1, -1)))
        .groupBy("id_municipio", "ano_mes")
        .agg(
            count_movements(1).alias("hires"),
            count_movements(-1).alias("separations"),
            compute_mean_wage(1).alias("hire_wage"),
            compute_mean_wage(-1).alias("separation_wage"),
        )
        .withColumn(
            "wage_ratio", F.when(hire_wage > 0, ratio(hire_wage, "separation_wage"))
        )
    )


def hiring_wage_gaps(movements: DataFrame) -> DataFrame:
    """Compute hiring wages by race and sex relative to white men's in the same state and year.

    `raw_ratio` compares unadjusted means. `matched_ratio` compares a group's pay with that of the
    reference group (white men) in the same occupation and education level. It covers only the
    hires that have such a match, counted in `matched_hires`.
    """
    market_cols = ("sigla_uf", "ano")
    demographic_cols = ("raca", "sexo")
    job_cols = ("ocupacao", "grau_instrucao")

    def get_reference_value(value: Column, *partition_cols: str) -> Column:
        reference_value = F.when(
            (F.col("raca") == WHITE) & (F.col("sexo") == MAN), value
        )
        return F.max(reference_value).over(Window.partitionBy(*partition_cols))

    hires, pay = F.col("hires"), F.col("pay")
    counterfactual_pay = get_reference_value(pay, *market_cols, *job_cols) * (
        hires / get_reference_value(hires, *market_cols, *job_cols)
    )
    is_matched = F.col("pay_at_par").isNotNull()
    has_race_and_sex = F.col("raca").isin(*DECLARED_RACES) & F.col("sexo").isin(
        MAN, WOMAN
    )
    return (
        filter_paid_hires(movements.filter(has_race_and_sex))
        .groupBy(*market_cols, *job_cols, *demographic_cols)
        .agg(*_hire_and_pay_aggregates())
        .withColumn("pay_at_par", counterfactual_pay)
        .groupBy(*market_cols, *demographic_cols)
        .agg(
            *sums("hires", "pay"),
            total(F.when(is_matched, hires)).alias("matched_hires"),
            (F.sum(F.when(is_matched, pay)) / F.sum("pay_at_par")).alias(
                "matched_ratio"
            ),
        )
        .withColumn(
            "raw_ratio", pay / hires / get_reference_value(pay / hires, *market_cols)
        )
        .select(
            *market_cols,
            *demographic_cols,
            "hires",
            "raw_ratio",
            "matched_hires",
            "matched_ratio",
        )
    )


def wage_inequality(movements: DataFrame) -> DataFrame:
    """Compute exact hiring wage percentiles and the Gini coefficient per municipality and year."""
    group_cols = ("id_municipio", "ano")
    histogram = (
        filter_paid_hires(movements)
        .groupBy(*group_cols, "cents")
        .agg(F.count("*").alias("hires"))
    )
    wage_bucket = F.floor(F.log("cents") * _BUCKETS_PER_LOG_UNIT)
    return (
        with_cumulative_weight(histogram, group_cols, ["cents"], "hires", wage_bucket)
        .groupBy(*group_cols)
        .agg(
            *sums("hires"),
            *(
                cents_to_decimal(percentile("cents", percent)).alias(f"p{percent}")
                for percent in (10, 50, 90)
            ),
            snap_to_zero(gini("cents", "hires"), 1e-9).alias("gini"),
        )
    )


def fixed_mix_wage_index(movements: DataFrame, months: MonthRange) -> DataFrame:
    """Compute a chained Laspeyres index of each state's hiring wages (first month = 100).

    Each month's `link` reprices the previous month's hires at the current month's mean wages, over
    the (section, education) strata with hires in both months. Changes in the composition of hires
    therefore do not affect it.
    """
    stratum_cols = ("sigla_uf", "secao", "grau_instrucao")

    def lag_in_stratum(col_name: str) -> Column:
        return F.lag(col_name).over(series_window(stratum_cols))

    is_consecutive = months_between("last_hired", "ano_mes") == 1
    matched_totals = (
        filter_paid_hires(movements.filter(is_month("ano_mes", months)))
        .groupBy(*stratum_cols, "ano_mes")
        .agg(*_hire_and_pay_aggregates())
        .withColumn("last_hired", lag_in_stratum("ano_mes"))
        .withColumns(
            {
                "before": F.when(is_consecutive, lag_in_stratum("pay")),
                "repriced": F.when(
                    is_consecutive,
                    lag_in_stratum("hires") * F.col("pay") / F.col("hires"),
                ),
            }
        )
        .groupBy("sigla_uf", "ano_mes")
        .agg(F.count("before").alias("strata"), *sums("before", "repriced"))
    )
    cumulative_window = series_window(["sigla_uf"]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        fill_months(matched_totals, ["sigla_uf"], months)
        .withColumn("link", F.coalesce(ratio("repriced", "before"), F.lit(1.0)))
        .withColumn("wage_index", 100 * F.product("link").over(cumulative_window))
        .drop("before", "repriced")
    )
