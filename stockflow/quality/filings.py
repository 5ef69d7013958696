"""Validity, completeness and timeliness checks for filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import MonthRange, Run, add_months
from stockflow.functions.codes import EDUCATION_LEVELS, state_of
from stockflow.functions.columns import ratio, sums, total
from stockflow.functions.months import is_month, months_between, year_of
from stockflow.functions.wages import literal_wage_cents, cents_to_decimal, wage_cents
from stockflow.operators.distribution import percentile, with_cumulative_weight
from stockflow.operators.series import fill_months, running_total, series_window
from stockflow.plans.flows import filter_by_state, released, with_flows
from stockflow.schema import DEMOGRAPHICS, ON_TIME, RELEASE_KEY
from stockflow.sinks.datasets import write_split_by_flag

# Accepted code values in the feeds.
VALID_SIGNS = (1, -1)
VALID_EDUCATION_CODES = (*EDUCATION_LEVELS, 80, 99)
VALID_RACE_CODES = (1, 2, 3, 4, 5, 6, 9)
VALID_SEX_CODES = (1, 3, 9)


def rules() -> dict[str, Column]:
    """Return the movement validation predicates by rule name. A null result is a violation."""
    return {
        "month": is_month("ano_mes") & (F.col("ano_mes") <= F.col("release_month")),
        "sign": F.col("saldo_movimentacao").isin(*VALID_SIGNS),
        "place": F.col("id_municipio").between(100000, 999999)
        & (state_of() == F.col("sigla_uf")),
        "education": F.col("grau_instrucao").isin(*VALID_EDUCATION_CODES),
        "race": F.col("raca").isin(*VALID_RACE_CODES),
        "sex": F.col("sexo").isin(*VALID_SEX_CODES),
        "wage": wage_cents() > 0,
    }


def validate_movements(movements: DataFrame, folder: str) -> DataFrame:
    """Split movements into valid and quarantine tables; count violations per release and rule.

    The tables are `<folder>/movements/quarantined=false` and `.../quarantined=true`. The column
    `broken_rules` lists a row's violations, separated by commas.
    """
    checks = rules()
    failed_names = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    broken_rules = F.col("broken_rules")
    checked_df = movements.withColumn("broken_rules", F.concat_ws(",", *failed_names))
    valid_df, quarantined_df = write_split_by_flag(
        checked_df, folder, "movements", "quarantined", broken_rules != ""
    )
    violations = {name: F.find_in_set(F.lit(name), broken_rules) > 0 for name in checks}
    violations["any"] = broken_rules != ""
    return (
        valid_df.unionByName(quarantined_df)
        .groupBy(*RELEASE_KEY)
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .unpivot([*RELEASE_KEY, "records"], list(violations), "rule", "violations")
        .select(*RELEASE_KEY, "rule", "records", "violations")
    )


def wage_readings(movements: DataFrame) -> DataFrame:
    """Parse each distinct wage string in corrected and literal mode and flag mismatches."""
    return (
        movements.groupBy("salario")
        .agg(F.count("*").alias("records"))
        .withColumns(
            {
                "wage": cents_to_decimal(wage_cents()),
                "wage_literal": cents_to_decimal(literal_wage_cents()),
            }
        )
        .withColumn("differs", ~F.col("wage").eqNullSafe(F.col("wage_literal")))
    )


def release_coverage(
    movements: DataFrame, run: Run, min_volume_ratio: float = 0.5
) -> DataFrame:
    """Label on-time releases per state as 'missing', 'thin' (versus the median count) or 'ok'."""
    counts = (
        released(movements, run)
        .filter((F.col("feed") == ON_TIME) & F.col("sigla_uf").isNotNull())
        .groupBy("sigla_uf", "release_month")
        .agg(F.count("*").alias("records"))
    )
    records = F.col("records")
    status = (
        F.when(records == 0, "missing")
        .when(records < F.col("typical") * min_volume_ratio, "thin")
        .otherwise("ok")
    )
    return (
        fill_months(counts, ["sigla_uf"], run.months, "release_month")
        .withColumn("typical", F.median(records).over(Window.partitionBy("sigla_uf")))
        .withColumn("status", status)
    )


def release_mix_drift(movements: DataFrame, run: Run) -> DataFrame:
    """Measure drift in each on-time release's code distribution against the previous 12 months.

    This detects form or coding changes before they appear as trends in the panel. `distance` is the
    total variation distance: the share of records that would need recoding to match the baseline.
    `code` is the one whose share changed most. The baseline includes releases that precede the run.
    Releases with no records or no baseline are omitted.
    """
    code_columns = (*DEMOGRAPHICS, "secao")
    months_with_lookback = MonthRange(
        add_months(run.months.first, -12), run.months.last
    )
    counts = (
        filter_by_state(movements, run)
        .filter(
            is_month("release_month", months_with_lookback) & (F.col("feed") == ON_TIME)
        )
        .groupBy("release_month", *code_columns)
        .agg(F.count("*").alias("records"))
        .withColumns({name: F.col(name).cast("string") for name in code_columns})
        .unpivot(["release_month", "records"], code_columns, "field", "code")
        .groupBy("field", "code", "release_month")
        .agg(*sums("records"))
    )
    lookback_window = series_window(["field", "code"], "release_month").rowsBetween(
        -12, -1
    )
    release_window = Window.partitionBy("field", "release_month")
    share, baseline_share = (
        ratio(name, F.sum(name).over(release_window)) for name in ("records", "earlier")
    )
    shift_sort_key = F.struct(-F.round(F.abs("shift"), 12), "code")
    return (
        fill_months(counts, ["field", "code"], months_with_lookback, "release_month")
        .withColumn("earlier", F.sum("records").over(lookback_window))
        .withColumn("shift", share - baseline_share)
        .filter(F.col("shift").isNotNull() & is_month("release_month", run.months))
        .groupBy("release_month", "field")
        .agg(
            *sums("records"),
            (F.sum(F.abs("shift")) / 2).alias("distance"),
            F.min_by("code", shift_sort_key).alias("code"),
            F.min_by("shift", shift_sort_key).alias("share_change"),
        )
    )


def revision_triangle(movements: DataFrame) -> DataFrame:
    """Compute the revision, running balance and remaining revision per state, month and release."""
    state_month_window = Window.partitionBy("sigla_uf", "ano_mes")
    known_balance = running_total(
        "revision", state_month_window.orderBy("release_month")
    )
    return (
        with_flows(movements.filter(is_month("ano_mes")))
        .groupBy("sigla_uf", "ano_mes", "release_month")
        .agg(
            months_between("ano_mes", "release_month").alias("age_months"),
            F.sum("saldo").alias("revision"),
        )
        .withColumn("known_balance", known_balance)
        .withColumn(
            "still_to_come",
            F.sum("revision").over(state_month_window) - F.col("known_balance"),
        )
    )


def filing_delays(movements: DataFrame) -> DataFrame:
    """Summarize correction delays in months per feed, state and release year."""
    group_keys = ("feed", "sigla_uf", "release_year")
    delay, records = F.col("delay"), F.col("count")
    histogram = (
        movements.filter((F.col("feed") != ON_TIME) & rules()["month"])
        .withColumn("release_year", year_of("release_month"))
        .groupBy(*group_keys, months_between("ano_mes", "release_month").alias("delay"))
        .count()
    )
    return (
        with_cumulative_weight(histogram, group_keys, ["delay"], "count")
        .groupBy(*group_keys)
        .agg(
            F.sum(records).alias("records"),
            (F.sum(delay * records) / F.sum(records)).alias("mean_delay"),
            percentile("delay", 50).alias("median_delay"),
            percentile("delay", 90).alias("p90_delay"),
            F.max(delay).alias("max_delay"),
            total(F.when(delay > 12, records)).alias("over_12"),
        )
    )
