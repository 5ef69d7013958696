"""Model-based seasonal adjustment of every series in a panel."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.config import MonthRange, Run
from stockflow.functions.months import month_array, year_and_month
from stockflow.models.decomposition import EFFECTS, decompose
from stockflow.plans.panel import panel_month
from stockflow.schema import MUNICIPALITY_KEY
from stockflow.workspace import materialize

COMPONENTS = ("trend", *EFFECTS)
_CALENDAR_CYCLE_YEARS = 28
_SATURDAY = 5


def _extra_weekdays(months: MonthRange) -> np.ndarray:
    """Return each month's weekday count minus the long-run mean for that calendar month."""
    periods = np.array(
        [f"{month // 100}-{month % 100:02}" for month in months], "datetime64[M]"
    )
    cycle = periods[:, None] - 12 * np.arange(_CALENDAR_CYCLE_YEARS)
    weekdays = np.busday_count(
        cycle.astype("datetime64[D]"), (cycle + 1).astype("datetime64[D]")
    )
    return weekdays[:, 0] - weekdays.mean(axis=1)


def extra_working_days(
    holidays: DataFrame, months: MonthRange
) -> tuple[np.ndarray, DataFrame]:
    """Compute each month's working-day deviation from the mean for that calendar month.

    Returns the national deviations and each municipality's additional holiday adjustments in the
    array column `local_days`. Holidays are deduplicated by date and count only on weekdays. Years
    with no weekday holidays listed are assumed to have the average number.
    """
    days_off = (
        holidays.filter(F.weekday("data") < _SATURDAY)
        .select(*MUNICIPALITY_KEY, "data")
        .distinct()
    )
    national = days_off.filter(F.isnull("id_municipio"))
    days_off = materialize(
        national.unionByName(days_off.join(national, "data", "anti")), "days-off"
    )
    years = {year for (year,) in days_off.select(F.year("data")).distinct().collect()}

    def holiday_adjustment(month: int) -> Column:
        if month // 100 not in years:
            return F.lit(0.0)
        in_month = F.month("data") == month % 100
        holiday_count = F.count_if(in_month & (F.year("data") == month // 100))
        return F.count_if(in_month) / len(years) - holiday_count

    adjustments = days_off.groupBy(*MUNICIPALITY_KEY).agg(
        F.array(*map(holiday_adjustment, months)).alias("local_days")
    )
    national_row = adjustments.filter(F.isnull("id_municipio")).first()
    return (
        _extra_weekdays(months) + (national_row.local_days if national_row else 0),
        adjustments.dropna(),
    )


def _collect_series_arrays(
    panel: DataFrame, run: Run, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and `series`, with the run's monthly values in array `observed`."""
    separations = (-F.col("demitido")).alias("separations")
    flows = F.struct("ano", "mes", F.col("admitido").alias("hires"), separations)
    return (
        panel.filter(panel_month() > run.opening_month)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(flows)).alias("months"))
        .select(*group_cols, "months.hires", "months.separations")
        .unpivot(list(group_cols), ["hires", "separations"], "series", "observed")
    )


def _pooled_seasonal_factors(
    series: DataFrame, extra_days: np.ndarray
) -> dict[str, np.ndarray]:
    """Estimate seasonal factors for hires and for separations, pooled across all groups."""
    sums_sql = ", ".join(f"sum(observed[{month}])" for month in range(len(extra_days)))
    factors = {}
    for name, totals in (
        series.groupBy("series").agg(F.expr(f"array({sums_sql})")).collect()
    ):
        observed = np.array([totals], dtype=float)
        adjusted = observed - decompose(observed, extra_days)[1]["seasonal"]
        # Add-one smoothing keeps the factor positive in months with no movements.
        factors[name] = ((observed.clip(0) + 1) / (adjusted.clip(0) + 1))[0]
    return factors


def adjust_flows(
    panel: DataFrame, run: Run, group_cols: Sequence[str], holidays: DataFrame
) -> DataFrame:
    """Seasonally adjust hires and separations for each group in a panel.

    Most series are too sparse to estimate their own seasonality, so all are first divided by the
    pooled seasonal factors. A `model` is then selected per series: in levels or logs, with optional
    AR(1) errors, residual seasonality and working-day effects. `observed` is the sum of `trend`,
    `seasonal`, `working_days`, `outlier`, `irregular` and `level_shift`. `adjusted` excludes the
    seasonal and working-day effects, but keeps outliers and level shifts, which are real events.
    Municipal holidays apply only when grouping by municipality.
    """
    national_days, local_days = extra_working_days(holidays, run.months)
    series = materialize(_collect_series_arrays(panel, run, group_cols), "series")
    n_months = len(run.months)
    factors = _pooled_seasonal_factors(series, national_days)
    local_days_col = F.array_repeat(F.lit(0.0), n_months)
    if "id_municipio" in group_cols:
        series = series.join(local_days, "id_municipio", "left")
        local_days_col = F.coalesce("local_days", local_days_col)

    @F.arrow_udf(
        ", ".join(["model string", *(f"{name} array<double>" for name in COMPONENTS)])
    )
    def fit(
        series_names: pa.Array, observed: pa.Array, local_adjustments: pa.Array
    ) -> pa.Array:
        counts, days = (
            arr.flatten().to_numpy().reshape(-1, n_months)
            for arr in (observed, local_adjustments)
        )
        preadjusted = counts / np.array(
            [factors[name] for name in series_names.to_pylist()]
        )
        models, components = decompose(preadjusted, national_days + days)
        components["seasonal"] += counts - preadjusted
        offsets = np.arange(0, counts.size + 1, n_months, dtype=np.int32)
        arrays = [
            pa.ListArray.from_arrays(offsets, components[name].ravel())
            for name in COMPONENTS
        ]
        return pa.StructArray.from_arrays(
            [pa.array(models), *arrays], ["model", *COMPONENTS]
        )

    output_cols = ("observed", "adjusted", *COMPONENTS, "model")
    return (
        series.repartition(
            panel.sparkSession.sparkContext.defaultParallelism, *group_cols
        )
        .withColumn("fit", fit("series", "observed", local_days_col))
        .withColumn("ano_mes", month_array(run.months))
        .select(*group_cols, "series", "ano_mes", "observed", "fit.*")
        .select(
            *group_cols,
            "series",
            "model",
            F.inline(F.arrays_zip("ano_mes", "observed", *COMPONENTS)),
        )
        .withColumn(
            "adjusted", F.col("observed") - F.col("seasonal") - F.col("working_days")
        )
        .select(*group_cols, "series", *year_and_month("ano_mes"), *output_cols)
    )
