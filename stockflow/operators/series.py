"""Monthly time series per key. Series length is bounded by the month range, regardless of skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.config import MonthRange, month_to_ordinal
from stockflow.functions.columns import ColumnOrName
from stockflow.functions.months import from_ordinal, to_ordinal


def series_window(keys: Sequence[str], month_col: str = "ano_mes") -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month."""
    return Window.partitionBy(*keys).orderBy(month_col)


def running_total(
    measure: ColumnOrName, window: WindowSpec, rows_back: int = 0
) -> Column:
    """Return the cumulative sum as of `rows_back` rows earlier; null if there is no such row."""
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, -rows_back)
    )


def moving_total(
    measure: ColumnOrName, window: WindowSpec, start: int, end: int
) -> Column:
    """Return the rolling sum over row offsets `start` to `end`; null if the frame is incomplete."""
    frame = window.rowsBetween(start, end)
    return F.when(
        F.count("*").over(frame) == end - start + 1, F.sum(measure).over(frame)
    )


def _explode_months(
    df: DataFrame,
    window: WindowSpec,
    months: MonthRange,
    measures: Sequence[str],
    running: Mapping[str, str],
) -> DataFrame:
    """Explode each row into one row per month (`_ordinal`), from `_own` until the next row's month.

    The first row of a series also covers the preceding months. Measures are 0 outside the row's
    original month, while running totals are forward-filled from that month.
    """
    start = month_to_ordinal(months.first)
    stop = month_to_ordinal(months.last) + 1
    totals = {name: running_total(measure, window) for name, measure in running.items()}
    prev_month = F.lag("_own").over(window)
    next_month = F.lead("_own", 1, stop).over(window)
    months_expr = f"sequence(if(_previous IS NULL, {start}, _own), _next - 1)"
    fill_exprs = {
        name: F.expr(f"if(_ordinal = _own, `{name}`, 0)") for name in measures
    }
    fill_exprs |= {
        name: F.expr(f"if(_ordinal >= _own, `{name}`, 0)") for name in running
    }
    return (
        df.withColumns({**totals, "_previous": prev_month, "_next": next_month})
        .filter("_own < _next")
        .selectExpr("*", f"explode({months_expr}) AS _ordinal")
        .withColumns(fill_exprs)
    )


def fill_months(
    df: DataFrame,
    keys: Sequence[str],
    months: MonthRange,
    month_col: str = "ano_mes",
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill in the missing months for each key, with all measures set to 0 in the new rows.

    `df` must have at most one row per key and month, all within `months`. `running` maps the name
    of each new running-total column to its source measure.

    Each row fills the gap up to the next one, so only the sparse input is shuffled and sorted.
    Downstream windows over the same keys need no further shuffle.
    """
    running = running or {}
    measures = [name for name in df.columns if name not in (*keys, month_col)]
    indexed = df.withColumn("_own", to_ordinal(month_col))
    filled = _explode_months(
        indexed, series_window(keys, "_own"), months, measures, running
    )
    return filled.select(
        *keys, from_ordinal("_ordinal").alias(month_col), *measures, *running
    )


def accumulate_months(
    df: DataFrame, keys: Sequence[str], months: MonthRange, measure: str, lag: int
) -> DataFrame:
    """Fill gaps like `fill_months`, adding a measure's `running` total and its `lagged` value.

    The lagged total is the running total over copies of each row shifted forward by `lag` months.
    Both totals are therefore computed before gap filling, and the filled rows are never sorted.
    """
    measures = [name for name in df.columns if name not in (*keys, "ano_mes")]
    with_lag_rows = (
        df.selectExpr("*", f"explode(array(0, {lag})) AS _delay")
        .select(
            *keys,
            (to_ordinal("ano_mes") + F.col("_delay")).alias("_own"),
            "_delay",
            F.expr(f"if(_delay > 0, `{measure}`, 0) AS _echo"),
            *(F.expr(f"if(_delay > 0, 0, `{name}`) AS `{name}`") for name in measures),
        )
        .filter(f"_own <= {month_to_ordinal(months.last)}")
    )
    # When a shifted copy and an original row share a month, the original sorts last and is kept.
    window = Window.partitionBy(*keys).orderBy("_own", F.desc("_delay"))
    filled = _explode_months(
        with_lag_rows, window, months, measures, {"running": measure, "lagged": "_echo"}
    )
    lagged = F.expr(
        f"if(_ordinal >= {month_to_ordinal(months.first) + lag}, lagged, NULL) AS lagged"
    )
    month = from_ordinal("_ordinal").alias("ano_mes")
    return filled.select(*keys, month, *measures, "running", lagged)
