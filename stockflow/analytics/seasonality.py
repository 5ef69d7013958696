"""Seasonal adjustment and outlier detection for each municipality's monthly time series.

Each `series` parameter expects the output of `employment.build_municipal_series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import snap_to_zero
from stockflow.operators.series import moving_total, series_window
from stockflow.schema import MUNICIPALITY_KEY

_ZERO_TOLERANCE = 1e-6


def seasonal_adjustment(series: DataFrame) -> DataFrame:
    """Decompose hires into a centred 12-month trend and a fixed additive seasonal component.

    Two years of data are needed for every calendar month to have a trend value. In a shorter
    series, calendar months without one get a null seasonal effect.
    """
    time_window = series_window(MUNICIPALITY_KEY)
    trend = (
        moving_total("hires", time_window, -6, 5)
        + moving_total("hires", time_window, -5, 6)
    ) / 24
    calendar_month_window = Window.partitionBy("id_municipio", "mes")
    first_year_effect = F.when(F.col("ano") == F.col("first_year"), F.col("effect"))
    seasonal = F.col("effect") - F.avg(first_year_effect).over(
        Window.partitionBy("id_municipio")
    )
    return (
        series.withColumnRenamed("admitido", "hires")
        .withColumn("trend", trend)
        .withColumns(
            {
                "effect": F.avg(F.col("hires") - F.col("trend")).over(
                    calendar_month_window
                ),
                "first_year": F.min("ano").over(calendar_month_window),
            }
        )
        .withColumn("seasonal", seasonal)
        .select(
            "id_municipio",
            "ano",
            "mes",
            "hires",
            "trend",
            snap_to_zero("seasonal", _ZERO_TOLERANCE).alias("seasonal"),
            snap_to_zero(F.col("hires") - F.col("seasonal"), _ZERO_TOLERANCE).alias(
                "adjusted"
            ),
        )
    )


def separation_spikes(series: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return months with separations at least `threshold` MADs above the municipality's median.

    The median absolute deviation (MAD) is clamped to a minimum of 1 when scoring.
    """
    municipality_window = Window.partitionBy("id_municipio")
    deviation = F.col("separations") - F.col("typical")
    return (
        series.select(
            "id_municipio", "ano", "mes", (-F.col("demitido")).alias("separations")
        )
        .withColumn("typical", F.median("separations").over(municipality_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(municipality_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter(F.col("score") >= threshold)
    )
