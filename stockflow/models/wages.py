"""Models of hiring wages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.analytics.wages import filter_positive_wages
from stockflow.functions.columns import prevent_filter_pushdown
from stockflow.functions.months import months_between
from stockflow.functions.movements import is_filed_hire, is_on_time_hire
from stockflow.functions.wages import wage_cents
from stockflow.operators.fixed_effects import fit_two_way_fixed_effects
from stockflow.operators.regression import CategoricalRegression
from stockflow.schema import CELL_KEY

WAGE_FEATURES = ("sigla_uf", *CELL_KEY, "secao", "ocupacao", "idade", "horas")
# Monthly wages outside this range are most likely hourly rates or data entry errors.
VALID_WAGE_RANGE_CENTS = (300_00, 200_000_00)


def municipal_wage_premiums(movements: DataFrame) -> DataFrame:
    """Return each municipality's mean log hiring wage, both raw and adjusted for occupation mix."""
    hires = movements.filter(is_filed_hire()).dropna(
        subset=["id_municipio", "ocupacao"]
    )
    log_wages = filter_positive_wages(hires).withColumn(
        "log_wage", F.log(F.col("cents") / 100)
    )
    return fit_two_way_fixed_effects(
        log_wages, "log_wage", "id_municipio", "ocupacao"
    ).withColumnsRenamed(
        {"rows": "hires", "mean": "mean_log_wage", "effect": "adjusted_log_wage"}
    )


def predict_hiring_wages(movements: DataFrame, known_through: int) -> DataFrame:
    """Train on on-time hires released through `known_through` and predict log wages for later ones.

    The model combines an additive effect for each job and worker feature with a linear trend that
    extrapolates wage growth beyond the training period.
    """
    cents = F.col("cents")
    log_wage = F.col("log_wage")
    hires = (
        movements.filter(is_on_time_hire())
        .withColumn("cents", prevent_filter_pushdown(wage_cents()))
        .withColumn(
            "log_wage",
            F.when(cents.between(*VALID_WAGE_RANGE_CENTS), F.log(cents / 100)),
        )
        .select("release_month", *WAGE_FEATURES, log_wage)
    )
    is_known = F.col("release_month") <= known_through
    years_since_cutoff = months_between(known_through, "release_month") / 12
    training = hires.filter(is_known & log_wage.isNotNull())
    model = CategoricalRegression.fit(
        training, log_wage, WAGE_FEATURES, [years_since_cutoff]
    )
    return model.predict(hires.filter(~is_known), "predicted")
