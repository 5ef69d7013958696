"""Models for imputing worker demographics and predicting job separation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.codes import state_of
from stockflow.functions.columns import quotient
from stockflow.operators.regression import CategoricalRegression
from stockflow.plans.census import ACTIVE, ENDED
from stockflow.plans.lookups import with_section
from stockflow.schema import DECLARED_RACES, ON_TIME
from stockflow.workspace import materialize

# Prior strength: the sample size at which a group's own data and the prior get equal weight.
_PRIOR_FILINGS = 30.0
_PRIOR_LINKS = 100.0
_AGE_BAND_YEARS = 4
_MIN_RISK = 0.001


def impute_race(movements: DataFrame, cutoff_month: int) -> DataFrame:
    """Estimate race probabilities `p1` to `p5` for on-time filings released after `cutoff_month`.

    Each municipality's race shares among earlier declared filings are shrunk towards the state
    shares, which are shrunk towards the national shares. They are then adjusted by each race's
    ratio of observed to geographically expected counts within the education and sex group.
    """
    group_cols = ("id_municipio", "grau_instrucao", "sexo")
    is_training = F.col("release_month") <= cutoff_month
    count_cols = [f"seen{race}" for race in DECLARED_RACES]
    prob_cols = [f"p{race}" for race in DECLARED_RACES]
    declared_count = F.count_if(~is_training & F.col("raca").isin(*DECLARED_RACES))
    counts = materialize(
        movements.filter(F.col("feed") == ON_TIME)
        .groupBy(*group_cols)
        .agg(
            declared_count.alias("declared"),
            (F.count_if(~is_training) - declared_count).alias("undeclared"),
            *(
                F.count_if(is_training & (F.col("raca") == race)).alias(name)
                for race, name in zip(DECLARED_RACES, count_cols)
            ),
        )
        .withColumns({"state": state_of(), "seen": sum(map(F.col, count_cols))}),
        "race-counts",
    )
    smoothed_probs = (
        (F.sum(name) + 1) / (F.sum("seen") + len(count_cols)) for name in count_cols
    )
    national_probs = counts.agg(F.array(*smoothed_probs)).scalar()
    estimates = counts.withColumns(
        {name: national_probs[i] for i, name in enumerate(prob_cols)}
    )

    def shrink_to_prior(count_col: str, prob_col: str, *geo_cols: str) -> Column:
        window = Window.partitionBy(*geo_cols)
        smoothed_count = F.sum(count_col).over(window) + _PRIOR_FILINGS * F.col(
            prob_col
        )
        return smoothed_count / (F.sum("seen").over(window) + _PRIOR_FILINGS)

    def adjust_for_demographics(count_col: str, prob_col: str) -> Column:
        window = Window.partitionBy("grau_instrucao", "sexo")
        observed = F.sum(count_col).over(window) + _PRIOR_FILINGS
        expected = F.sum(F.col("seen") * F.col(prob_col)).over(window) + _PRIOR_FILINGS
        return F.col(prob_col) * observed / expected

    for geo_cols in (["state"], ["state", "id_municipio"]):
        estimates = estimates.withColumns(
            {p: shrink_to_prior(n, p, *geo_cols) for n, p in zip(count_cols, prob_cols)}
        )
    estimates = estimates.withColumns(
        {p: adjust_for_demographics(n, p) for n, p in zip(count_cols, prob_cols)}
    )
    prob_sum = sum(map(F.col, prob_cols))
    return estimates.filter(F.col("declared") + F.col("undeclared") > 0).select(
        *group_cols,
        "declared",
        "undeclared",
        *((F.col(p) / prob_sum).alias(p) for p in prob_cols),
    )


def predict_separation_risk(
    links: DataFrame, directory: DataFrame, training_year: int
) -> DataFrame:
    """Train on one census and predict each link's within-year separation risk in the next.

    Uses a linear probability model on state, education, industry section and age.
    """
    feature_cols = ("sigla_uf", "grau_instrucao_apos_2005", "cnae_2_subclasse", "idade")
    status = F.col("vinculo_ativo_3112")
    labeled = with_section(links.filter(status.isin(ACTIVE, ENDED)), directory).select(
        "ano", *feature_cols, "secao", (status == ENDED).alias("ended")
    )
    model = CategoricalRegression.fit(
        labeled.filter(F.col("ano") == training_year),
        F.col("ended").cast("double"),
        [
            "sigla_uf",
            "grau_instrucao_apos_2005",
            "secao",
            quotient("idade", _AGE_BAND_YEARS),
        ],
        prior_rows=_PRIOR_LINKS,
    )
    score = F.col("score")
    risk = (
        F.when(score < _MIN_RISK, _MIN_RISK)
        .when(score > 1 - _MIN_RISK, 1 - _MIN_RISK)
        .otherwise(score)
    )
    scored = model.predict(labeled.filter(F.col("ano") == training_year + 1), "score")
    return scored.select(*feature_cols, "ended", risk.alias("risk"))
