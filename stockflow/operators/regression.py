"""Two-pass linear regression on high-cardinality categorical features.

The first pass target-encodes each level as its mean target, shrunk towards the global mean. The
second sums the cross products of the encodings, from which least squares finds each feature's
coefficient. The encodings are stored in a table, so there is no limit on cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName
from stockflow.operators.joins import broadcast_if_small
from stockflow.workspace import materialize

_EVERY_ROW = 0
_RIDGE_PENALTY = 1e-9


def _level_keys(categorical_cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.xxhash64(F.lit(i), column) for i, column in enumerate(categorical_cols)]


def _with_scores(
    df: DataFrame,
    categorical_cols: Sequence[ColumnOrName],
    encodings: Sequence[DataFrame],
) -> tuple[DataFrame, list[Column]]:
    """Join each feature's target encoding, defaulting to 0 for levels unseen in training."""
    for i, key in enumerate(_level_keys(categorical_cols)):
        lookup = encodings[i].toDF(f"_level{i}", f"_score{i}")
        df = df.join(lookup, key == F.col(f"_level{i}"), "left")
    return df, [
        F.coalesce(f"_score{i}", F.lit(0.0)) for i in range(len(categorical_cols))
    ]


@dataclass(frozen=True)
class CategoricalRegression:
    """A fitted model. `intercept` is None if the training data was empty."""

    categories: Sequence[ColumnOrName]
    numbers: Sequence[Column]
    scores: Sequence[DataFrame] = ()
    intercept: float | None = None
    slopes: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        categorical_cols: Sequence[ColumnOrName],
        numeric_cols: Sequence[Column] = (),
        prior_rows: float = 20.0,
    ) -> CategoricalRegression:
        """Fit a non-null target on categorical features (null is a level) and numeric features.

        A level with `prior_rows` rows is shrunk halfway towards the global mean.
        """
        df = df.withColumn("_target", target)
        keys = F.posexplode(F.array(F.lit(_EVERY_ROW), *_level_keys(categorical_cols)))
        level_stats = materialize(
            df.select(keys.alias("category", "level"), "_target")
            .groupBy("category", "level")
            .agg(F.count("*").alias("rows"), F.avg("_target").alias("mean")),
            "level-means",
        )
        feature_stats = sorted(
            level_stats.groupBy("category").agg(F.count("*"), F.max("mean")).collect()
        )
        if not feature_stats:
            return cls(categorical_cols, numeric_cols)
        *_, global_mean = feature_stats.pop(_EVERY_ROW)
        encoding = (
            (F.col("mean") - global_mean) * F.col("rows") / (F.col("rows") + prior_rows)
        )
        # Choose broadcast per lookup, as shuffling on a low-cardinality feature causes heavy skew.
        encodings = [
            broadcast_if_small(
                level_stats.filter(F.col("category") == index).select(
                    "level", encoding
                ),
                cardinality,
            )
            for index, cardinality, _ in feature_stats
        ]

        encoded, features = _with_scores(df, categorical_cols, encodings)
        terms = [*features, *numeric_cols, F.col("_target") - global_mean]
        means, covariance = _compute_moments(encoded, terms)
        ridge = _RIDGE_PENALTY * np.eye(len(terms) - 1)
        slopes = np.linalg.solve(covariance[:-1, :-1] + ridge, covariance[:-1, -1])
        intercept = global_mean - float(slopes @ means[:-1])
        return cls(
            categorical_cols, numeric_cols, encodings, intercept, slopes.tolist()
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`."""
        if self.intercept is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        encoded, features = _with_scores(df, self.categories, self.scores)
        effects = (
            term * slope for term, slope in zip([*features, *self.numbers], self.slopes)
        )
        return encoded.select(
            *df.columns, sum(effects, F.lit(self.intercept)).alias(output_col)
        )


def _compute_moments(
    df: DataFrame, terms: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix of `terms` in a single aggregation."""
    names = [f"x{i}" for i in range(len(terms))]
    products = [
        f"{left} * {right}" for left, right in combinations_with_replacement(names, 2)
    ]
    count, *sums = (
        df.select(
            *(term.cast("double").alias(name) for term, name in zip(terms, names))
        )
        .selectExpr("count(*)", *(f"sum({expr})" for expr in [*names, *products]))
        .first()
    )
    means, upper_triangle = np.split(np.array(sums) / count, [len(names)])
    second_moments = np.zeros((len(names), len(names)))
    second_moments[np.triu_indices(len(names))] = upper_triangle
    return means, second_moments + np.triu(second_moments, 1).T - np.outer(means, means)
