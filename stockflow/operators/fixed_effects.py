"""Exact least squares for two-way fixed effects with high-cardinality factors.

The first factor is partialled out, which leaves a sparse linear system in the second. That system
is solved by conjugate gradients, with the matrix and all vectors stored as tables. Starting from
zero and preconditioning by each level's row count keeps the second factor's effects at zero mean
within every connected component, so the components never have to be computed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockflow.functions.columns import sums, total
from stockflow.operators.joins import broadcast_if_small
from stockflow.workspace import IterationTable, materialize

# Approximate squared residual per row caused by floating-point error alone.
_NOISE_PER_ROW = 1e-26
# Cancellation error in the updated squared residual norm, relative to its previous value.
_CANCELLATION_TOLERANCE = 1e-15


def _conjugate_gradient_step(
    table: IterationTable, state: DataFrame, matvec_terms: DataFrame, threshold: float
) -> tuple[DataFrame, float]:
    """Run one conjugate-gradient step, given the terms of the matrix-direction product.

    Returns the new state and an upper bound on its preconditioned squared residual norm. The dot
    products are collected as observed metrics on the write that truncates the lineage.
    """
    level_col, *vector_cols = state.columns
    observation = Observation()
    state = table.advance(
        state.unionByName(matvec_terms, allowMissingColumns=True)
        .groupBy(level_col)
        .agg(*sums(*vector_cols, "image"))
        .observe(
            observation,
            F.expr("sum(residual * residual / rows) AS misfit"),
            F.expr("sum(direction * image) AS curvature"),
            F.expr("sum(residual * image / rows) AS overlap"),
            F.expr("sum(image * image / rows) AS stretch"),
        )
    )
    metrics = observation.get
    if metrics["misfit"] <= threshold:
        return state, metrics["misfit"]
    alpha = metrics["misfit"] / metrics["curvature"]
    squared_norm = max(
        metrics["misfit"]
        - 2 * alpha * metrics["overlap"]
        + alpha**2 * metrics["stretch"],
        0.0,
    )
    residual = F.col("residual") - alpha * F.col("image")
    updates = {
        "residual": residual,
        "effect": F.col("effect") + alpha * F.col("direction"),
        "direction": residual / F.col("rows")
        + squared_norm / metrics["misfit"] * F.col("direction"),
    }
    return (
        state.withColumns(updates).drop("image"),
        squared_norm + metrics["misfit"] * _CANCELLATION_TOLERANCE,
    )


def fit_two_way_fixed_effects(
    df: DataFrame,
    target_col: str,
    first_factor: str,
    second_factor: str,
    tolerance: float = 1e-8,
    max_iterations: int = 2000,
) -> DataFrame:
    """Fit `target_col` as the sum of two fixed effects. All three columns must be non-null.

    Returns the row count (`rows`), raw `mean` and fitted `effect` for each level of `first_factor`.
    Iterates until no level has a mean residual above `tolerance`, and raises RuntimeError if that
    takes more than `max_iterations`.
    """
    pairs = materialize(
        df.groupBy(first_factor, second_factor).agg(
            F.count("*").alias("rows"), F.avg(target_col).alias("mean")
        ),
        "level-pairs",
    )
    first_cardinality, second_cardinality, row_count = pairs.agg(
        F.count_distinct(first_factor), F.count_distinct(second_factor), total("rows")
    ).first()
    weight = F.col("rows")

    def join_to_pairs(state: DataFrame, name: str) -> DataFrame:
        return pairs.join(
            broadcast_if_small(state.select(second_factor, name), second_cardinality),
            second_factor,
        )

    def average_by_first_factor(values: DataFrame, *names: str) -> DataFrame:
        means = (
            (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name) for name in names
        )
        return values.groupBy(first_factor).agg(F.sum(weight).alias("rows"), *means)

    def demean(values: DataFrame, name: str) -> DataFrame:
        """Subtract the first-factor means from a column and weight by each pair's row count."""
        group_means = average_by_first_factor(values, name).select(
            first_factor, F.col(name).alias("explained")
        )
        return values.join(
            broadcast_if_small(group_means, first_cardinality), first_factor
        ).select(
            second_factor,
            weight,
            (weight * (F.col(name) - F.col("explained"))).alias("unexplained"),
        )

    table = IterationTable("effects")
    state = table.advance(
        demean(pairs, "mean")
        .groupBy(second_factor)
        .agg(*sums("rows"), F.sum("unexplained").alias("residual"))
        .selectExpr("*", "0D AS effect", "residual / rows AS direction")
    )
    threshold = tolerance**2 + row_count * _NOISE_PER_ROW
    iteration = 0
    squared_norm = math.inf if row_count else 0.0
    while squared_norm > threshold:
        if (iteration := iteration + 1) > max_iterations:
            raise RuntimeError(
                f"the effects did not converge in {max_iterations} steps"
            )
        matvec_terms = demean(join_to_pairs(state, "direction"), "direction")
        matvec_terms = matvec_terms.selectExpr(second_factor, "unexplained AS image")
        state, squared_norm = _conjugate_gradient_step(
            table, state, matvec_terms, threshold
        )
    fitted = average_by_first_factor(join_to_pairs(state, "effect"), "mean", "effect")
    return fitted.withColumn("effect", F.col("mean") - F.col("effect"))
