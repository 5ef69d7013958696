"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.config import MonthRange
from stockflow.operators import joins
from stockflow.operators.distribution import gini, percentile, with_cumulative_weight
from stockflow.operators.fixed_effects import fit_two_way_fixed_effects
from stockflow.operators.grid import MAX_INLINE_VALUES, Grid, complete_grid
from stockflow.operators.raking import MAX_IN_MEMORY_CELLS, rake_to_non_negative
from stockflow.operators.regression import CategoricalRegression
from stockflow.operators.sampling import stratified_sample
from stockflow.operators.series import accumulate_months, fill_months
from tests.comparison import bag


def table(spark, rows, names: str):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = table(spark, [(1, "a"), (None, "b"), (2, "c")], "key left")
    right_df = table(spark, [(None, "x"), (None, "y"), (1, "z")], "key right")
    expected = [(1, "a", "z"), (None, "b", "x"), (None, "b", "y"), (2, "c", None)]
    assert bag(joins.join_null_safe(left_df, right_df, ["key"], "left")) == Counter(
        expected
    )


def test_fill_months_fills_leading_interior_and_trailing_gaps(spark):
    rows = [(None, 202212, 5), (None, 202302, 7)]
    sparse_df = spark.createDataFrame(rows, "k int, ano_mes int, n int")
    filled_df = fill_months(sparse_df, ["k"], MonthRange(202211, 202303))
    expected = zip(
        [None] * 5, (202211, 202212, 202301, 202302, 202303), (0, 5, 0, 7, 0)
    )
    assert bag(filled_df) == Counter(expected)


@pytest.mark.parametrize("lag", [1, 3, 9])
def test_accumulate_months_handles_all_gap_patterns(spark, lag):
    months = MonthRange(202210, 202303)
    rows = []
    expected = []
    for key in range(1, 2 ** len(months)):
        amounts = [key & 2**bit for bit in range(len(months))]
        rows += [
            (key, month, amount) for month, amount in zip(months, amounts) if amount
        ]
        totals = list(accumulate(amounts))
        expected += [
            (key, *row) for row in zip(months, amounts, totals, [None] * lag + totals)
        ]
    sparse_df = spark.createDataFrame(rows, "k int, ano_mes int, n int")
    assert bag(accumulate_months(sparse_df, ["k"], months, "n", lag)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "inline_values", [MAX_INLINE_VALUES, 0], ids=["inline", "tables"]
)
def test_grid_detects_missing_combinations_and_unmatched_rows(spark, inline_values):
    rng = random.Random(1)
    domains = ([None, *range(40)], [None, "", "x"], [1, 2])
    observed = [tuple(map(rng.choice, domains)) for _ in range(150)]
    unmatched = {
        (99, "z", 1): "a",
        (observed[0][0], "z", None): "b",
        (observed[0][0], None, None): "c",
    }
    grid = Grid.observed_in(
        table(spark, observed, "a b c"), ["a", "b", "c"], inline_values
    )
    df = table(spark, [*observed, *unmatched], "a b c")
    all_combinations = set(product(*map(set, zip(*observed))))
    assert grid.size == len(all_combinations)
    assert bag(grid.absent_from(df)) == Counter(all_combinations - set(observed))
    assert bag(grid.restrict(df)) == Counter(observed)
    assert bag(grid.with_stray_key(df, "why")) == Counter(
        (*row, unmatched.get(row)) for row in [*observed, *unmatched]
    )


def test_complete_grid_keeps_duplicates_fills_nulls_and_is_idempotent(spark):
    rows = [(1, "x", 5, "note"), (1, "x", 5, "note"), (None, "y", None, None)]
    completed_df = complete_grid(table(spark, rows, "a b n other"), ["a", "b"], ["n"])
    zero_filled_rows = [(None, "y", 0, None), (None, "x", 0, None), (1, "y", 0, None)]
    assert bag(completed_df) == Counter(rows[:2] + zero_filled_rows)
    assert bag(complete_grid(completed_df, ["a", "b"], ["n"])) == bag(completed_df)


@pytest.mark.parametrize("band_width", [None, 1, 7])
def test_percentiles_and_gini_match_their_definitions(spark, band_width):
    rng = random.Random(2)
    values = {
        None: [rng.randint(1, 60) for _ in range(200)],
        1: [5],
        2: list(range(1, 11)),
    }
    histogram = Counter((group, value) for group in values for value in values[group])
    histogram_df = table(
        spark, [(*key, count) for key, count in histogram.items()], "g v n"
    )
    bucket = band_width and F.floor(F.col("v") / band_width)
    ranked_df = with_cumulative_weight(histogram_df, ["g"], ["v"], "n", bucket)
    measures = percentile("v", 10), percentile("v", 90), gini("v", "n")
    result = ranked_df.groupBy("g").agg(*measures).collect()
    assert len(result) == len(values)
    for group, p10, p90, coefficient in result:
        sample = sorted(values[group])
        assert [p10, p90] == [
            sample[math.ceil(len(sample) * decile / 10) - 1] for decile in (1, 9)
        ]
        abs_diff_sum = sum(abs(a - b) for a in sample for b in sample)
        assert coefficient == pytest.approx(
            abs_diff_sum / (2 * len(sample) * sum(sample))
        )


@pytest.mark.parametrize(
    "in_memory_cells", [MAX_IN_MEMORY_CELLS, 0], ids=["by-block", "by-shuffles"]
)
def test_raking_matches_reference_implementation(spark, in_memory_cells):
    rng = random.Random(3)
    keys = product((1, None), (1, 2**62, 2**62 + 1, None), ("x", "y", None))
    cells = [(*key, rng.randint(-9, 12)) for key in keys]
    raked = [max(cell[3], 0) for cell in cells]
    for margin in (1, 2) * 3:
        targets, sums = defaultdict(int), defaultdict(float)
        groups = [(cell[0], cell[margin]) for cell in cells]
        for group, cell, value in zip(groups, cells, raked):
            targets[group] += cell[3]
            sums[group] += value
        raked = [
            v and v * max(targets[group], 0) / sums[group]
            for group, v in zip(groups, raked)
        ]
    result_df = rake_to_non_negative(
        table(spark, cells, "s a b n"),
        "n",
        "raked",
        ["s"],
        [["a"], ["b"]],
        3,
        in_memory_cells,
    )
    actual = {row[:4]: row.raked for row in result_df.collect()}
    assert actual == pytest.approx(dict(zip(cells, raked)))


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffle"]
)
def test_two_way_fixed_effects_match_dense_least_squares_per_connected_component(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    chain = [(place, job) for place in range(5) for job in (place, place + 1)]
    components = [
        [
            (*pair, rng.gauss(7, 1))
            for pair in pairs
            for _ in range(rng.choice((1, 2, 50)))
        ]
        for pairs in (chain, list(product((10, 11), (10, 11))), [(20, 20)])
    ]
    expected = {}
    for rows in components:
        places, jobs, values = map(np.array, zip(*rows))
        place_dummies, job_dummies = (
            codes[:, None] == np.unique(codes) for codes in (places, jobs)
        )
        design = np.hstack([place_dummies, job_dummies - job_dummies.mean(axis=0)])
        expected |= dict(
            zip(np.unique(places).tolist(), np.linalg.lstsq(design, values)[0])
        )
    effects_df = fit_two_way_fixed_effects(
        table(spark, sum(components, []), "place job y"), "y", "place", "job"
    )
    assert {row.place: row.effect for row in effects_df.collect()} == pytest.approx(
        expected, abs=1e-7
    )


def test_regression_recovers_additive_effects_and_handles_unseen_levels(spark):
    effects = {"x": 1.0, "y": -3.0, None: 2.0}
    features = product(effects, (-1, 1), range(4))
    rows = [(a, b, t, 5 + effects[a] + b + t / 2) for a, b, t in features]
    train_df = table(spark, rows, "a b t y")
    model = CategoricalRegression.fit(train_df, F.col("y"), ["a", "b"], [F.col("t")])
    test_df = table(spark, [(None, 1, 10, 13.0), ("new", None, 0, 5.0)], "a b t y")
    for row in model.predict(test_df, "guess").collect():
        assert row.guess == pytest.approx(row.y, abs=1e-5)


class TestStratifiedSample:
    @staticmethod
    def population(spark):
        sizes = {None: 1, "a": 100, "b": 101, "c": 20_000}
        rows = [
            (stratum, number)
            for stratum, size in sizes.items()
            for number in range(size)
        ]
        return table(spark, rows, "stratum number")

    def test_draws_exact_sizes_without_replacement(self, spark):
        sample_df = stratified_sample(self.population(spark), ["stratum"], 100)
        expected = {(None, 1.0): 1, ("a", 100.0): 1, ("b", 50.5): 2, ("c", 100.0): 200}
        assert bag(sample_df.drop("number")) == expected
        assert max(bag(sample_df).values()) == 1

    def test_depends_on_seed_but_not_row_order(self, spark):
        population_df = self.population(spark)
        sample = bag(stratified_sample(population_df, ["stratum"], 100, seed=1))
        shuffled_df = population_df.orderBy(F.desc("number")).repartition(3)
        assert bag(stratified_sample(shuffled_df, ["stratum"], 100, seed=1)) == sample
        assert bag(stratified_sample(population_df, ["stratum"], 100, seed=2)) != sample

    def test_duplicate_and_unique_rows_have_equal_inclusion_probability(self, spark):
        df = spark.range(12_000).selectExpr(
            "id DIV 4 AS stratum", "id % 4 = 0 AS is_single"
        )
        sample_counts = bag(stratified_sample(df, ["stratum"], 4).select("is_single"))
        assert sample_counts.total() == 3000
        assert sample_counts[True,] == pytest.approx(
            750, abs=4 * math.sqrt(3000 * 3 / 16)
        )

    def test_heavily_duplicated_row_is_sampled_proportionally(self, spark):
        df = spark.range(750_000).selectExpr(
            "0 AS stratum", "if(id % 3 = 0, -1, id) AS number"
        )
        sample_counts = bag(stratified_sample(df, ["stratum"], 100).select("number"))
        assert sample_counts.total() == 7500
        assert sample_counts[-1,] == pytest.approx(
            2500, abs=4 * math.sqrt(7500 * 2 / 9)
        )
