"""Tests that compare sketch and sample estimates with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.analytics import queries, sketches
from stockflow.definitions import get_query_sql
from stockflow.sources.tables import Tables
from tests.comparison import bag, connect_duckdb
from tests.tables import write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, large_dir) -> str:
    """Put all movements in one state and three months so that every sketch exceeds its capacity."""
    output_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    skew_sql = "SELECT * REPLACE (33 AS sigla_uf, 202201 + ano_mes % 3 AS ano_mes) FROM movements"
    connect_duckdb(large_dir).sql(skew_sql).write_parquet(
        f"{output_dir}/movements.parquet"
    )
    return output_dir


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_wage_quantiles_are_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(get_query_sql("hiring_wage_lists"))
    wages_by_group = {row[:3]: np.array(row[3]) for row in exact.fetchall()}
    result = queries.approx_wage_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.hires for row in result} == {
        key: len(wages) for key, wages in wages_by_group.items()
    }
    for row in result:
        assert list(row[4:]) == sorted(row[4:])
        for percentile, estimate in zip(sketches.PERCENTILES, row[4:]):
            wages, cents = wages_by_group[row[:3]], int(estimate * 100)
            assert wages.min() <= cents <= wages.max()
            assert (wages < cents).sum() <= (percentile / 100 + 0.005) * len(wages) + 1
            assert (wages <= cents).sum() >= (percentile / 100 - 0.005) * len(wages) - 1


def test_hiring_breadth_approximates_exact_distinct_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(get_query_sql("exact_hiring_breadth"))
    counts_by_group = {row[:2]: row[2:] for row in exact.fetchall()}
    result = queries.approx_hiring_breadth(spark, data_dir).collect()
    assert {row[:2]: row.hires for row in result} == {
        key: counts[0] for key, counts in counts_by_group.items()
    }
    for row in result:
        assert row[3:] == pytest.approx(counts_by_group[row[:2]][1:], rel=0.05)


def test_duplicate_rows_do_not_change_breadth_estimates(spark, crowded_dir):
    movements_df = Tables(spark, crowded_dir).movements
    duplicated_df = movements_df.union(movements_df.filter("idade < 30")).repartition(5)
    expected_df, actual_df = map(
        sketches.approx_hiring_breadth, (movements_df, duplicated_df)
    )
    assert bag(expected_df.drop("hires")) == bag(actual_df.drop("hires"))


def test_top_niches_include_all_heavy_hitters_and_exclude_rare_pairs(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(get_query_sql("exact_hiring_niches"))
    counts = {row[:2]: row[2] for row in exact.fetchall()}
    total = sum(counts.values())
    result = queries.approx_top_hiring_niches(spark, data_dir).collect()
    assert {row[:2] for row in result} >= {
        pair for pair in counts if counts[pair] >= total / 1000
    }
    assert {row.total_hires for row in result} == {total}
    for row in result:
        assert counts[row[:2]] >= total / 2000
        assert abs(row.hires - counts[row[:2]]) <= total / 2000


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_census_sample_represents_every_stratum(spark, data_dir):
    links_df = Tables(spark, data_dir).census_links
    sample_df = queries.census_stratified_sample(spark, data_dir)
    assert sample_df.drop("weight").exceptAll(links_df).isEmpty()
    actual_df = sample_df.groupBy("ano", "id_municipio").agg(
        F.count("*"), F.round(F.sum("weight"), 6)
    )
    expected_df = links_df.groupBy("ano", "id_municipio").agg(
        F.ceil(F.count("*") / 100), F.count("*")
    )
    assert bag(actual_df) == bag(expected_df)
    is_active = F.col("vinculo_ativo_3112") == "1"
    estimate, std_error_bound = sample_df.agg(
        F.sum(F.when(is_active, F.col("weight"))), F.sqrt(F.sum(F.col("weight") ** 2))
    ).first()
    assert abs(estimate - links_df.filter(is_active).count()) <= 3 * std_error_bound
