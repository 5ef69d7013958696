"""Tests for cluster scalability: query plan structure and storage of intermediate data."""

from __future__ import annotations

import re
import subprocess
import sys
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark import cloudpickle

from stockflow import files, workspace
from stockflow.catalog import get_named_queries
from stockflow.operators import joins, sampling
from stockflow.operators.regression import CategoricalRegression
from stockflow.sources.fetch import land_file

QUERIES = get_named_queries()


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_panel_prunes_scans_shuffles_twice_and_sorts_once(spark, small_dir, capsys):
    plan = get_query_plan(QUERIES["stock_panel"](spark, small_dir), capsys)
    assert [
        extract_operators(plan).count(name) for name in ("Scan", "Exchange", "Sort")
    ] == [2, 2, 1]
    assert "EqualTo(sigla_uf,33)" in plan and "EqualTo(ano,2021)" in plan
    assert "GreaterThanOrEqual(release_month,202201)" in plan
    assert "salario" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "stock_panel_national",
        "panel_restatement",
        "negative_stock_spells",
        "census_benchmark_gap",
        "demographic_cube",
        "seasonal_adjustment",
        "hiring_wage_gaps",
        "wage_inequality",
        "fixed_mix_wage_index",
    ],
)
def test_plan_has_no_joins_python_udfs_or_single_partition_exchange(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
    assert not re.search(
        "Join|Cartesian|Python|Arrow|Pandas", " ".join(extract_operators(plan))
    )
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["complete_grid", "stock_panel_literal"])
def test_grid_plans_use_only_broadcast_joins_and_none_after_explode(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
    before_explode, _, after_explode = " ".join(extract_operators(plan)).rpartition(
        "Generate"
    )
    assert set(re.findall(r"\w*Join", before_explode)) == {"BroadcastHashJoin"}
    assert "Join" not in after_explode
    assert not re.search(
        "Cartesian|Python|Arrow|Pandas", before_explode + after_explode
    )
    assert "SinglePartition" not in plan


def test_stratified_sample_shuffles_full_rows_only_after_semi_join(spark, medium_dir):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return workspace.materialize(df, purpose)

    with patch.object(sampling, "materialize", materialize_spy):
        sample_df = QUERIES["census_stratified_sample"](spark, medium_dir)
    _, below_semi_join = (
        sample_df._jdf.queryExecution().executedPlan().toString().split("LeftSemi")
    )
    assert not re.search(
        "(Exchange|Aggregate).*cnae_2_subclasse", "".join([*plans, below_semi_join])
    )


def test_high_cardinality_feature_does_not_prevent_broadcasting_others(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    df = spark.range(100).selectExpr("id AS many", "id % 2 AS few")
    model = CategoricalRegression.fit(df, df.few * 1.0, ["many", "few"])
    plans = [
        lookup_df._jdf.queryExecution().analyzed().toString()
        for lookup_df in model.scores
    ]
    assert ["broadcast" in plan for plan in plans] == [False, True]


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer)()"
    with files.writing_into(str(tmp_path)) as landing:
        read_chunks = partial(list, [b"abc"])
        task = cloudpickle.dumps(
            partial(land_file, read_chunks, 3, None, landing, "landed")
        )
        subprocess.run(
            [sys.executable, "-I", "-c", script], input=task, cwd=tmp_path, check=True
        )
    assert (tmp_path / "landed").read_bytes() == b"abc"


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_workspace_uses_and_requires_shared_checkpoint_dir():
    working_dir = workspace.new_folder(mock_cluster_session("hdfs://shared/x"), "a")
    assert working_dir.startswith("hdfs://shared/x/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(mock_cluster_session(None), "a")


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    retained_df = workspace.materialize(spark.range(3), "kept")
    with workspace.temporary_tables():
        temp_file = workspace.materialize(spark.range(3), "gone").inputFiles()[0]
        assert files.exists(temp_file)
    assert not files.exists(str(Path(temp_file).parent))
    assert retained_df.count() == 3
