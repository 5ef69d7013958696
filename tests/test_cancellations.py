"""Test that cancellations run in small tasks and that the task count scales with table size."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.maintenance.cancellations import apply_cancellations
from stockflow.schema import FILING_COLUMNS
from stockflow.sources.tables import Tables
from tests.comparison import bag
from tests.tables import append_to_table, create_df, movement

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def coarse_spark(spark) -> SparkSession:
    """Create a session that uses as few partitions as possible, regardless of core count."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    return session


def tasks_per_stage(movements_df: DataFrame, output_dir: str) -> list[int]:
    """Apply cancellations and return the completed task count of each stage that ran."""
    sc = movements_df.sparkSession.sparkContext
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        apply_cancellations(movements_df, output_dir)
    finally:
        sc.removeJobTag(job_tag)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stages = map(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    return [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def test_large_table_is_scanned_and_written_in_parallel_with_one_shuffle(
    coarse_spark, tmp_path
):
    # Use long, unique synthetic wage strings to get a large table from few rows.
    columns = {name: F.lit(value) for name, value in movement().items()}
    columns |= {"id_municipio": F.col("id"), "salario": F.expr("sha2(string(id), 512)")}
    source_df = (
        coarse_spark.range(320_000, numPartitions=16).withColumns(columns).drop("id")
    )
    source_df.write.parquet(f"{tmp_path}/movements.parquet")
    movements_df = Tables(coarse_spark, str(tmp_path)).movements
    scan_tasks, write_tasks = tasks_per_stage(movements_df, f"{tmp_path}/out")
    assert sum(map(files.size, movements_df.inputFiles())) / scan_tasks <= 8 << 20
    assert write_tasks > 1


@pytest.mark.parametrize(("scan_size", "tasks"), [("128m", 1), ("1m", 12)])
def test_small_file_scan_respects_max_partition_bytes(
    coarse_spark, tmp_path, scan_size, tasks
):
    for age in range(12):
        append_to_table(tmp_path, "movements", [movement(idade=age)])
    coarse_spark.conf.set(MAX_PARTITION_BYTES_KEY, scan_size)
    movements_df = Tables(coarse_spark, str(tmp_path)).movements
    assert tasks_per_stage(movements_df, f"{tmp_path}/out") == [tasks, 1]


def test_null_empty_and_duplicate_filings_match_across_tasks(coarse_spark, tmp_path):
    cases = [{name: None} for name in FILING_COLUMNS] + [dict.fromkeys(FILING_COLUMNS)]
    cases += [{"salario": text} for text in ("", " ", "1500,00", "1.500,00")]
    rows_by_feed = {"mov": [], "fora": [], "exc": []}
    surviving = Counter()
    unmatched = Counter()
    for index, overrides in enumerate(cases):
        filing, n_cancelled = movement(**overrides), index % 5
        for feed, count in (("mov", 2), ("fora", 1), ("exc", n_cancelled)):
            rows_by_feed[feed] += [filing | {"feed": feed}] * count
        if net_count := 3 - n_cancelled:
            row = (
                *(filing[name] for name in FILING_COLUMNS),
                3,
                n_cancelled,
                net_count,
            )
            (surviving if net_count > 0 else unmatched)[row] += 1
    for rows in (*rows_by_feed.values(), [movement(feed=None)], []):
        append_to_table(tmp_path, "movements", rows)
    coarse_spark.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    movements_df = Tables(coarse_spark, str(tmp_path)).movements
    assert list(map(bag, apply_cancellations(movements_df, f"{tmp_path}/out"))) == [
        surviving,
        unmatched,
    ]


def test_empty_input_returns_two_empty_tables(spark, empty_dir, tmp_path):
    tables = apply_cancellations(Tables(spark, empty_dir).movements, str(tmp_path))
    assert [table.count() for table in tables] == [0, 0]


def test_session_config_is_restored_after_success_and_failure(coarse_spark, tmp_path):
    coarse_spark.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    movements_df = create_df(coarse_spark, "movements", [movement()])
    original_conf = coarse_spark.conf.getAll
    surviving_df, _ = apply_cancellations(movements_df, f"{tmp_path}/out")
    assert surviving_df.sparkSession is coarse_spark
    assert coarse_spark.conf.getAll == original_conf
    (tmp_path / "filings").mkdir()
    with pytest.raises(FileExistsError):
        apply_cancellations(movements_df, str(tmp_path))
    assert coarse_spark.conf.getAll == original_conf
