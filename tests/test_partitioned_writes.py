"""Tests that partitioned writes do not buffer all of a task's rows in memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.quality.filings import validate_movements
from stockflow.session import with_session_conf
from stockflow.sinks import datasets, versioned
from stockflow.streaming.cancellations import CancellationStream
from tests.comparison import bag
from tests.tables import movement

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain_spark(spark) -> SparkSession:
    """Return a session with concurrent output writers disabled, as is Spark's default."""
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_KEY, 0)
    return session


def make_single_partition_movements(
    spark: SparkSession, row_count: int, **expressions: str
) -> DataFrame:
    """Generate synthetic movements, overriding columns with SQL expressions over the row `id`."""
    columns = {name: F.lit(value) for name, value in movement().items()}
    columns |= {name: F.expr(sql_expr) for name, sql_expr in expressions.items()}
    return spark.range(row_count, numPartitions=1).withColumns(columns).drop("id")


def measure_write_execution_memory(
    spark: SparkSession, row_count: int, action: Callable[[], object]
) -> int:
    """Run `action`; return peak sort and hash table bytes of the stage writing `row_count` rows."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    (write_stage,) = (stage for stage in stages if stage.outputRecords() == row_count)
    return write_stage.peakExecutionMemory()


def test_validation_writes_valid_and_quarantined_rows_without_buffering(
    plain_spark, tmp_path
):
    df = make_single_partition_movements(
        plain_spark, 1000, sexo="if(id % 10 = 0, null, 1)"
    )
    assert (
        measure_write_execution_memory(
            plain_spark, 1000, lambda: validate_movements(df, str(tmp_path))
        )
        == 0
    )
    stored_df = plain_spark.read.parquet(f"{tmp_path}/movements").select(
        "quarantined", "broken_rules"
    )
    assert bag(stored_df) == {("false", ""): 900, ("true", "sex"): 100}


def test_cancellation_stream_writes_many_month_partitions_without_buffering(
    plain_spark, tmp_path
):
    month_expr = "202001 + id % 5 * 100 + id % 12"
    feed_expr = "if(id < 360, 'exc', 'mov')"
    df = make_single_partition_movements(
        plain_spark, 600, ano_mes=month_expr, feed=feed_expr
    )
    job = CancellationStream(plain_spark, str(tmp_path))
    assert (
        measure_write_execution_memory(plain_spark, 600, lambda: job.absorb(df, 0)) == 0
    )
    assert len(job.movements.latest().partitions) == 60
    assert bag(job.result().drop("ano_mes")) == {(33, 6, 4, 2): 60}


def test_versioned_table_supports_more_partitions_than_open_files(
    plain_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "OPEN_FILES", 8)
    df = plain_spark.range(100, numPartitions=1)
    table = versioned.VersionedTable(
        plain_spark, str(tmp_path), "id bigint", F.col("id") % 11
    )
    assert table.replace_present(df) == set(map(str, range(11)))
    assert bag(table.read()) == bag(df)


@pytest.mark.parametrize("file_format", datasets.FORMAT_OPTIONS)
def test_write_dataset_supports_more_partitions_than_open_files(
    plain_spark, tmp_path, file_format
):
    partition_expr = F.col("id") % (datasets.OPEN_FILES + 3)
    df = plain_spark.range(100, numPartitions=1).withColumn(
        "part", F.nullif(partition_expr, F.lit(0))
    )
    stored_df = datasets.write_dataset(df, str(tmp_path), "rows", ["part"], file_format)
    assert bag(stored_df) == bag(df)
    assert stored_df.sparkSession is plain_spark


def test_with_session_conf_inherits_config_without_mutating_parent(plain_spark):
    inherited_conf = {
        "spark.sql.parquet.compression.codec": "zstd",
        "fs.example.region": "south",
    }
    for key, value in inherited_conf.items():
        plain_spark.conf.set(key, value)
    original_conf = plain_spark.conf.getAll
    isolated_df = with_session_conf(plain_spark.range(3), {MAX_WRITERS_KEY: 7})
    assert (
        isolated_df.sparkSession.conf.getAll.items()
        >= (inherited_conf | {MAX_WRITERS_KEY: "7"}).items()
    )
    assert plain_spark.conf.getAll == original_conf
    assert isolated_df.count() == 3
