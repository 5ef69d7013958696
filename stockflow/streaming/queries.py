"""Named queries that stream a table's files from the beginning, using a new working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import NATIONAL_RUN, STATE_RUN, Run
from stockflow.sources.tables import Tables
from stockflow.streaming.archives import ArchiveStream
from stockflow.streaming.cancellations import CancellationStream
from stockflow.streaming.flows import NetFlowStream, PanelStream
from stockflow.workspace import new_folder

# Split a large backlog into micro-batches so that a failure loses at most one batch of work.
BATCH_BYTES_PER_CORE = 512 << 20


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return Tables(spark, data_dir).stream(table_name, bytes_per_batch=max_bytes)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each published archive exactly once and maintain totals per release."""
    job = ArchiveStream(spark, new_folder(spark, "archive-stream"))
    return job.catch_up(_read_stream(spark, data_dir, "release_archives"))


def stream_net_flows(
    spark: SparkSession, data_dir: str, run: Run = NATIONAL_RUN
) -> DataFrame:
    """Update monthly hires and separations per municipality as filings arrive."""
    job = NetFlowStream(spark, new_folder(spark, "flow-stream"), run)
    return job.catch_up(_read_stream(spark, data_dir, "movements"))


def stream_stock_panel(
    spark: SparkSession, data_dir: str, run: Run = STATE_RUN
) -> DataFrame:
    """Incrementally update one state's panel, propagating corrections to all later months."""
    job = PanelStream(spark, new_folder(spark, "panel-stream"), run)
    job.open_with(Tables(spark, data_dir).census_links)
    return job.catch_up(_read_stream(spark, data_dir, "movements"))


def stream_unmatched_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cancellations to filings as both arrive, and count the unmatched cancellations."""
    job = CancellationStream(spark, new_folder(spark, "cancellation-stream"))
    return job.catch_up(_read_stream(spark, data_dir, "movements"))
