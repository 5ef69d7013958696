"""Streaming ingestion of archives from the mirror of the publisher's server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.functions.columns import total
from stockflow.schema import RELEASE_KEY
from stockflow.sinks.datasets import write_dataset
from stockflow.sinks.versioned import VersionedTable
from stockflow.sources.archives import OK
from stockflow.sources.records import load_archives, write_log
from stockflow.sources.releases import ARCHIVE_COLUMNS, release_archives
from stockflow.streaming.job import StreamJob, is_batch_merged


class ArchiveStream(StreamJob):
    """Appends each valid archive's records once and maintains running totals per release.

    The `records` and `ingest_log` tables in the job's folder have one partition per batch. Replays
    are idempotent because a batch overwrites its own partitions.
    """

    SCHEMA = (
        "feed string, release_month int, loaded bigint, failed bigint, records bigint, "
        "saldo_movimentacao bigint, last_posted timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "") -> None:
        super().__init__(folder)
        self.prefix = prefix
        self.totals = VersionedTable(spark, files.join(folder, "totals"), self.SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return release_archives(stream, prefix=self.prefix)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_merged(self.totals, batch_id):
            return
        result = load_archives(batch, (*ARCHIVE_COLUMNS, "modified_at"))
        partition = f"batch={batch_id}"
        records = write_dataset(
            result.records, files.join(self.folder, "records"), partition
        )
        log = write_log(result.log, files.join(self.folder, "ingest_log"), partition)
        archive_metrics = log.select(
            *RELEASE_KEY,
            (F.col("status") == OK).cast("bigint").alias("loaded"),
            (F.col("status") != OK).cast("bigint").alias("failed"),
            "records",
            F.col("modified_at").alias("last_posted"),
        )
        sum_columns = ("loaded", "failed", "records", "saldo_movimentacao")
        totals = (
            self.totals.read()
            .unionByName(archive_metrics, allowMissingColumns=True)
            .unionByName(
                records.select(*RELEASE_KEY, "saldo_movimentacao"),
                allowMissingColumns=True,
            )
            .groupBy(*RELEASE_KEY)
            .agg(
                *(total(name).alias(name) for name in sum_columns),
                F.max("last_posted").alias("last_posted"),
            )
        )
        self.totals.replace(totals, batch=batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
