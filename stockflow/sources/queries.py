"""Named queries over the mirror of the publisher's server.

Queries that write files use `folder`, which defaults to a new working folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import EDITION_DATE, Run
from stockflow.schema import FEEDS
from stockflow.sinks.datasets import overwrite_release_partitions
from stockflow.sources import archives, fetch, records, releases
from stockflow.sources.summary import summarise_source
from stockflow.sources.tables import Tables
from stockflow.workspace import new_folder

EXAMPLE_SERVER = "ftp://files.example.invalid/labour%20data"


def release_manifest(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """List the releases that a run requires, with their URLs and archive counts."""
    mirror_df = Tables(spark, data_dir).release_archives
    return releases.release_manifest(mirror_df, EXAMPLE_SERVER, Run(run_date).months)


def fetch_releases(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EDITION_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Fetch a run's archives; return their sizes and checksums, plus a row per missing release."""
    source_root = Tables(spark, data_dir).location("release_archives")
    landing_folder = folder or new_folder(spark, "landing")
    fetched_df = fetch.fetch_releases(
        spark, source_root, landing_folder, Run(run_date).months
    )
    return fetched_df.select(*releases.ARCHIVE_COLUMNS, "status", "bytes", "sha256")


def unpack_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract each archive's first member to a staging file and report corrupt archives."""
    archives_df = releases.release_archives(Tables(spark, data_dir).release_archives)
    unpacked_df = archives.unpack_archives(
        archives_df, folder or new_folder(spark, "staging")
    )
    return unpacked_df.select("path", "status", "member", "members", "bytes", "sha256")


def ingest_status(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EDITION_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Write a run's ingestion log, with each file's record count or failure reason."""
    months = Run(run_date).months
    archives_df = releases.release_archives(
        Tables(spark, data_dir).release_archives, months
    )
    log_df = records.check_archives(archives_df, months)
    return records.write_log(log_df, folder or new_folder(spark, "log"))


def source_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EDITION_DATE,
    prefix: str = "",
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Summarise all files on the server, reporting archives skipped only for a prefix mismatch."""
    tables = Tables(spark, data_dir)
    months = Run(run_date).months
    releases.warn_of_other_prefixes(tables.release_archives, months, prefix, feeds)
    archives_df = releases.release_archives(
        tables.release_archives, months, prefix, feeds
    )
    log_df = records.check_archives(archives_df, months, prefix, feeds)
    return summarise_source(
        log_df, tables.location("release_archives"), months, prefix, feeds=feeds
    )


def read_movement_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all valid archives into one table of typed records, partitioned by release."""
    archives_df = releases.release_archives(Tables(spark, data_dir).release_archives)
    records_df = records.load_archives(archives_df).records
    return overwrite_release_partitions(
        records_df, folder or new_folder(spark, "records"), "records"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each feed's headers, when they were used and which cannot be loaded."""
    return records.header_drift(
        releases.release_archives(Tables(spark, data_dir).release_archives)
    )
