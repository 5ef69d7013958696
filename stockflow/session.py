"""SparkSession helpers and default tuning settings. The settings do not affect results."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches per state and month form only a few thousand groups; avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Write tables with few partitions without first sorting rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Listing a few years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The jobs share much of their generated code, but the default cache evicts it too early.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("stockflow").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_session_conf(df: DataFrame, overrides: Mapping[str, str | int]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a new session with the given config overrides."""
    parent_session = df.sparkSession
    new_session = df.sparkSession.newSession()
    for name, value in parent_session.conf.getAll.items():
        # Also copy non-Spark keys, which configure file systems and formats (e.g. access keys).
        if not name.startswith("spark.") or new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    for name, value in overrides.items():
        new_session.conf.set(name, value)
    view = f"frame_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return new_session.table(
            f"{parent_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view)
