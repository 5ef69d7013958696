"""Partition sizing for high-cardinality aggregations, with about as many groups as rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Target bytes per task for file scans and shuffle reads. Rows of short codes are about 20x
# larger in a hash table than in Parquet, and about 5x larger than in a shuffle.
SCAN_BYTES = 8 << 20
SHUFFLE_BYTES = 32 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITION_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(key))


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes for jobs that read a stored table.

    Input splits shrink, though never below a Parquet row group, and shuffles get at least one
    partition per split, so the task count scales with table size. Finer existing settings are kept.

    Spark takes the split size from the session that opened the table, so `with_session_conf` cannot
    be used. The overrides apply to all threads using that session until the context exits.
    """
    spark = table.sparkSession
    original_split_bytes = _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY)
    split_bytes = min(original_split_bytes, SCAN_BYTES)
    size_conf = {
        _MAX_PARTITION_BYTES_KEY: split_bytes,
        # Scale the file open cost proportionally so that small files still share a partition.
        _OPEN_COST_KEY: _get_conf_bytes(spark, _OPEN_COST_KEY)
        * split_bytes
        // original_split_bytes,
        _ADVISORY_PARTITION_SIZE_KEY: min(
            _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY), SHUFFLE_BYTES
        ),
    }
    with _override_conf(spark, size_conf):
        # A DataFrame caches its physical plan, so create a new one to pick up the split size.
        num_splits = table.select("*").rdd.getNumPartitions()
        shuffle_conf = {key: spark.conf.get(key) for key in _SHUFFLE_PARTITION_KEYS}
        with _override_conf(
            spark,
            {key: max(int(n), num_splits) for key, n in shuffle_conf.items() if n},
        ):
            yield
