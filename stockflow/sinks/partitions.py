"""Partitioned writes that avoid buffering all of a task's rows in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from stockflow.session import with_session_conf

# Per-task buffer budget for encoded rows, shared across all open Parquet files.
BUFFER_BYTES = 512 << 20

_PAGES_PER_ROW_GROUP = 32


def unsorted_writer(
    df: DataFrame, partition_by: Sequence[str], max_open_files: int
) -> DataFrameWriter:
    """Return a writer that streams each row to its partition's file without sorting first.

    By default, Spark keeps one file open and sorts each task's rows by partition, which takes many
    times their on-disk size. This writer keeps one file open per partition and scales down row
    group, page and dictionary sizes accordingly. A task falls back to sorting its remaining rows
    only when it reaches `max_open_files` partitions. The session of `df` is not modified.
    """
    row_group_bytes = BUFFER_BYTES // max_open_files
    parquet_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": row_group_bytes // _PAGES_PER_ROW_GROUP,
        "parquet.dictionary.page.size": row_group_bytes // _PAGES_PER_ROW_GROUP,
    }
    configured_df = with_session_conf(
        df, {"spark.sql.maxConcurrentOutputFileWriters": max_open_files}
    )
    return configured_df.write.options(**parquet_options).partitionBy(*partition_by)
