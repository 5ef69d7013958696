"""Working folders on the storage that the cluster shares, named by `spark.checkpoint.dir`."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stockflow import files

_temporary_tables: ContextVar[list | None] = ContextVar(
    "temporary_tables", default=None
)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, so that Spark and task code use the same file system."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether Spark resolves the location to a folder."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.isDirectory(path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders named and written by the current run."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.delete(path, True)


def create_exclusively(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Make a complete file appear, or raise `FileExistsError` if another writer was first.

    This is atomic on mounted folders and HDFS. Object stores only check before they copy.
    """
    with files.writing_into(folder) as target:
        staging_path = files.join(target.drafts, name)
        location = target.location(name)
        with files.atomic_write(staging_path) as file:
            file.write(content)
        filesystem, path = _get_filesystem_and_path(spark, staging_path)
        if filesystem.getScheme() == "file":
            os.link(
                files.resolve_location(staging_path)[1],
                files.resolve_location(location)[1],
            )
        elif not filesystem.rename(path, _get_filesystem_and_path(spark, location)[1]):
            raise FileExistsError(location)


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="stockflow-", ignore_cleanup_errors=True)


def application_folder(spark: SparkSession) -> str:
    """Return the root folder for this Spark application's intermediate data."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file:{_local_temp_root().name}"
    return files.join(root, f"stockflow-{sc.applicationId}")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working folder path without creating the folder."""
    return files.join(application_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write a DataFrame to an intermediate table and read it back; `options` go to the writer.

    Unlike a cache, the table survives executor loss. It also gives the optimizer accurate size
    statistics, which determine whether a join broadcasts it.
    """
    return _write(df, new_folder(df.sparkSession, prefix), options)


def _write(
    df: DataFrame, folder: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    spark = df.sparkSession
    if (tracked_tables := _temporary_tables.get()) is not None:
        tracked_tables.append((spark, folder))
    df.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class IterationTable:
    """An intermediate table for iterative algorithms that retains only the latest iteration."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next iteration, invalidating DataFrames that read the previous one."""
        spark = df.sparkSession
        folder = new_folder(spark, self._purpose)
        materialized_df = _write(df, folder)
        if self._folder:
            remove_owned_folder(spark, self._folder)
        self._folder = folder
        return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the intermediate tables materialized inside the block.

    DataFrames read these tables lazily, so write out any results before leaving the block.
    """
    tracked_tables: list[tuple[SparkSession, str]] = []
    token = _temporary_tables.set(tracked_tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for spark, folder in tracked_tables:
            remove_owned_folder(spark, folder)
