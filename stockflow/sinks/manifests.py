"""Manifests that keep a folder of output files in sync with a job's latest run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row

from stockflow import files
from stockflow.sinks.versioned import VersionedTable
from stockflow.workspace import qualify_path

MANIFESTS_FOLDER = "_manifests"
RETIRED_FOLDER = "_retired"


def retire_stale_files(written_paths_df: DataFrame, folder: str, job_name: str) -> None:
    """Record this run's output paths, relative to `folder`, and retire stale files.

    Files written by the previous run but not by this one are moved to `<folder>/_retired`, where
    Spark readers ignore them and they can still be restored. Nothing is deleted, and files that
    the job did not write are left in place.
    """
    spark = written_paths_df.sparkSession
    current_df = written_paths_df.toDF("path")
    folder = qualify_path(spark, folder)
    manifest = VersionedTable(
        spark, files.join(folder, MANIFESTS_FOLDER, job_name), "path string"
    )
    retired_folder = files.join(folder, RETIRED_FOLDER, uuid.uuid4().hex)

    def retire_file(row: Row) -> None:
        if files.size(location := files.join(folder, row.path)) is not None:
            files.move(location, files.join(retired_folder, row.path))

    if manifest.latest().version:
        manifest.read().join(current_df, "path", "anti").foreach(retire_file)
    manifest.replace(current_df)
