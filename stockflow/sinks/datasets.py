"""Writers for named datasets in a folder. Each writer returns the data read back from storage.

Rerunning a job overwrites its previous output. If the target path exists but was not written by
this library, the job fails and the existing data is left untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.schema import RELEASE_KEY
from stockflow.sinks.partitions import unsorted_writer
from stockflow.workspace import qualify_path

OWNERSHIP_MARKERS_FOLDER = ".stockflow"
# Partition columns have low cardinality (a flag or a year), so use few files with large row groups.
OPEN_FILES = 16
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "sep": ";",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _claim_ownership(spark: SparkSession, folder: str, name: str) -> str:
    """Mark `<folder>/<name>` as owned by this library, failing if it exists without a marker."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not the name of a dataset inside a folder")
    folder = qualify_path(spark, folder)
    location = files.join(folder, name)
    marker_path = files.join(
        folder, OWNERSHIP_MARKERS_FOLDER, hashlib.sha256(name.encode()).hexdigest()[:32]
    )
    if not files.exists(marker_path):
        if files.exists(location):
            raise FileExistsError(
                f"{location} was not written by this job; choose another folder"
            )
        with files.atomic_write(marker_path) as file:
            file.write(name.encode())
    return location


def _write_and_read_back(
    df: DataFrame,
    writer: DataFrameWriter,
    location: str,
    file_format: str,
    overwrite_mode: str,
) -> DataFrame:
    options = FORMAT_OPTIONS[file_format]
    writer.save(
        location,
        file_format,
        mode="overwrite",
        partitionOverwriteMode=overwrite_mode,
        **options,
    )
    reader = df.sparkSession.read.schema(df.schema).options(**options)
    return reader.load(location, file_format).selectExpr(
        *(f"`{name}`" for name in df.columns)
    )


def write_dataset(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the dataset at `<folder>/<name>`, including all existing partitions."""
    location = _claim_ownership(df.sparkSession, folder, name)
    writer = unsorted_writer(df, partition_by, OPEN_FILES) if partition_by else df.write
    return _write_and_read_back(df, writer, location, file_format, "static")


def overwrite_release_partitions(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite only the release partitions present in `df` (dynamic partition overwrite)."""
    location = _claim_ownership(df.sparkSession, folder, name)
    writer = df.hint("rebalance", *RELEASE_KEY).write.partitionBy(*RELEASE_KEY)
    return _write_and_read_back(df, writer, location, file_format, "dynamic")


def write_split_by_flag(
    df: DataFrame, folder: str, name: str, flag_col: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Write and return the partitions `<name>/<flag_col>=false` and `<name>/<flag_col>=true`.

    A single job writes both, so the rows are computed once and the two outputs stay consistent.
    """
    stored_df = write_dataset(
        df.withColumn(flag_col, condition), folder, name, [flag_col]
    )
    return stored_df.filter(~F.col(flag_col)).drop(flag_col), stored_df.filter(
        F.col(flag_col)
    ).drop(flag_col)
