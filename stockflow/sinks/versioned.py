"""A versioned Parquet table with atomic commits.

A merge reads the same partitions that it replaces, so an in-place overwrite would lose data if
the job failed midway. Instead, new partitions are written alongside the old ones and become
visible once a small commit file references them. The commit also stores writer metadata (`notes`),
such as the last merged batch, so data and metadata are always consistent.

Concurrency is optimistic: if two writers start from the same version, the second commit fails.
A writer deletes its own files once no retained version references them, which bounds storage for
long-running streams. Files from earlier runs are not deleted; `superseded` lists the unused ones.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow import files
from stockflow.operators.joins import join_null_safe
from stockflow.sinks.partitions import unsorted_writer
from stockflow.workspace import create_exclusively, qualify_path, remove_owned_folder

# Number of recent versions to retain so that in-flight reads of them can finish.
RETAINED_VERSIONS = 3
# Enough for a single task to write twenty years of monthly partitions.
OPEN_FILES = 256

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Commit:
    """A table version: the folder of each partition, plus writer metadata in `notes`."""

    version: int = 0
    partitions: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def writes(self) -> set[str]:
        """Return the data folders, one per write, that this version references."""
        return {posixpath.dirname(folder) for folder in self.partitions.values()}


def _read_latest_commit(table_folder: str) -> Commit:
    commits_folder = files.join(table_folder, "commits")
    file_names = [entry.base_name for entry in files.list_folder(commits_folder)]
    latest_file = max(
        (name for name in file_names if name.endswith(".json")), default=None
    )
    if latest_file is None:
        return Commit()
    return Commit(
        **json.loads(
            b"".join(files.read_chunks(files.join(commits_folder, latest_file)))
        )
    )


def superseded(spark: SparkSession, table_folder: str) -> list[str]:
    """List data folders that the current version does not reference; empty if there is no commit.

    They are safe to delete when no job is writing to the table or reading an older version.
    """
    folder = qualify_path(spark, table_folder)
    latest_commit = _read_latest_commit(folder)
    entries = (
        files.list_folder(files.join(folder, "data")) if latest_commit.version else []
    )
    unreferenced = {
        f"data/{entry.base_name}" for entry in entries
    } - latest_commit.writes()
    return [files.join(folder, name) for name in sorted(unreferenced)]


class VersionedTable:
    """A table in `folder`, optionally partitioned by an expression that yields path-safe labels.

    With `gather`, rows are rebalanced by partition before writing, which avoids small files in
    tables with many partitions. Large partitions are still split across files. Without it, there
    is no shuffle and each task writes its own file for each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column | None = None,
        gather: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.partition = F.lit("all") if partition is None else partition
        self.gather = gather
        # Maps each data folder created by this writer to the last version that referenced it.
        self._own_writes: dict[str, int] = {}

    def latest(self) -> Commit:
        """Return the latest commit, or an empty version 0 if nothing has been committed."""
        return _read_latest_commit(self.folder)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the partitions in `labels`."""
        folders = [
            files.join(self.folder, folder)
            for label, folder in self.latest().partitions.items()
            if labels is None or label in labels
        ]
        if not folders:
            null_cols = (
                F.lit(None).cast(col.dataType).alias(col.name) for col in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def labels_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition labels of `rows`."""
        labels_df = rows.select(self.partition.cast("string")).distinct()
        return {label for (label,) in labels_df.collect()}

    def replace(
        self, rows: DataFrame, labels: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table, or only the partitions in `labels`, with `rows`.

        A listed partition with no new rows is dropped. Metadata keys not in `notes` are preserved.
        """
        self._replace(self.latest(), rows, labels, notes)

    def replace_present(self, rows: DataFrame, **notes: Any) -> set[str]:
        """Overwrite only the partitions present in `rows`, and return their labels."""
        before = self.latest()
        new_partitions = self._write(rows)
        if new_partitions or notes:
            self._commit(before, new_partitions, (), notes)
        return set(new_partitions)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite only the affected partitions with `merge_fn(existing_df, changes_df)`.

        `changes_df` is evaluated more than once, so it should come from a materialized table.
        """
        before = self.latest()
        labels = self.labels_of(changes_df)
        self._replace(before, merge_fn(self.read(labels), changes_df), labels, notes)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **notes: Any) -> None:
        """Insert `rows`, replacing existing rows that have the same keys."""

        def apply_upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, changes_df.select(*keys), keys, "anti"
            ).unionByName(changes_df)

        self.merge(rows, apply_upsert, **notes)

    def _replace(
        self,
        before: Commit,
        rows: DataFrame,
        labels: Collection[str] | None,
        notes: dict,
    ) -> None:
        new_partitions = self._write(rows)
        if labels is not None and (unexpected := new_partitions.keys() - labels):
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected)}"
            )
        self._commit(
            before,
            new_partitions,
            before.partitions if labels is None else labels,
            notes,
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write `rows` to a new, uncommitted data folder and return each partition's folder."""
        data_folder = f"data/{uuid.uuid4().hex}"
        cast_exprs = (
            f"CAST({col.name} AS {col.dataType.simpleString()})" for col in self.schema
        )
        rows = rows.selectExpr(*cast_exprs).withColumn(
            _PARTITION_COLUMN, self.partition
        )
        if self.gather:
            writer = rows.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            )
        else:
            writer = unsorted_writer(rows, [_PARTITION_COLUMN], OPEN_FILES)
        writer.parquet(files.join(self.folder, data_folder))
        return {
            entry.base_name.removeprefix(
                f"{_PARTITION_COLUMN}="
            ): f"{data_folder}/{entry.base_name}"
            for entry in files.list_folder(files.join(self.folder, data_folder))
            if entry.base_name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _commit(
        self,
        before: Commit,
        new_partitions: dict[str, str],
        dropped: Collection[str],
        notes: dict,
    ) -> None:
        retained = {
            label: path
            for label, path in before.partitions.items()
            if label not in dropped
        }
        commit = Commit(
            before.version + 1, retained | new_partitions, {**before.notes, **notes}
        )
        commits_folder = files.join(self.folder, "commits")
        file_name = f"{commit.version:08d}.json"
        content = json.dumps(asdict(commit), indent=1, sort_keys=True).encode()
        try:
            create_exclusively(self.spark, commits_folder, file_name, content)
        except FileExistsError:
            raise RuntimeError(
                f"another writer changed {self.folder}; run again"
            ) from None

        referenced = commit.writes() & {
            *self._own_writes,
            *map(posixpath.dirname, new_partitions.values()),
        }
        self._own_writes |= dict.fromkeys(referenced, commit.version)
        for folder, version in list(self._own_writes.items()):
            if version <= commit.version - RETAINED_VERSIONS:
                remove_owned_folder(self.spark, files.join(self.folder, folder))
                del self._own_writes[folder]
