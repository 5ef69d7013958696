"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockflow import files
from stockflow.session import with_session_conf
from stockflow.sinks.versioned import VersionedTable
from stockflow.workspace import temporary_tables


def is_batch_merged(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already merged. Spark may replay the last batch on restart."""
    return table.latest().notes.get("batch", -1) >= batch_id


def with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in a separate session with the given number of state store partitions."""
    return with_session_conf(
        stream_df, {"spark.sql.shuffle.partitions": num_partitions}
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations upstream of `foreachBatch`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._absorb_and_tidy)
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _absorb_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.absorb(batch_df, batch_id)
