"""Readers for input tables stored as Parquet or in the session catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockflow import files
from stockflow.schema import TABLE_SCHEMAS
from stockflow.workspace import is_folder

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a table in `TABLE_SCHEMAS` from a Parquet file or folder, or from `catalog:<table>`."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(location)


@dataclass(frozen=True)
class Tables:
    """Input tables stored at `<root>/<name>.parquet` or registered in `catalog:<database>`."""

    spark: SparkSession
    root: str

    def location(self, name: str) -> str:
        """Return a table's location in the format `read_table` expects."""
        if self.root.startswith(CATALOG_PREFIX):
            return f"{self.root}.{name}"
        return files.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_table(self.spark, self.location(name), name)

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read a table, which may be partitioned, as a stream of incoming files.

        Either rate limit spreads a backlog over several micro-batches without dropping any files.
        """
        if files_per_batch and bytes_per_batch:
            raise ValueError("limit a batch by files or by bytes, not by both")
        limits = {
            "maxFilesPerTrigger": files_per_batch,
            "maxBytesPerTrigger": bytes_per_batch,
        }
        reader = self.spark.readStream.options(
            **{key: n for key, n in limits.items() if n}
        )
        location = self.location(name)
        if location.startswith(CATALOG_PREFIX):
            return reader.table(location.removeprefix(CATALOG_PREFIX))
        if not is_folder(self.spark, location):
            # File streams require a folder or a glob. Braces turn a single file name into a glob.
            location = files.join(self.root, f"{{{name}.parquet}}")
        return reader.schema(TABLE_SCHEMAS[name]).parquet(location)

    @property
    def movements(self) -> DataFrame:
        """One row per filed hire, separation or cancellation."""
        return self.read("movements")

    @property
    def census_links(self) -> DataFrame:
        """One row per employment link and census year."""
        return self.read("census_links")

    @property
    def release_archives(self) -> DataFrame:
        """A mirror of the publisher's server, one row per file."""
        return self.read("release_archives")

    @property
    def code_dictionary(self) -> DataFrame:
        """Lookup table of census codes and their labels."""
        return self.read("code_dictionary")

    @property
    def industry_directory(self) -> DataFrame:
        """Industry subclasses and their sections."""
        return self.read("industry_directory")

    @property
    def holidays(self) -> DataFrame:
        """National and municipal holidays."""
        return self.read("holidays")
