"""Parallel, resumable download of a run's archives to a landing folder on shared storage.

Each downloaded archive has a receipt: a JSON file recording the source's size and version
(`posting`) and the copy's file signature. While both still match, later runs reuse the copy
without downloading or reading it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import MonthRange
from stockflow.functions.months import explode_months
from stockflow.operators.tasks import expand_rows
from stockflow.schema import FEEDS
from stockflow.sources.releases import (
    ARCHIVE_COLUMNS,
    FEED_TAGS,
    release_archives,
    release_folder,
    warn_of_other_prefixes,
    with_missing_releases,
)
from stockflow.sources.servers import (
    DirectoryEntry,
    FolderServer,
    FtpServer,
    Server,
    SourceError,
)
from stockflow.sources.tables import CATALOG_PREFIX, read_table
from stockflow.workspace import materialize, qualify_path

FETCHED = "fetched"
UNREACHABLE = "unreachable"
RECEIPTS_FOLDER = "_receipts"

_FETCH_RESULT_SCHEMA = (
    "status string, bytes bigint, sha256 string, location string, message string"
)
_RETRY_DELAYS_SECONDS = (1, 4)

T = TypeVar("T")
# Each call restarts the transfer from the beginning.
Reader = Callable[[], Iterable[bytes]]


def _with_retries(operation: Callable[[], T]) -> T:
    for delay in _RETRY_DELAYS_SECONDS:
        try:
            return operation()
        except SourceError:
            time.sleep(delay)
    return operation()


def _receipt_path(path: str) -> str:
    return f"{RECEIPTS_FOLDER}/{path}.json"


def _read_valid_receipt(posting: list, landing: files.Target, path: str) -> dict | None:
    location = landing.location(_receipt_path(path))
    receipt = (
        json.loads(b"".join(files.read_chunks(location)))
        if files.size(location)
        else {}
    )
    if receipt.get("posting") == posting and receipt[
        "copy"
    ] == files.get_file_signature(landing.location(path)):
        return receipt["contents"]
    return None


def _copy(read: Reader, posting: list, landing: files.Target, path: str) -> dict:
    expected_size, _ = posting
    with landing.write(path) as output_file:
        file_stats = files.compute_size_and_checksum(read(), output_file.write)
        if expected_size not in (None, file_stats["bytes"]):
            raise SourceError(
                f"received {file_stats['bytes']} of {expected_size} bytes"
            )
    receipt = {
        "posting": posting,
        "copy": files.get_file_signature(landing.location(path)),
        "contents": file_stats,
    }
    with landing.write(_receipt_path(path)) as receipt_file:
        receipt_file.write(json.dumps(receipt).encode())
    return file_stats


def land_file(
    read: Reader,
    size: int | None,
    version: str | None,
    landing: files.Target,
    path: str,
) -> dict:
    """Download an archive unless an unmodified copy of this `version` already exists.

    If the source provides no version, such as a modification time, it is downloaded every time.
    """
    posting = [size, version]
    file_stats = version and _read_valid_receipt(posting, landing, path)
    try:
        file_stats = file_stats or _with_retries(
            partial(_copy, read, posting, landing, path)
        )
    except SourceError as error:
        return {"status": UNREACHABLE, "message": str(error)}
    return {"status": FETCHED, "location": landing.location(path), **file_stats}


def invalidate_receipts(archives_df: DataFrame, landing_folder: str) -> None:
    """Force the next run to download each `path` again, even if the source is unchanged."""
    folder = qualify_path(archives_df.sparkSession, landing_folder)

    def invalidate_receipt(archive: Row) -> None:
        with files.atomic_write(
            files.join(folder, _receipt_path(archive.path))
        ) as receipt_file:
            receipt_file.write(b"{}")

    archives_df.select("path").foreach(invalidate_receipt)


def _copy_from_mirror(
    mirror_df: DataFrame,
    landing: files.Target,
    months: MonthRange,
    prefix: str,
    feeds: Sequence[str],
) -> DataFrame:
    def fetch_archive(path: str, content: bytes) -> Iterator[dict]:
        version = hashlib.sha256(content).hexdigest()
        yield land_file(lambda: [content], len(content), version, landing, path)

    warn_of_other_prefixes(mirror_df, months, prefix, feeds)
    archives_df = release_archives(mirror_df, months, prefix, feeds)
    return expand_rows(
        archives_df,
        fetch_archive,
        ["path", "content"],
        ARCHIVE_COLUMNS,
        _FETCH_RESULT_SCHEMA,
    )


def copy_from_server(
    spark: SparkSession,
    server: Server,
    landing: files.Target,
    months: MonthRange,
    prefix: str = "",
    connections: int | None = None,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """List a server's monthly folders and download their archives, both on the executors.

    If a folder cannot be listed, its releases are reported as 'unreachable', not 'missing'.
    """

    def list_folder(folder: str) -> Iterator[dict]:
        try:
            entries = _with_retries(partial(server.entries, folder))
        except SourceError as error:
            for tag in FEED_TAGS.values():
                yield {
                    "path": f"{folder}/{prefix}{tag}{folder[-6:]}.7z",
                    "error": str(error),
                }
        else:
            for name, size, modified_at, is_folder in entries:
                if not is_folder:
                    yield {
                        "path": f"{folder}/{name}",
                        "size": size,
                        "posted": modified_at,
                    }

    def fetch_archive(
        path: str, size: int | None, modified_at: str | None, error: str | None
    ) -> Iterator[dict]:
        if error:
            yield {
                "status": UNREACHABLE,
                "message": f"its folder cannot be listed: {error}",
            }
        else:
            yield land_file(
                partial(server.read, path), size, modified_at, landing, path
            )

    connections = connections or spark.sparkContext.defaultParallelism
    folders_df = (
        spark.range(1, numPartitions=1)
        .select(explode_months(months).alias("release_month"))
        .select(release_folder().alias("folder"))
        .repartition(min(connections, len(months)))
    )
    entry_schema = "path string, size bigint, posted string, error string"
    listing_df = expand_rows(
        folders_df, list_folder, ["folder"], ["folder"], entry_schema
    ).drop("folder")
    listing_df = materialize(listing_df, "listing")
    warn_of_other_prefixes(listing_df, months, prefix, feeds)
    archives_df = release_archives(listing_df, months, prefix, feeds).repartition(
        connections, "path"
    )
    return expand_rows(
        archives_df,
        fetch_archive,
        listing_df.columns,
        ARCHIVE_COLUMNS,
        _FETCH_RESULT_SCHEMA,
    )


def _is_mirror(root: str) -> bool:
    return root.startswith(CATALOG_PREFIX) or root.rstrip("/").endswith(".parquet")


def _create_server(spark: SparkSession, root: str) -> Server:
    return (
        FtpServer(root)
        if root.startswith("ftp://")
        else FolderServer(qualify_path(spark, root))
    )


def list_source(
    spark: SparkSession, source_root: str, connections: int | None = None
) -> DataFrame:
    """List the `path` and `bytes` of every file under a root, walking top-level folders in parallel.

    Folders that cannot be listed are skipped here; the run log reports them as 'unreachable'.
    """
    if _is_mirror(source_root):
        mirror_df = read_table(spark, source_root, "release_archives")
        return mirror_df.select(
            "path", F.length("content").cast("bigint").alias("bytes")
        )
    server = _create_server(spark, source_root)

    def list_entries(folder: str) -> list[DirectoryEntry]:
        try:
            return _with_retries(partial(server.entries, folder))
        except SourceError:
            return []

    def walk(path: str, size: int | None, is_folder: bool) -> Iterator[dict]:
        if not is_folder:
            yield {"path": path, "bytes": size}
            return
        for entry in list_entries(path):
            yield from walk(
                posixpath.join(path, entry.name), entry.size, entry.is_folder
            )

    entry_schema = "name string, size bigint, posted string, is_folder boolean"
    top_level_df = spark.createDataFrame(list_entries(""), entry_schema)
    top_level_df = top_level_df.coalesce(
        connections or spark.sparkContext.defaultParallelism
    )
    input_cols = ["name", "size", "is_folder"]
    return expand_rows(
        top_level_df, walk, input_cols, ["name"], "path string, bytes bigint"
    ).drop("name")


def fetch_releases(
    spark: SparkSession,
    source_root: str,
    landing_folder: str,
    months: MonthRange,
    prefix: str = "",
    connections: int | None = None,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Copy the archives for `months`, byte for byte, to the same paths under `landing_folder`.

    Args:
        source_root: An `ftp://` URL, a folder, or a mirror table with one row per file
            (a location that ends in `.parquet` or starts with `catalog:`).
        prefix: The publisher's file name prefix, which precedes the feed tag. Archives skipped
            only because of a prefix mismatch trigger a warning.
        connections: Maximum number of concurrent connections to the server.
        feeds: The feeds to fetch.

    Returns:
        One row per archive with its `status`, `bytes`, `sha256` and landing `location`, plus one
        per release with no archive. `message` explains any status other than 'fetched'.
    """
    with files.writing_into(qualify_path(spark, landing_folder)) as landing:
        if _is_mirror(source_root):
            mirror_df = read_table(spark, source_root, "release_archives")
            fetched_df = _copy_from_mirror(mirror_df, landing, months, prefix, feeds)
        else:
            server = _create_server(spark, source_root)
            fetched_df = copy_from_server(
                spark, server, landing, months, prefix, connections, feeds
            )
        return with_missing_releases(
            materialize(fetched_df, "fetched"), months, prefix, feeds
        )
