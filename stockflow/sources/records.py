"""Parse archived text into typed movement records.

Column order varies between the publisher's files, and Spark's CSV source resolves columns by
position. Archives are therefore read as text blocks tagged with their file's header, so columns can
be resolved by name for any number of layouts. Only the requested state's lines and the eight
required fields are staged. Staging evens out archive size skew before the slower type conversion.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import MonthRange
from stockflow.functions.columns import prevent_filter_pushdown
from stockflow.functions.text import field_to_integer, split_fields, unquote
from stockflow.operators.joins import broadcast_if_small
from stockflow.schema import CELL_KEY, FEEDS, RELEASE_KEY
from stockflow.sinks.datasets import write_dataset
from stockflow.sources.archives import BAD_ARCHIVE, OK, read_text
from stockflow.sources.fetch import FETCHED, fetch_releases, invalidate_receipts
from stockflow.sources.releases import ARCHIVE_COLUMNS, with_missing_releases
from stockflow.workspace import materialize

logger = logging.getLogger(__name__)

# Maps each record column to its header name in the source files.
REQUIRED_HEADERS = {
    "sigla_uf": "uf",
    "ano_mes": "competênciamov",
    "id_municipio": "município",
    "grau_instrucao": "graudeinstrução",
    "raca": "raçacor",
    "sexo": "sexo",
    "saldo_movimentacao": "saldomovimentação",
    "salario": "valorsaláriofixo",
}
NULL_FIELDS = ("", "NA")
MISSING_COLUMN = "missing_column"
LANDING_FOLDER = "landing"
LOG_NAME = "ingest_log"

_REQUIRED_HEADERS_SQL = f"array({', '.join(map(repr, REQUIRED_HEADERS.values()))})"
_SUMMARY_COLUMNS = ("status", "message", "header", "is_utf8", "lines")
_COMPRESSED_BYTES_PER_TASK = 32 << 20
# Opening an archive takes about as long as decompressing this many bytes.
_OPEN_COST_BYTES = 4 << 10
# Use small row groups: they cannot be split across tasks, and parsing is expensive per byte.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 << 20}
_MAX_LOGGED_FAILURES = 10


@dataclass(frozen=True)
class LoadResult:
    """An ingest log with one row per archive, and the records from archives with status 'ok'."""

    log: DataFrame
    records: DataFrame


def _header_names() -> Column:
    return F.transform(split_fields("header"), unquote)


def _unresolved_headers() -> Column:
    """Return the required headers that are missing or duplicated in the `names` array."""
    occurrences_sql = "array_size(names) - array_size(array_remove(names, required))"
    return F.expr(
        f"filter({_REQUIRED_HEADERS_SQL}, required -> {occurrences_sql} <> 1)"
    )


def _build_ingest_log(
    blocks: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    status = F.col("status")
    unresolved = F.col("unbound")
    error_prefix = F.when(F.col("is_utf8"), "the header lacks or repeats").otherwise(
        "the header is not UTF-8 and lacks"
    )
    error_message = F.concat_ws(" ", error_prefix, F.array_join(unresolved, ", "))
    has_invalid_header = (status == OK) & (F.array_size(unresolved) > 0)
    return (
        blocks.filter(status.isNotNull())
        .withColumn("names", prevent_filter_pushdown(_header_names()))
        .withColumn("unbound", _unresolved_headers())
        .withColumn(
            "status", F.when(has_invalid_header, MISSING_COLUMN).otherwise(status)
        )
        .select(
            *passthrough_columns,
            status,
            F.when(status == OK, F.col("lines")).otherwise(0).alias("records"),
            F.coalesce(
                "message", F.when(status == MISSING_COLUMN, error_message)
            ).alias("message"),
        )
    )


def _extract_raw_fields(
    blocks: DataFrame, passthrough_columns: Sequence[str], state_code: int | None
) -> DataFrame:
    """Explode text blocks into one row of raw fields per matching line, keeping summary rows."""
    is_summary = F.col("status").isNotNull()
    position_exprs = (
        f"nullif(int(array_position(names, '{header}')), 0) - 1 AS {name}"
        for name, header in REQUIRED_HEADERS.items()
    )
    lines = (
        blocks.withColumn("names", prevent_filter_pushdown(_header_names()))
        .filter(is_summary | (F.array_size(_unresolved_headers()) == 0))
        .withColumn("header", F.when(is_summary, F.col("header")))
        .selectExpr(*passthrough_columns, *_SUMMARY_COLUMNS, *position_exprs, "text")
        .withColumn("line", F.explode_outer(F.split("text", "\n")))
    )
    if state_code is not None:
        # Prefilter before splitting: most lines from other states do not contain these digits.
        lines = lines.filter(is_summary | F.col("line").contains(str(state_code)))
    fields = lines.withColumn(
        "fields", prevent_filter_pushdown(split_fields("line"))
    ).selectExpr(
        *passthrough_columns,
        *_SUMMARY_COLUMNS,
        *(f"get(fields, {name}) AS {name}" for name in REQUIRED_HEADERS),
    )
    if state_code is None:
        return fields
    return fields.filter(is_summary | (field_to_integer("sigla_uf") == state_code))


def _parse_records(fields: DataFrame) -> DataFrame:
    integer_columns = ("sigla_uf", "ano_mes", *CELL_KEY, "saldo_movimentacao")
    parsed = prevent_filter_pushdown(
        *map(field_to_integer, integer_columns), unquote("salario")
    )
    wage = F.col("salario")
    return fields.select(
        *RELEASE_KEY, parsed.alias(*integer_columns, "salario")
    ).withColumns(
        {
            "id_municipio": F.col("id_municipio").cast("bigint"),
            "salario": F.when(~wage.isin(*NULL_FIELDS), wage),
        }
    )


def load_archives(
    archives: DataFrame,
    passthrough_columns: Sequence[str] = ARCHIVE_COLUMNS,
    state_code: int | None = None,
) -> LoadResult:
    """Decompress archives once and build the ingest log and records from the staged fields.

    Archives that are corrupt or lack required headers are skipped entirely. Invalid values become
    null, and short lines are padded with nulls. If `state_code` is set, only that state's records
    are returned, but the log still counts all records.
    """
    fields = _extract_raw_fields(
        read_text(archives, carried=passthrough_columns),
        passthrough_columns,
        state_code,
    )
    is_corrupt = F.col("status") == BAD_ARCHIVE
    observation = Observation()
    fields = fields.observe(observation, F.count_if(is_corrupt).alias("archives"))
    staged = materialize(fields, "staged-fields", _SMALL_ROW_GROUP_OPTIONS)
    lines = staged.filter(F.isnull("status"))
    if corrupt_count := observation.get["archives"]:
        corrupt_paths = broadcast_if_small(
            staged.filter(is_corrupt).select("path"), corrupt_count
        )
        lines = lines.join(corrupt_paths, "path", "anti")
    return LoadResult(
        _build_ingest_log(staged, passthrough_columns), _parse_records(lines)
    )


def check_archives(
    archives: DataFrame,
    months: MonthRange,
    prefix: str = "",
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Return the ingest log for a dry run over `months`, including missing releases."""
    log = _build_ingest_log(
        materialize(read_text(archives, keep_text=False), "checked"), ARCHIVE_COLUMNS
    )
    return with_missing_releases(log, months, prefix, feeds).fillna({"records": 0})


def write_log(log: DataFrame, folder: str, name: str = LOG_NAME) -> DataFrame:
    """Write an archive log and emit warnings for the first few failures."""
    stored = write_dataset(log, folder, name)
    failures = (
        stored.filter(F.col("status") != OK)
        .orderBy("path")
        .take(_MAX_LOGGED_FAILURES + 1)
    )
    for row in failures[:_MAX_LOGGED_FAILURES]:
        logger.warning("skipped %s archive %s: %s", row.feed, row.path, row.message)
    if len(failures) > _MAX_LOGGED_FAILURES:
        logger.warning("more archives were skipped; see %s", files.join(folder, name))
    return stored


def repartition_by_size(archives: DataFrame) -> DataFrame:
    """Repartition archives so that each task decompresses about the same number of `bytes`."""
    weight = F.col("bytes") + _OPEN_COST_BYTES
    monthly_weights = dict(
        archives.groupBy("release_month").agg(F.sum(weight)).collect()
    )
    if not monthly_weights:
        return archives
    *offsets, total_weight = accumulate(monthly_weights.values(), initial=0)
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_weight // _COMPRESSED_BYTES_PER_TASK)
    # Split the cumulative weight into equal ranges and assign each archive by its midpoint.
    map_entries = ", ".join(
        f"{month}, {offset}L" for month, offset in zip(monthly_weights, offsets)
    )
    running_weight = F.sum(weight).over(
        Window.partitionBy("release_month").orderBy("path")
    )
    midpoint = (
        F.expr(f"map({map_entries})[release_month]") + running_weight - weight / 2
    )
    assigned = archives.withColumn(
        "task", (midpoint / total_weight * num_partitions).cast("int")
    )
    return assigned.repartitionById(num_partitions, "task").drop("task")


def load_fetched(
    fetched: DataFrame, landing_folder: str, state_code: int | None = None
) -> LoadResult:
    """Load the archives downloaded by `fetch_releases` and log those it could not fetch.

    Corruption may have happened in transit, so the next run downloads corrupt archives again.
    """
    is_fetched = F.col("status") == FETCHED
    result = load_archives(
        repartition_by_size(fetched.filter(is_fetched)), state_code=state_code
    )
    invalidate_receipts(
        result.log.filter(F.col("status") == BAD_ARCHIVE), landing_folder
    )
    not_fetched = fetched.filter(~is_fetched).withColumn("records", F.lit(0))
    return LoadResult(
        result.log.unionByName(not_fetched.select(*result.log.columns)), result.records
    )


def ingest(
    spark: SparkSession,
    source_root: str,
    folder: str,
    months: MonthRange,
    prefix: str = "",
    connections: int | None = None,
    feeds: Sequence[str] = FEEDS,
    state_code: int | None = None,
) -> LoadResult:
    """Fetch, decompress and parse releases for `feeds` and `months`, optionally for one state.

    Archives are cached in `<folder>/landing` for later runs, and each archive's status is logged
    in `<folder>/ingest_log`. Missing or failed archives do not abort the run.
    """
    landing_folder = files.join(folder, LANDING_FOLDER)
    fetched = fetch_releases(
        spark, source_root, landing_folder, months, prefix, connections, feeds
    )
    result = load_fetched(fetched, landing_folder, state_code)
    return LoadResult(write_log(result.log, folder), result.records)


def header_drift(archives: DataFrame) -> DataFrame:
    """Report the archive count, release range and missing column count per feed and header."""
    header = F.when(F.col("is_utf8"), F.replace("header", F.lit('"'), F.lit("")))
    names = F.split("header", ";")
    missing_headers = F.array_except(F.expr(_REQUIRED_HEADERS_SQL), names)
    return (
        read_text(archives, keep_text=False)
        .filter(F.col("status") == OK)
        .groupBy("feed", header.alias("header"))
        .agg(
            F.count("*").alias("archives"),
            F.min("release_month").alias("first_release"),
            F.max("release_month").alias("last_release"),
        )
        .withColumn("column_count", F.array_size(names))
        .withColumn("missing_required", F.array_size(missing_headers))
    )
