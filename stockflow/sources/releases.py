"""Release calendar and archive naming conventions.

A release is stored at `{yyyy}/{yyyyMM}/{prefix}{TAG}{yyyyMM}.7z`, or split into archives with `_1`,
`_2` and so on before the extension. Any other file on the server is treated as unrecognised.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.config import MonthRange
from stockflow.functions.months import ALL_MONTHS, explode_months, year_of
from stockflow.schema import CANCELLED, FEEDS, LATE, ON_TIME, RELEASE_KEY

logger = logging.getLogger(__name__)

FEED_TAGS = {ON_TIME: "MOV", LATE: "FOR", CANCELLED: "EXC"}
# Columns that identify an archive in every log.
ARCHIVE_COLUMNS = ("path", *RELEASE_KEY)
MISSING = "missing"

_MAX_LOGGED_PREFIXES = 20


def _lookup(keys: Iterable[str], values: Iterable[str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(keys)), F.lit(list(values))), key
    )


def release_folder(month: str = "release_month") -> Column:
    """Return a month's release folder, relative to the server root."""
    return F.format_string("%d/%d", year_of(month), month)


def expected_releases(
    spark: SparkSession,
    months: MonthRange,
    feeds: Sequence[str] = FEEDS,
    prefix: str = "",
) -> DataFrame:
    """Return one row per month and known feed, with the archive path without a part suffix."""
    known_feeds = [feed for feed in FEEDS if feed in feeds]
    tag = _lookup(FEED_TAGS, FEED_TAGS.values(), F.col("feed"))
    path = F.format_string(
        "%s/%s%s%d.7z", release_folder(), F.lit(prefix), tag, "release_month"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(known_feeds).cast("array<string>")).alias("feed"))
        .withColumn("release_month", explode_months(months))
        .select(path.alias("path"), *RELEASE_KEY)
    )


def with_release(server_files: DataFrame, prefix: str = "") -> DataFrame:
    """Add `feed`, `release_month` and `prefix` parsed from `path`, or nulls if it does not match.

    A file name may use the given prefix or any other prefix made up only of ASCII letters.
    """
    tags = "|".join(FEED_TAGS.values())
    prefixes = f"{re.escape(prefix)}|[A-Za-z]*"
    pattern = rf"^([1-9][0-9]{{3}})/(\1(?:0[1-9]|1[0-2]))/({prefixes})({tags})\2(_[0-9]+)?\.7z\z"
    month, file_prefix, tag = (
        F.regexp_extract("path", pattern, group) for group in (2, 3, 4)
    )
    return server_files.withColumns(
        {
            "feed": _lookup(FEED_TAGS.values(), FEED_TAGS, tag),
            "release_month": F.nullif(month, F.lit("")).cast("int"),
            "prefix": F.when(tag != "", file_prefix),
        }
    )


def _filter_release_files(
    server_files: DataFrame, months: MonthRange, prefix: str, feeds: Sequence[str]
) -> DataFrame:
    # Paths sort by month, so Parquet predicate pushdown can skip data for other months.
    in_range = server_files.filter(
        (F.col("path") > f"{months.first // 100}/{months.first}/")
        & (F.col("path") < f"{months.last // 100}/{months.last + 1}/")
    )
    return with_release(in_range, prefix).filter(F.col("feed").isin(list(feeds)))


def release_archives(
    server_files: DataFrame,
    months: MonthRange = ALL_MONTHS,
    prefix: str = "",
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Filter to archives matching the months, prefix and feeds, and add the release key."""
    archives = _filter_release_files(server_files, months, prefix, feeds)
    return archives.filter(F.col("prefix") == prefix).drop("prefix")


def warn_of_other_prefixes(
    server_files: DataFrame,
    months: MonthRange,
    prefix: str = "",
    feeds: Sequence[str] = FEEDS,
) -> None:
    """Log the most common prefixes among archives skipped only because of a prefix mismatch."""
    ignored = _filter_release_files(server_files, months, prefix, feeds).filter(
        F.col("prefix") != prefix
    )
    counts = ignored.groupBy("prefix").count().orderBy(F.desc("count"), "prefix")
    for other_prefix, count in counts.take(_MAX_LOGGED_PREFIXES):
        logger.warning(
            "ignored %d archives only for their prefix %r, not %r",
            count,
            other_prefix,
            prefix,
        )


def with_missing_releases(
    log: DataFrame, months: MonthRange, prefix: str = "", feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Append a 'missing' row to the archive log for each expected release with no archives."""
    missing = (
        expected_releases(log.sparkSession, months, feeds, prefix)
        .join(log.select(*RELEASE_KEY).distinct(), list(RELEASE_KEY), "anti")
        .withColumns(
            {"status": F.lit(MISSING), "message": F.lit("the release has no archive")}
        )
    )
    return log.unionByName(missing, allowMissingColumns=True)


def release_manifest(
    server_files: DataFrame,
    root: str,
    months: MonthRange,
    feeds: Sequence[str] = FEEDS,
    prefix: str = "",
) -> DataFrame:
    """List each expected release with its URL and its archive count on the server."""
    archive_counts = (
        release_archives(server_files, months, prefix).groupBy(*RELEASE_KEY).count()
    )
    first_day = F.make_date(
        year_of("release_month"), F.col("release_month") % 100, F.lit(1)
    )
    return (
        expected_releases(server_files.sparkSession, months, feeds, prefix)
        .join(archive_counts, list(RELEASE_KEY), "left")
        .select(
            "feed",
            first_day.alias("data"),
            F.year(first_day).alias("ano"),
            F.month(first_day).alias("mes"),
            F.date_format(first_day, "MM").alias("mes_competencia"),
            F.concat_ws("/", F.lit(root.rstrip("/")), "path").alias("ftp"),
            F.coalesce("count", F.lit(0)).alias("archives"),
        )
    )
