"""Reconcile the files on the publisher's server with a run's ingest log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import MonthRange
from stockflow.functions.columns import total
from stockflow.functions.months import is_month
from stockflow.schema import FEEDS
from stockflow.sources.fetch import list_source
from stockflow.sources.releases import with_release


def summarise_source(
    log: DataFrame,
    source_root: str,
    months: MonthRange,
    prefix: str = "",
    connections: int | None = None,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Aggregate source file counts and sizes by feed, prefix and status, using a run's `log`.

    Files outside the run's scope get the first status that applies: 'stray' (unrecognised path),
    'other_month', 'other_feed' or 'other_prefix'. The rest use their logged status, or
    'posted_later' if not in the log. Releases logged as missing count as entries with no bytes.
    """
    server_files = list_source(log.sparkSession, source_root, connections)
    entries = with_release(
        server_files.join(log.select("path", "status"), "path", "full"), prefix
    )
    status = (
        F.when(F.isnull("feed"), "stray")
        .when(~is_month("release_month", months), "other_month")
        .when(~F.col("feed").isin(list(feeds)), "other_feed")
        .when(F.col("prefix") != prefix, "other_prefix")
        .otherwise(F.coalesce("status", F.lit("posted_later")))
    )
    return entries.groupBy("feed", "prefix", status.alias("status")).agg(
        F.count("*").alias("entries"),
        total("bytes").alias("bytes"),
        F.min("release_month").alias("first_release"),
        F.max("release_month").alias("last_release"),
    )
