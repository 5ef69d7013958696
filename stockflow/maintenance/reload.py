"""A stored table of movement records that supports reloading individual feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import MonthRange
from stockflow.functions.movements import is_release, release_label
from stockflow.schema import CELL_SCHEMA, FEEDS
from stockflow.sinks.versioned import VersionedTable
from stockflow.sources.archives import OK
from stockflow.sources.fetch import UNREACHABLE, fetch_releases
from stockflow.sources.records import LANDING_FOLDER, load_fetched, write_log

RECORD_SCHEMA = (
    f"feed string, release_month int, sigla_uf int, ano_mes int, {CELL_SCHEMA}, "
    "saldo_movimentacao int, salario string"
)


def _get_matching_releases(log: DataFrame, condition: Column) -> set[str]:
    return {
        label
        for (label,) in log.filter(condition)
        .select(release_label())
        .distinct()
        .collect()
    }


class RecordTable:
    """Stores all states' `records`, partitioned by release, with the raw archives and latest log.

    A reload is a single atomic commit that also stores a digest of the archives for each
    successfully loaded release. Retrying or resuming it therefore never loses or duplicates records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        location = files.join(folder, "records")
        self.records = VersionedTable(
            spark, location, RECORD_SCHEMA, release_label(), gather=True
        )

    def reload(
        self,
        source_root: str,
        months: MonthRange,
        prefix: str = "",
        connections: int | None = None,
        feeds: Sequence[str] = FEEDS,
    ) -> set[str]:
        """Sync the given feeds with the source and return the labels of the replaced releases.

        Records from archives that are now corrupt or missing are deleted. A release is skipped if
        its valid archives are unchanged, or if any of its archives is unreachable.
        """
        if unknown := set(feeds) - set(FEEDS):
            raise ValueError(f"unknown feeds {sorted(unknown)}; choose among {FEEDS}")
        landing_dir = files.join(self.folder, LANDING_FOLDER)
        fetched = fetch_releases(
            self.spark, source_root, landing_dir, months, prefix, connections, feeds
        )
        digest = F.bit_xor(F.xxhash64("path", "status", "sha256"))
        incoming = dict(fetched.groupBy(release_label()).agg(digest).collect())
        stored = self.records.latest().notes.get("archives", {})
        changed = {label for label in incoming if stored.get(label) != incoming[label]}

        load_result = load_fetched(fetched.filter(is_release(changed)), landing_dir)
        log = write_log(load_result.log, self.folder)
        status = F.col("status")
        replaced = changed - _get_matching_releases(log, status == UNREACHABLE)
        if replaced:
            # Store no digest for failed releases, so the next reload retries and logs them again.
            failed = _get_matching_releases(log, status != OK)
            digests = {
                label: None if label in failed else incoming[label]
                for label in replaced
            }
            records = load_result.records.filter(is_release(replaced))
            self.records.replace(records, replaced, archives=stored | digests)
        return replaced
