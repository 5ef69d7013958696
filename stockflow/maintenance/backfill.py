"""A stored table of net flows that supports merging and withdrawing releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import Run
from stockflow.functions.columns import sums
from stockflow.functions.months import year_of
from stockflow.functions.movements import is_release, release_label
from stockflow.plans.flows import filter_run_filings, with_flows
from stockflow.schema import CELL_KEY, CELL_SCHEMA, RELEASE_KEY
from stockflow.sinks.versioned import VersionedTable

HELD_KEY = "held"
WITHDRAWN_KEY = "withdrawn"

_KEY_COLUMNS = ("ano_mes", *CELL_KEY)
_MEASURES = ("records", "admitido", "demitido")
_SCHEMA = (
    f"ano_mes int, {CELL_SCHEMA}, records bigint, admitido bigint, demitido bigint"
)


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert and delete in one aggregation, keeping only rows with a positive record count."""
    totals = stored.unionByName(changes).groupBy(*_KEY_COLUMNS).agg(*sums(*_MEASURES))
    return totals.filter(F.col("records") > 0)


class FlowTable:
    """Net `flows` per month and cell, with each release's contribution stored in `shares`.

    Storing contributions lets a release be withdrawn after the publisher has removed its files. The
    list of releases is committed together with the flows, so merges and withdrawals are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, run: Run) -> None:
        self.run = run
        self.flows = VersionedTable(
            spark, files.join(folder, "flows"), _SCHEMA, year_of("ano_mes")
        )
        self.shares = VersionedTable(
            spark,
            files.join(folder, "shares"),
            f"feed string, release_month int, {_SCHEMA}",
            release_label(),
            gather=True,
        )
        # Later runs may add months, but must use the same row filters.
        self.selection = [run.months.first, run.state, sorted(run.excluded_education)]
        if self.flows.latest().notes.get("selection", self.selection) != self.selection:
            raise ValueError(
                f"{folder} holds flows for another state, census or education"
            )

    def releases(self) -> dict[str, str]:
        """Map every release ever merged, such as 'fora-202402', to 'held' or 'withdrawn'."""
        return dict(self.flows.latest().notes.get("releases", {}))

    def merge(self, movements: DataFrame, reinstate: bool = False) -> set[str]:
        """Merge the releases that are new to the table, and return their labels.

        Withdrawn releases are skipped unless `reinstate` is set.
        """
        releases = self.releases()
        skipped = {
            label
            for label, status in releases.items()
            if status == HELD_KEY or not reinstate
        }
        contributions = (
            with_flows(
                filter_run_filings(movements, self.run).filter(~is_release(skipped))
            )
            .groupBy(*RELEASE_KEY, *_KEY_COLUMNS)
            .agg(F.count("*").alias("records"), *sums("admitido", "demitido"))
        )
        new_labels = self.shares.replace_present(contributions)
        if new_labels:
            self._apply(new_labels, 1, releases | dict.fromkeys(new_labels, HELD_KEY))
        return new_labels

    def withdraw(self, feed: str, release_month: int) -> bool:
        """Subtract a release's contribution; return whether the table included it."""
        releases = self.releases()
        label = f"{feed}-{release_month}"
        if releases.get(label) != HELD_KEY:
            return False
        self._apply({label}, -1, releases | {label: WITHDRAWN_KEY})
        return True

    def _apply(self, labels: set[str], sign: int, releases: dict[str, str]) -> None:
        signed_measures = ((sign * F.col(name)).alias(name) for name in _MEASURES)
        changes = self.shares.read(labels).select(*_KEY_COLUMNS, *signed_measures)
        self.flows.merge(
            changes, _merge_changes, releases=releases, selection=self.selection
        )
