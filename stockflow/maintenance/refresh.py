"""Incremental refresh of a stored panel from new and republished releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import Run
from stockflow.functions.columns import row_hash
from stockflow.functions.movements import is_release, release_label
from stockflow.plans import census, flows, panel
from stockflow.schema import CELL_KEY, CELL_SCHEMA, RELEASE_KEY
from stockflow.sinks.versioned import VersionedTable

BASELINE_SCHEMA = f"{CELL_SCHEMA}, estoque bigint"
TOTALS_SCHEMA = (
    f"feed string, release_month int, sigla_uf int, ano_mes int, {CELL_SCHEMA}, "
    "movimentacao string, records bigint, saldo_movimentacao bigint"
)
_FINGERPRINT_BITS = 21


def fingerprints(movements: DataFrame) -> dict[str, list[int]]:
    """Compute an order-independent fingerprint (row count and hash sums) for each release."""
    hashed = movements.withColumn(
        "hash", row_hash(["sigla_uf", "ano_mes", *CELL_KEY, "saldo_movimentacao"])
    )
    hash_chunks = (
        F.shiftright("hash", i * _FINGERPRINT_BITS).bitwiseAND(2**_FINGERPRINT_BITS - 1)
        for i in range(3)
    )
    checksums = hashed.groupBy(*RELEASE_KEY).agg(
        F.array(F.count("*"), *map(F.sum, hash_chunks)).alias("sums")
    )
    return dict(checksums.select(release_label(), "sums").collect())


class PanelStore:
    """Stores the census `baseline`, release `totals` and `panel` tables in one directory.

    Raw rows are read only at ingestion. The panel is derived from the other two tables and records
    which versions it was built from, so an interrupted refresh is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, run: Run) -> None:
        self.run = run
        self.baseline = VersionedTable(
            spark, files.join(folder, "baseline"), BASELINE_SCHEMA
        )
        self.totals = VersionedTable(
            spark,
            files.join(folder, "totals"),
            TOTALS_SCHEMA,
            release_label(),
            gather=True,
        )
        self.panel = VersionedTable(
            spark, files.join(folder, "panel"), panel.panel_schema(run)
        )

    def load_census(self, links: DataFrame) -> None:
        """Store the run's opening stock. The panel is not updated until the next refresh."""
        baseline = census.census_baseline(links, self.run.census_year, self.run.state)
        self.baseline.replace(baseline, covers=[self.run.census_year, self.run.state])

    def refresh(self, movements: DataFrame) -> set[str]:
        """Upsert each incoming release in full and return the labels of new or changed releases."""
        if self.baseline.latest().notes.get("covers") != [
            self.run.census_year,
            self.run.state,
        ]:
            raise ValueError(
                f"load the census of {self.run.census_year} for this run first"
            )
        stored = self.totals.latest().notes.get("fingerprints", {})
        incoming = fingerprints(movements)
        changed = {
            label
            for label, checksum in incoming.items()
            if stored.get(label) != checksum
        }
        if changed:
            if len(changed) < len(incoming):
                movements = movements.filter(is_release(changed))
            totals = flows.release_totals(movements)
            self.totals.replace(totals, changed, fingerprints=stored | incoming)
        self._update_panel()
        return changed

    def _update_panel(self) -> None:
        # A release adds a month to every cell and revises past months, so rewrite the whole panel.
        sources = [
            self.baseline.latest().version,
            self.totals.latest().version,
            self.run.scope,
        ]
        if self.panel.latest().notes.get("sources") != sources:
            ledger = panel.build_ledger(
                self.totals.read(), self.baseline.read(), self.run
            )
            self.panel.replace(panel.roll_forward(ledger, self.run), sources=sources)
