"""Match cancellations to filings regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import files
from stockflow.functions.columns import row_hash, total
from stockflow.functions.months import is_month
from stockflow.operators.joins import BROADCAST_ROWS, join_null_safe, bloom_prefilter
from stockflow.schema import CANCELLED, FILING_COLUMNS, FILING_SCHEMA
from stockflow.sinks.versioned import VersionedTable
from stockflow.streaming.job import StreamJob, is_batch_merged
from stockflow.workspace import materialize


def _month_label() -> Column:
    """Return a movement's month as a partition label, or '0' if the month is invalid."""
    return F.when(is_month("ano_mes"), F.col("ano_mes")).otherwise(0).cast("string")


class CancellationStream(StreamJob):
    """Reports the number of unmatched cancellations per state and month.

    A filing can be cancelled years later, so the full history must be retained. It is too large for
    a state store and is appended to the `movements` table instead, partitioned by month. The
    `claims` table holds filing and cancellation counts for cancelled keys (`FILING_COLUMNS`) only.

    Each batch rewrites `claims` and the report for the affected months. Earlier batches are scanned
    only for newly cancelled keys, and only in those keys' months. A Bloom filter of at most
    `screen_words` words drops nearly all other filings before the shuffle.
    """

    REPORT_SCHEMA = "sigla_uf int, ano_mes int, cancellations bigint, matched bigint, unmatched bigint"

    def __init__(
        self, spark: SparkSession, folder: str, screen_words: int = BROADCAST_ROWS
    ) -> None:
        super().__init__(folder)
        self.screen_words = screen_words
        self.movements = VersionedTable(
            spark,
            files.join(folder, "movements"),
            f"feed string, {FILING_SCHEMA}, batch bigint",
            F.concat_ws("-", _month_label(), "batch"),
        )
        claims_schema = f"{FILING_SCHEMA}, filed bigint, cancelled bigint"
        self.claims = VersionedTable(
            spark,
            files.join(folder, "claims"),
            claims_schema,
            _month_label(),
            gather=True,
        )
        self.report = VersionedTable(
            spark, files.join(folder, "report"), self.REPORT_SCHEMA
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_merged(self.movements, batch_id):
            batch_with_id = batch.withColumn("batch", F.lit(batch_id))
            self.movements.replace_present(batch_with_id, batch=batch_id)
        if not is_batch_merged(self.claims, batch_id):
            self._update_claims(batch_id)
        if not is_batch_merged(self.report, batch_id):
            self._update_report(batch_id)

    def _filings_like(
        self, filing_keys: DataFrame, movements: DataFrame, count_column: str
    ) -> DataFrame:
        filings = movements.filter(F.col("feed") != CANCELLED).select(
            *FILING_COLUMNS, F.lit(1).alias(count_column)
        )
        key_hash = row_hash(FILING_COLUMNS)
        return bloom_prefilter(
            filings, key_hash, filing_keys.select(key_hash), self.screen_words
        )

    def _update_claims(self, batch_id: int) -> None:
        month_by_partition = {
            label: label.partition("-")[0]
            for label in self.movements.latest().partitions
        }
        batch_partitions = {
            label for label in month_by_partition if label.endswith(f"-{batch_id}")
        }
        months = sorted(month_by_partition.pop(label) for label in batch_partitions)
        incoming = self.movements.read(batch_partitions)
        stored_claims = self.claims.read(months)
        cancellations = incoming.filter(F.col("feed") == CANCELLED).selectExpr(
            *FILING_COLUMNS, "1L AS cancelled"
        )
        rows = stored_claims.unionByName(cancellations, allowMissingColumns=True)
        rows = rows.unionByName(
            self._filings_like(rows, incoming, "new"), allowMissingColumns=True
        )

        prior_filing_count = total("filed")
        if month_by_partition:
            new_claims = join_null_safe(
                cancellations,
                stored_claims.select(*FILING_COLUMNS),
                FILING_COLUMNS,
                "anti",
            )
            new_claims = materialize(new_claims, "first-claims")
            scan_months = self.claims.labels_of(new_claims)
            history = self.movements.read(
                {
                    label
                    for label in month_by_partition
                    if month_by_partition[label] in scan_months
                }
            )
            history = self._filings_like(new_claims, history, "earlier")
            rows = rows.unionByName(history, allowMissingColumns=True)
            # Stored claims already count earlier filings, so ignore their Bloom false positives.
            prior_filing_count = F.coalesce(F.sum("filed"), total("earlier"))
        filing_count = prior_filing_count + total("new")
        updated = (
            rows.groupBy(*FILING_COLUMNS)
            .agg(filing_count.alias("filed"), total("cancelled").alias("cancelled"))
            .filter(F.col("cancelled") > 0)
        )
        self.claims.replace(updated, months, batch=batch_id, months=months)

    def _update_report(self, batch_id: int) -> None:
        months = self.claims.latest().notes["months"]
        matched = F.sum(F.least("filed", "cancelled"))
        changed = (
            self.claims.read(months)
            .groupBy("sigla_uf", "ano_mes")
            .agg(
                F.sum("cancelled").alias("cancellations"),
                matched.alias("matched"),
                (F.sum("cancelled") - matched).alias("unmatched"),
            )
        )
        unchanged = self.report.read().filter(~_month_label().isin(months))
        self.report.replace(
            unchanged.unionByName(changed).hint("rebalance"), batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.report.read()
