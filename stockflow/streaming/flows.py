"""Incrementally update net flows and the employment panel from a stream of movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow import files
from stockflow.config import Run
from stockflow.functions.columns import sums
from stockflow.functions.months import is_month, year_of
from stockflow.functions.movements import has_counted_education
from stockflow.plans import census, panel
from stockflow.plans.flows import FLOWS, filter_by_state, with_flows
from stockflow.schema import CELL_KEY
from stockflow.sinks.versioned import VersionedTable
from stockflow.streaming.job import StreamJob, is_batch_merged, with_state_partitions
from stockflow.workspace import materialize


class NetFlowStream(StreamJob):
    """Aggregates monthly hires and separations per municipality, including months outside the run.

    The state store holds one row per month and municipality, regardless of input volume. Each batch
    contains the new totals for changed keys, so the upsert is idempotent. The number of state
    partitions defaults to one per core and is fixed when the query first starts.
    """

    KEY = ("ano_mes", "id_municipio")
    SCHEMA = (
        "ano_mes int, id_municipio bigint, admitido bigint, demitido bigint, saldo bigint, "
        "last_release int"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run: Run,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(folder)
        self.run = run
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        location = files.join(folder, "flows")
        self.table = VersionedTable(spark, location, self.SCHEMA, year_of("ano_mes"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_eligible = is_month("ano_mes") & has_counted_education(
            self.run.excluded_education
        )
        return (
            with_flows(filter_by_state(stream, self.run).filter(is_eligible))
            .groupBy(*self.KEY)
            .agg(*sums(*FLOWS), F.max("release_month").alias("last_release"))
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        return super().start(
            with_state_partitions(stream, self.state_partitions), every
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(materialize(batch, "changed-flows"), self.KEY, batch=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class PanelStream(StreamJob):
    """Maintains a run's panel, initialised from the census and updated by each batch of movements.

    The panel table itself serves as the streaming state. It is hash-bucketed by cell key, and each
    batch recomputes the affected buckets from the stored and incoming flows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run: Run, buckets: int = 16
    ) -> None:
        super().__init__(folder)
        self.run = run
        self.layout = [run.scope, buckets]
        bucket = F.pmod(F.xxhash64(*CELL_KEY), F.lit(buckets))
        location = files.join(folder, "panel")
        schema = panel.panel_schema(run)
        self.table = VersionedTable(spark, location, schema, bucket, gather=True)
        if self.table.latest().notes.get("layout", self.layout) != self.layout:
            raise ValueError(
                f"{folder} was opened for another run or number of buckets"
            )

    def open_with(self, census_links: DataFrame) -> None:
        """Initialise the panel from the census, unless it is already initialised."""
        if self.table.latest().version == 0:
            stock = census.recode_active_links(
                census_links, self.run.census_year, self.run.state
            )
            opening_entries = panel.opening_entries(stock, self.run.opening_month)
            self.table.replace(
                panel.roll_forward(opening_entries, self.run), layout=self.layout
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.table.latest().version == 0:
            raise ValueError(
                "open the panel with the census before starting the stream"
            )
        return panel.flow_entries(stream, self.run)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_merged(self.table, batch_id):
            monthly_flows = materialize(
                batch.groupBy(*CELL_KEY, "ano_mes").agg(*sums(*FLOWS)), "entries"
            )
            self.table.merge(monthly_flows, self._roll_again, batch=batch_id)

    def _roll_again(self, stored: DataFrame, entries: DataFrame) -> DataFrame:
        # The opening row keeps each cell in the panel, so other months without flows can be dropped.
        is_required = (
            (F.col("ano_mes") == self.run.opening_month)
            | (F.col("admitido") != 0)
            | (F.col("demitido") != 0)
        )
        existing = stored.withColumn("ano_mes", panel.panel_month()).filter(is_required)
        return panel.roll_forward(
            existing.select(*entries.columns).unionByName(entries), self.run
        )

    def result(self) -> DataFrame:
        return self.table.read()
