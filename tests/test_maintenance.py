"""Tests for table maintenance: idempotent reruns, republished releases and failure recovery."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from stockflow.config import NATIONAL_RUN, STATE_RUN, MonthRange
from stockflow.maintenance.backfill import FlowTable
from stockflow.maintenance.refresh import PanelStore
from stockflow.maintenance.reload import RecordTable
from stockflow.plans.panel import stock_panel
from stockflow.sinks.versioned import RETAINED_VERSIONS, VersionedTable, superseded
from tests.comparison import bag
from tests.failures import stopping_before_commit
from tests.packing import build_text_archive
from tests.tables import create_df, write_server_files, link, movement

JANUARY_MOVEMENTS = [
    movement(),
    movement(),
    movement(raca=None, saldo_movimentacao=None),
]
LATE_MOVEMENTS = [
    movement(feed="fora", release_month=202302, saldo_movimentacao=-1),
    movement(feed="fora", release_month=202302, ano_mes=202301, id_municipio=None),
]
CANCELLED_MOVEMENTS = [movement(feed="exc", release_month=202203)] * 2


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), "p int, k int, v string", F.col("p")
        )
        table.replace(
            self.rows(spark, (1, None, "a"), (1, 1, "b"), (2, 1, "c")), step=1
        )
        return table

    @staticmethod
    def rows(spark, *rows):
        return spark.createDataFrame(list(rows), "p int, k int, v string")

    def test_upsert_rewrites_only_affected_partitions_and_isolates_readers(
        self, spark, table
    ):
        snapshot_df = table.read()
        base_version = table.latest()
        table.upsert(self.rows(spark, (1, None, "A"), (3, 1, "d")), ["p", "k"])
        assert set(bag(table.read())) == {
            (1, None, "A"),
            (1, 1, "b"),
            (2, 1, "c"),
            (3, 1, "d"),
        }
        assert table.latest().partitions["2"] == base_version.partitions["2"]
        assert table.latest().notes == {"step": 1}
        assert {row.v for row in snapshot_df.collect()} == {"a", "b", "c"}

    def test_replace_drops_target_partition_with_no_rows(self, spark, table):
        table.replace(self.rows(spark), {"1"})
        assert table.read().collect() == [(2, 1, "c")]

    def test_only_directories_without_active_partitions_are_superseded(
        self, spark, table
    ):
        table.replace(self.rows(spark, (1, 1, "x")), {"1"})
        assert superseded(spark, table.folder) == []
        table.replace(self.rows(spark, (2, 1, "y")), {"2"})
        (stale_dir,) = superseded(spark, table.folder)
        assert {row.v for row in spark.read.parquet(stale_dir).collect()} == {
            "a",
            "b",
            "c",
        }

    def test_writer_expires_only_its_own_old_versions(self, spark, table):
        (first_writer_dir,) = table.latest().writes()
        second_writer = VersionedTable(
            spark, table.folder, "p int, k int, v string", F.col("p")
        )
        second_writer.replace(self.rows(spark, (2, 1, "stays")))
        for step in range(RETAINED_VERSIONS + 2):
            second_writer.replace(self.rows(spark, (1, step, "x")), {"1"})
        stale_dirs = superseded(spark, table.folder)
        assert (
            len(stale_dirs) == RETAINED_VERSIONS
            and f"{table.folder}/{first_writer_dir}" in stale_dirs
        )
        assert set(bag(second_writer.read())) == {
            (1, RETAINED_VERSIONS + 1, "x"),
            (2, 1, "stays"),
        }

    def test_exactly_one_concurrent_commit_succeeds(self, table):
        base_version, barrier = table.latest(), Barrier(8)

        def commit(writer_id):
            barrier.wait()
            table._commit(base_version, {}, (), {"writer": writer_id})

        with ThreadPoolExecutor(8) as pool:
            futures = [pool.submit(commit, writer_id) for writer_id in range(8)]
        errors = [future.exception() for future in futures]
        assert sum("another writer" in str(error) for error in errors) == 7
        assert table.latest().notes["writer"] == errors.index(None)

    def test_replace_rejects_rows_outside_target_partitions(self, spark, table):
        with pytest.raises(ValueError, match="outside"):
            table.replace(self.rows(spark, (2, 2, "x")), {"1"}, step=2)
        assert (table.latest().notes, table.read().count()) == ({"step": 1}, 3)


def test_panel_refresh_matches_full_rebuild_after_failures_and_republication(
    spark, tmp_path
):
    links = create_df(spark, "census_links", [link(), link(sexo="2")])
    store = PanelStore(spark, str(tmp_path), NATIONAL_RUN)

    def refresh(rows):
        return store.refresh(create_df(spark, "movements", rows))

    def assert_matches_full_rebuild(rows):
        expected_df = stock_panel(create_df(spark, "movements", rows), links, store.run)
        assert bag(store.panel.read()) == bag(expected_df)

    with pytest.raises(ValueError, match="load the census"):
        refresh(JANUARY_MOVEMENTS)
    store.load_census(links)
    with stopping_before_commit(store.totals):
        refresh(JANUARY_MOVEMENTS + LATE_MOVEMENTS)
    with stopping_before_commit(store.panel):
        refresh(JANUARY_MOVEMENTS + LATE_MOVEMENTS)
    refresh(JANUARY_MOVEMENTS + LATE_MOVEMENTS)
    assert_matches_full_rebuild(JANUARY_MOVEMENTS + LATE_MOVEMENTS)

    # The republished late release omits one cell's only row, so that cell must be deleted.
    assert refresh(
        LATE_MOVEMENTS[:1] + CANCELLED_MOVEMENTS + JANUARY_MOVEMENTS[::-1]
    ) == {"fora-202302", "exc-202203"}
    assert_matches_full_rebuild(
        JANUARY_MOVEMENTS + LATE_MOVEMENTS[:1] + CANCELLED_MOVEMENTS
    )

    versions = store.totals.latest(), store.panel.latest()
    assert refresh(CANCELLED_MOVEMENTS) == set()
    assert (store.totals.latest(), store.panel.latest()) == versions

    store = PanelStore(spark, str(tmp_path), replace(NATIONAL_RUN, last_month=202212))
    refresh([])
    assert_matches_full_rebuild(JANUARY_MOVEMENTS + CANCELLED_MOVEMENTS)


def test_flow_table_merge_and_withdraw_are_commutative_and_idempotent(spark, tmp_path):
    def merge(table, rows, **options):
        return table.merge(create_df(spark, "movements", rows), **options)

    table_a, table_b = (
        FlowTable(spark, str(tmp_path / name), NATIONAL_RUN) for name in "ab"
    )
    merge(table_a, JANUARY_MOVEMENTS + LATE_MOVEMENTS)
    with stopping_before_commit(table_a.flows):
        merge(table_a, CANCELLED_MOVEMENTS)
    assert merge(table_a, CANCELLED_MOVEMENTS) == {"exc-202203"}
    assert table_a.withdraw("fora", 202302)

    merge(table_b, JANUARY_MOVEMENTS + LATE_MOVEMENTS)
    table_b.withdraw("fora", 202302)
    merge(table_b, CANCELLED_MOVEMENTS)

    expected = {
        (202201, 330010, 7, 1, 1, 4, 0, 0): 1,
        (202201, 330010, 7, None, 1, 1, 0, 0): 1,
    }
    assert bag(table_a.flows.read()) == bag(table_b.flows.read()) == expected
    active_releases = {"mov-202201": "held", "exc-202203": "held"}
    assert table_a.releases() == active_releases | {"fora-202302": "withdrawn"}

    version = table_a.flows.latest()
    assert (
        merge(table_a, JANUARY_MOVEMENTS + LATE_MOVEMENTS + CANCELLED_MOVEMENTS)
        == set()
    )
    assert not table_a.withdraw("fora", 202302)
    assert table_a.flows.latest() == version

    assert merge(table_a, JANUARY_MOVEMENTS + LATE_MOVEMENTS, reinstate=True) == {
        "fora-202302"
    }
    assert table_a.flows.read().count() == 3
    with pytest.raises(ValueError, match="another state"):
        FlowTable(spark, str(tmp_path / "a"), STATE_RUN)


def test_reload_replaces_only_selected_feed(spark, tmp_path):
    def publish_archives(archives):
        server_files = {
            f"2022/{name[3:9]}/{name}.7z": content for name, content in archives.items()
        }
        return write_server_files(tmp_path / "server", server_files)

    def reload(**options):
        return table.reload(source, MonthRange(202201, 202202), **options)

    old, new = (
        build_text_archive(f"33;202201;330010;7;1;1;1;{wage}")
        for wage in ("1,00", "2,00")
    )
    source = publish_archives(
        {"MOV202201": old, "EXC202201": old, "EXC202201_2": old, "EXC202202": old}
    )
    table = RecordTable(spark, str(tmp_path / "store"))
    reload()
    on_time_partition = table.records.latest().partitions["mov-202201"]

    publish_archives({"MOV202201": new, "EXC202201": new, "EXC202202": old[::-1]})
    with stopping_before_commit(table.records):
        reload(feeds=["exc"])
    assert reload(feeds=["exc"]) == {"exc-202201", "exc-202202"}
    assert reload(feeds=["exc"]) == {"exc-202202"}
    actual = bag(table.records.read().select("feed", "release_month", "salario"))
    expected = [
        ("mov", 202201, "1,00"),
        ("exc", 202201, "1,00"),
        ("exc", 202201, "2,00"),
    ]
    assert actual == dict.fromkeys(expected, 1)
    assert table.records.latest().partitions["mov-202201"] == on_time_partition
    assert (tmp_path / "store/landing/2022/202201/MOV202201.7z").read_bytes() == old
