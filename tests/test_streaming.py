"""Tests that streaming results match batch results across multiple input files and restarts."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from stockflow.config import NATIONAL_RUN, STATE_RUN
from stockflow.definitions import get_query_sql
from stockflow.operators.joins import BROADCAST_ROWS
from stockflow.schema import RELEASE_KEY
from stockflow.sources import queries as sources
from stockflow.sources.tables import Tables
from stockflow.streaming import queries
from stockflow.streaming.archives import ArchiveStream
from stockflow.streaming.cancellations import CancellationStream
from stockflow.streaming.flows import NetFlowStream, PanelStream
from tests.awkward import edge_case_movements, edge_case_server_files
from tests.comparison import assert_matches_sql, bag
from tests.failures import stopping_after_commit, stopping_before_commit
from tests.packing import build_text_archive
from tests.tables import (
    append_to_table,
    create_df,
    link,
    movement,
    posted,
    write_tables,
)


def run_stream_with_restarts(spark, job, target_table, source_dir, source_name, rows):
    """Append the rows as three files, interrupting the job once after and once before a commit."""

    def process_available():
        return job.catch_up(
            Tables(spark, str(source_dir)).stream(source_name, files_per_batch=1)
        )

    append_to_table(source_dir, source_name, rows[2::3])
    append_to_table(source_dir, source_name, rows[1::3])
    with stopping_after_commit(target_table):
        process_available()
    append_to_table(source_dir, source_name, rows[0::3])
    with stopping_before_commit(target_table):
        process_available()
    return process_available()


def test_net_flows_match_batch_after_restarts(spark, awkward_dir, tmp_path):
    job = NetFlowStream(spark, str(tmp_path / "job"), NATIONAL_RUN)
    result_df = run_stream_with_restarts(
        spark, job, job.table, tmp_path, "movements", edge_case_movements()
    )
    assert_matches_sql(result_df, get_query_sql("stream_net_flows"), awkward_dir)


def test_stock_panel_matches_batch_after_restarts(spark, awkward_dir, tmp_path):
    links_df = Tables(spark, awkward_dir).census_links
    job = PanelStream(spark, str(tmp_path / "job"), STATE_RUN, buckets=4)
    with pytest.raises(ValueError, match="open the panel"):
        job.catch_up(Tables(spark, awkward_dir).stream("movements"))
    job.open_with(links_df)
    assert job.result().filter("admitido <> 0").isEmpty() and not job.result().isEmpty()
    run_stream_with_restarts(
        spark, job, job.table, tmp_path, "movements", edge_case_movements()
    )
    restarted_job = PanelStream(spark, job.folder, STATE_RUN, buckets=4)
    restarted_job.open_with(links_df)
    assert_matches_sql(
        restarted_job.result(), get_query_sql("stock_panel"), awkward_dir
    )
    with pytest.raises(ValueError, match="another run"):
        PanelStream(spark, job.folder, NATIONAL_RUN, buckets=4)


@pytest.mark.parametrize(
    "screen_words", [BROADCAST_ROWS, 1], ids=["roomy", "saturated"]
)
def test_unmatched_cancellations_match_batch_after_restarts(
    spark, awkward_dir, tmp_path, screen_words
):
    job = CancellationStream(spark, str(tmp_path / "job"), screen_words)
    result_df = run_stream_with_restarts(
        spark, job, job.claims, tmp_path, "movements", edge_case_movements()
    )
    assert_matches_sql(
        result_df, get_query_sql("stream_unmatched_cancellations"), awkward_dir
    )


def test_cancellation_matches_late_arriving_filing(spark, tmp_path):
    job = CancellationStream(spark, str(tmp_path / "job"))
    batches = [
        ([movement(feed="exc", raca=None)] * 2, (2, 0, 2)),
        ([movement(feed="fora", raca=None), movement()], (2, 1, 1)),
        ([movement(ano_mes=202305)], (2, 1, 1)),
        ([movement(feed="exc")], (3, 2, 1)),
    ]
    for rows, expected in batches:
        append_to_table(tmp_path, "movements", rows)
        report_df = job.catch_up(Tables(spark, str(tmp_path)).stream("movements"))
        assert report_df.collect() == [(33, 202201, *expected)]


def test_batch_reads_only_month_partitions_with_new_cancellation_keys(spark, tmp_path):
    def append_and_process(*rows):
        append_to_table(tmp_path, "movements", rows)
        return set(bag(job.catch_up(Tables(spark, str(tmp_path)).stream("movements"))))

    job = CancellationStream(spark, str(tmp_path / "job"), screen_words=1)
    for month in range(202201, 202205):
        append_and_process(movement(ano_mes=month), movement(), movement(feed="exc"))
    # Corrupt the history partitions of all other months so that reading any of them fails.
    for part_file in (tmp_path / "job/movements").rglob("*.parquet"):
        if not part_file.parent.name.startswith("part=202203"):
            part_file.write_bytes(b"unreadable")
    report = append_and_process(
        movement(feed="exc", ano_mes=202203), *[movement(feed="exc")] * 2
    )
    assert report == {(33, 202201, 6, 5, 1), (33, 202203, 1, 1, 0)}


@pytest.mark.parametrize(
    "name", ["stream_net_flows", "stream_stock_panel", "stream_unmatched_cancellations"]
)
def test_stream_discovers_new_release_partitions_on_restart(spark, tmp_path, name):
    early_rows = [
        movement(),
        movement(),
        movement(feed="fora", release_month=202203, sexo=3),
    ]
    late_rows = [
        movement(feed="exc", release_month=202204),
        movement(feed="exc", idade=None),
    ]
    full_data_dir = write_tables(
        tmp_path / "whole", movements=early_rows + late_rows, census_links=[link()]
    )
    job_dir = str(tmp_path / "job")
    job = {
        "stream_net_flows": NetFlowStream(spark, job_dir, NATIONAL_RUN),
        "stream_stock_panel": PanelStream(spark, job_dir, STATE_RUN),
        "stream_unmatched_cancellations": CancellationStream(spark, job_dir),
    }[name]
    if isinstance(job, PanelStream):
        job.open_with(Tables(spark, full_data_dir).census_links)
    for rows in (early_rows, late_rows):
        append_to_table(tmp_path, "movements", rows, split_by=RELEASE_KEY)
        result_df = job.catch_up(Tables(spark, str(tmp_path)).stream("movements"))
    assert_matches_sql(result_df, get_query_sql(name), full_data_dir)


def test_archive_stream_discovers_new_modified_at_partition_on_restart(spark, tmp_path):
    archive = build_text_archive("33;202201;330010;7;1;1;1;1500,00")
    job = ArchiveStream(spark, str(tmp_path / "job"))
    for row in posted({f"2022/202201/MOV202201_{n}.7z": archive for n in range(2)}):
        writer = create_df(spark, "release_archives", [row]).write.partitionBy(
            "modified_at"
        )
        writer.parquet(f"{tmp_path}/release_archives.parquet", mode="append")
        result_df = job.catch_up(
            Tables(spark, str(tmp_path)).stream("release_archives")
        )
    assert bag(result_df) == {("mov", 202201, 2, 0, 2, 2, row["modified_at"]): 1}


def test_state_partitions_and_batch_size_apply_without_mutating_session_conf(
    spark, tmp_path
):
    for _ in range(2):
        append_to_table(tmp_path, "movements", [movement()])
    job = NetFlowStream(spark, str(tmp_path / "job"), NATIONAL_RUN, state_partitions=3)
    stream = Tables(spark, str(tmp_path)).stream("movements", bytes_per_batch=1)
    with patch.object(spark.conf, "set", side_effect=AssertionError):
        assert job.catch_up(stream).first().admitido == 2
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 3
    assert job.table.latest().notes["batch"] == 1


def test_archives_are_loaded_exactly_once(spark, awkward_dir, tmp_path):
    job = ArchiveStream(spark, str(tmp_path / "job"))
    result_df = run_stream_with_restarts(
        spark,
        job,
        job.totals,
        tmp_path,
        "release_archives",
        posted(edge_case_server_files()),
    )
    assert bag(result_df) == bag(queries.stream_archive_ingest(spark, awkward_dir))
    records_df = spark.read.parquet(f"{job.folder}/records").drop("batch")
    assert bag(records_df) == bag(sources.read_movement_files(spark, awkward_dir))
    log_df = spark.read.parquet(f"{job.folder}/ingest_log")
    assert log_df.count() == log_df.select("path").distinct().count() == 21


def test_running_stream_processes_appends_to_catalog_table(spark, tmp_path):
    def append_movement(**overrides):
        create_df(spark, "movements", [movement(**overrides)]).write.saveAsTable(
            table_name, mode="append"
        )

    spark.sql("CREATE DATABASE arriving")
    table_name = "arriving.movements"
    append_movement()
    job = NetFlowStream(spark, str(tmp_path), NATIONAL_RUN)
    query = job.start(
        Tables(spark, "catalog:arriving").stream("movements"), every="1 second"
    )
    try:
        query.processAllAvailable()
        append_movement(feed="exc", release_month=202411)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().collect() == [(202201, 330010, 0, 0, 0, 202411)]
