"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stockflow.catalog import get_named_queries
from stockflow.cli import main
from tests.packing import build_text_archive
from tests.tables import write_server_files, link, movement, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that fills in `{tables}` and `{here}` and runs as of December 2024."""
    rows = [movement(), movement(feed="fora", release_month=202203, sigla_uf=35)]
    tables_dir = write_tables(
        tmp_path / "tables", movements=rows, census_links=[link()]
    )

    def run_command(command_line: str) -> None:
        command_line += " --run-date 2024-12-15 --output {here}/out"
        main(command_line.format(tables=tables_dir, here=tmp_path).split())

    return run_command


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_named_queries())


def test_report_with_workbooks(run, tmp_path, capsys):
    archive = build_text_archive("33;202201;330020;7;1;1;1;1500,00")
    write_server_files(tmp_path / "server", {"2022/202201/JOBSMOV202201.7z": archive})
    run(
        "report --source {here}/server --prefix JOBS --census {tables}/census_links.parquet "
        "--state RJ --format csv --workbooks"
    )
    assert "with 70 rows" in capsys.readouterr().out
    assert len(list(tmp_path.glob("out/*_xlsx/*.xlsx"))) == 2


def test_report_prints_status_counts_and_logs_prefix_mismatch(
    run, tmp_path, capsys, caplog
):
    paths = (
        "2022/202201/JOBSMOV202201.7z",
        "2022/202201/old/MOV202201.7z",
        "readme.txt",
    )
    write_server_files(tmp_path / "server", dict.fromkeys(paths, build_text_archive()))
    run("report --source {here}/server --census {tables}/census_links.parquet")
    assert capsys.readouterr().out.startswith(
        "missing: 102\nother_prefix: 1\nstray: 2\npublished"
    )
    assert "ignored 1 archives only for their prefix 'JOBS', not ''" in caplog.messages


@pytest.mark.parametrize(
    ("command", "said"),
    [
        ("ingest", "ok: 1\nother_feed: 1\n"),
        ("reload --store {here}/out", "replaced 1 releases\n"),
    ],
)
def test_fetches_and_loads_only_the_selected_feed(run, tmp_path, capsys, command, said):
    archive = build_text_archive("33;202201;330010;7;1;1;1;1500,00")
    write_server_files(
        tmp_path / "server",
        {f"2022/202201/{tag}202201.7z": archive for tag in ("MOV", "EXC")},
    )
    run(command + " --source {here}/server --last 202201 --feeds exc")
    assert capsys.readouterr().out == said
    assert [path.name for path in tmp_path.glob("out/**/*.7z")] == ["EXC202201.7z"]


def test_refresh_builds_panel_from_ingested_releases(run, tmp_path, capsys):
    archive = build_text_archive("33;202201;330010;7;1;1;1;1500,00")
    write_server_files(
        tmp_path / "server", {f"2022/{m}/FOR{m}.7z": archive for m in (202202, 202203)}
    )
    run("ingest --source {here}/server --first 202203 --last 202203")
    assert capsys.readouterr().out == "missing: 2\nok: 1\nother_month: 1\n"
    run(
        "refresh --store {here}/store --delivery {here}/out/records "
        "--census {tables}/census_links.parquet"
    )
    assert set(pq.read_table(tmp_path / "out/panel")["estoque"].to_pylist()) == {1, 2}


def test_query_accepts_state_override(run, tmp_path):
    run("query monthly_flows --tables {tables} --state SP")
    assert pq.read_table(tmp_path / "out/monthly_flows")["admitido"].to_pylist() == [1]


def test_query_writes_export_files_alongside_result(run, tmp_path):
    run("query panel_export --tables {tables}")
    assert pq.read_table(tmp_path / "out/panel_export").num_rows == 4
    assert len(list(tmp_path.glob("out/panel_export_files/Estoque_*/ano=*"))) == 4


def test_query_rejects_unsupported_options(run):
    with pytest.raises(SystemExit, match="takes no run date"):
        run("query wage_readings --tables {tables}")


def test_refresh(run, tmp_path):
    run(
        "refresh --store {here}/store --delivery {tables}/movements.parquet "
        "--census {tables}/census_links.parquet"
    )
    assert set(pq.read_table(tmp_path / "out/panel")["estoque"].to_pylist()) == {1, 3}


def test_repair_supersedes_previous_version(run, tmp_path, capsys):
    run(
        "repair --store {here}/store --delivery {tables}/movements.parquet --withdraw fora-202203"
    )
    assert pq.read_table(tmp_path / "out/flows")["records"].to_pylist() == [1]
    main(["superseded", f"{tmp_path}/store/flows"])
    assert capsys.readouterr().out.count("/store/flows/data/") == 1


def test_stream(run, tmp_path):
    run("stream flows --tables {tables} --store {here}/store")
    assert pq.read_table(tmp_path / "out/flows")["saldo"].to_pylist() == [2]
