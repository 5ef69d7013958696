"""Tests for job outputs written to disk: reports, datasets and workbooks."""

from __future__ import annotations

import zipfile
from collections import Counter
from datetime import date
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow.config import STATE_RUN
from stockflow.maintenance.cancellations import apply_cancellations
from stockflow.plans import queries, report
from stockflow.quality.filings import validate_movements
from stockflow.sinks.datasets import write_dataset, overwrite_release_partitions
from stockflow.sinks.workbooks import write_workbooks
from stockflow.sources.tables import Tables
from stockflow.workspace import materialize
from tests.awkward import edge_case_server_files
from tests.comparison import bag
from tests.tables import create_df, write_server_files, link, movement

REPORT_NAME = "Estoque_2021_a_2024_acesso_15-12-24"


def read_workbook(path: str) -> list[list[tuple]]:
    """Return the rows of each sheet, locating sheets through the workbook's OOXML relationships."""
    with zipfile.ZipFile(path.removeprefix("file:")) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    workbook = parts[parts["_rels/.rels"][0].get("Target")]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}

    def parse_cell(cell):
        number = cell.findtext("{*}v")
        return int(number) if number else cell.findtext("{*}is/{*}t")

    sheets = []
    for sheet in workbook.find("{*}sheets"):
        (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
        assert f"/xl/{targets[rel_id]}" in declared_parts
        rows = parts[f"xl/{targets[rel_id]}"].find("{*}sheetData")
        sheets.append([tuple(map(parse_cell, row)) for row in rows])
    return sheets


@pytest.fixture(scope="module")
def panel(spark, awkward_dir):
    return materialize(queries.stock_panel(spark, awkward_dir), "panel")


def test_report_from_directory_is_sorted_logged_and_idempotent(spark, tmp_path, caplog):
    source = write_server_files(tmp_path / "server", edge_case_server_files())
    output = tmp_path / "output"
    links_df = create_df(spark, "census_links", [link()])
    first_result = bag(report.stock_report(links_df, STATE_RUN, source, str(output)))
    # Simulate a partial file left by an interrupted write.
    (output / REPORT_NAME / "part-99999.parquet").write_bytes(b"half a file")
    assert (
        bag(report.stock_report(links_df, STATE_RUN, source, str(output)))
        == first_result
    )

    assert {path.name for path in output.glob("[!.]*")} == {
        REPORT_NAME,
        "landing",
        "ingest_log",
    }
    parts = [
        pq.read_table(part).to_pylist()
        for part in sorted((output / REPORT_NAME).glob("part-*"))
    ]
    months = [(row["ano"], row["mes"]) for part in parts for row in part]
    assert months == sorted(months)
    assert len(months) == first_result.total() == 3 * 35
    statuses = Counter(pq.read_table(output / "ingest_log")["status"].to_pylist())
    assert statuses == {"ok": 10, "bad_archive": 4, "missing_column": 5, "missing": 91}
    assert (
        "skipped mov archive 2022/202204/MOV202204_1.7z: the file is empty"
        in caplog.messages
    )


def test_literal_report_without_archives_has_only_opening_rows(spark, tmp_path):
    links_df = create_df(spark, "census_links", [link(), link(sexo=None)])
    source = str(tmp_path / "nothing")
    output = str(tmp_path)
    report_df = report.stock_report(
        links_df, STATE_RUN, source, output, report.ReconciliationMode.LITERAL, "csv"
    )
    assert set(bag(report_df)) == {
        (2021, 12, 330010, 7, 1, sex, 0, 0, 1, 1, None) for sex in (1, None)
    }


def test_export_filters_years_after_computing_lags_and_removes_stale_partitions(
    panel, tmp_path
):
    totals_df = report.export_by_year(panel, str(tmp_path), 2023, date(2024, 12, 15))
    assert set(bag(totals_df.select("ano", "null_lags"))) == {(2023, 0), (2024, 0)}
    report.export_by_year(
        panel.filter("ano < 2024"), str(tmp_path), 2023, date(2024, 12, 15)
    )
    year_partitions = [
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/ano=*")
    ]
    assert year_partitions == ["Estoque_2023_a_2026_acesso_15-12-2024/ano=2023"]


def test_workbooks_contain_each_row_once_after_rerun(panel, tmp_path):
    for _ in range(2):
        manifest = report.export_workbooks(panel, str(tmp_path), STATE_RUN).collect()
    assert {Path(row.path) for row in manifest} == set(tmp_path.glob("*/[!_]*"))
    assert None in {row.id_municipio for row in manifest}
    exported_rows = Counter()
    for municipality, row_count, closing_stock, path in manifest:
        ((header, *rows),) = read_workbook(path)
        assert Path(path).name == f"{REPORT_NAME}_{municipality or 'unknown'}.xlsx"
        assert list(header) == panel.columns
        assert {row[2] for row in rows} == {municipality}
        assert [row[:2] for row in rows] == sorted(row[:2] for row in rows)
        assert row_count == len(rows)
        assert closing_stock == sum(row[9] for row in rows if row[:2] == (2024, 10))
        exported_rows.update(rows)
    assert exported_rows == bag(panel)


def test_rerun_deletes_only_its_own_stale_workbooks(spark, tmp_path):
    output_dir = write_server_files(tmp_path, {"book_7.xlsx": b"by hand"})
    for prefix, key_count in (("other", 1), ("book", 2), ("book", 1)):
        write_workbooks(spark.range(key_count), output_dir, prefix, "id", [], F.lit(0))
    filenames = {path.name for path in tmp_path.glob("*.xlsx")}
    assert filenames == {"other_0.xlsx", "book_0.xlsx", "book_7.xlsx"}


@pytest.mark.parametrize(("count", "lengths"), [(6, [4, 4]), (7, [4, 4, 2])])
def test_rows_overflow_to_new_sheets_with_same_header(spark, tmp_path, count, lengths):
    df = spark.range(count).withColumn("group", F.lit(1))
    manifest_df = write_workbooks(
        df, str(tmp_path), "book", "group", ["id"], df.id, sheet_rows=4
    )
    sheets = read_workbook(manifest_df.first().path)
    assert list(map(len, sheets)) == lengths
    assert {sheet[0] for sheet in sheets} == {("id", "group")}
    assert [row[0] for sheet in sheets for row in sheet[1:]] == list(range(count))


def test_release_overwrite_replaces_only_its_partition(spark, tmp_path):
    january = movement()
    february = movement(ano_mes=202202)
    overwrite_release_partitions(
        create_df(spark, "movements", [january, february, february]),
        str(tmp_path),
        "table",
    )
    january_files = set(tmp_path.glob("table/feed=mov/release_month=202201/*"))
    stored_df = overwrite_release_partitions(
        create_df(spark, "movements", [february]), str(tmp_path), "table"
    )
    assert bag(stored_df) == bag(create_df(spark, "movements", [january, february]))
    assert (
        january_files
        and set(tmp_path.glob("table/feed=mov/release_month=202201/*")) == january_files
    )


@pytest.mark.parametrize("name", ["", ".", "..", "../other"])
def test_write_dataset_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not the name of a dataset"):
        write_dataset(spark.range(1), str(tmp_path / "a" / "b"), name)


def test_write_dataset_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write_server_files(tmp_path, {"movements/precious.txt": b"keep"})
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(1), str(tmp_path), "movements")
    assert (tmp_path / "movements/precious.txt").read_bytes() == b"keep"


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    movements_df = Tables(spark, awkward_dir).movements
    validate_movements(movements_df, str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/movements/quarantined={flag}")
        for flag in ("false", "true")
    )
    assert bag(valid_df.union(quarantined_df).drop("broken_rules")) == bag(movements_df)
    assert set(bag(valid_df.select("broken_rules"))) == {("",)}
    for row in quarantined_df.collect():
        assert row.broken_rules
        assert ("sign" in row.broken_rules.split(",")) == (
            row.saldo_movimentacao not in (1, -1)
        )


def test_unmatched_cancellations_are_written_to_separate_table(spark, tmp_path):
    rows = [
        movement(),
        movement(feed="fora"),
        movement(feed="exc"),
        movement(idade=None),
    ]
    rows += [movement(feed="exc", idade=None)] * 3 + [
        movement(feed="exc", salario="1.500,00")
    ]
    remaining_df, unmatched_df = apply_cancellations(
        create_df(spark, "movements", rows), str(tmp_path)
    )
    assert [row[-3:] for row in remaining_df.collect()] == [(2, 1, 1)]
    assert sorted(row[-3:] for row in unmatched_df.collect()) == [
        (0, 1, -1),
        (1, 3, -2),
    ]
