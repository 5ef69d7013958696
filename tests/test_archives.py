"""Test the archive jobs against an independent reference parser run on the same files."""

from __future__ import annotations

import csv
import hashlib
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow import files
from stockflow.config import NATIONAL_RUN
from stockflow.definitions import get_query_sql
from stockflow.plans import queries as plans
from stockflow.sinks.manifests import MANIFESTS_FOLDER, RETIRED_FOLDER
from stockflow.sources import archives, queries, records, releases
from stockflow.sources.tables import Tables
from stockflow.streaming.queries import stream_archive_ingest
from tests.comparison import assert_matches_sql, bag
from tests.packing import HEADER, corrupt_byte, build_text_archive, unpack_in_java
from tests.tables import create_df, write_server_files, posted, write_tables

FEEDS = {"MOV": "mov", "FOR": "fora", "EXC": "exc"}
REQUIRED = HEADER.split(";")
RECORD_COLUMNS = ("feed", "release_month", *records.REQUIRED_HEADERS)


@dataclass
class ReferenceArchive:
    """A release archive as read by the reference parser."""

    path: str
    feed: str
    month: int
    modified_at: object
    member: tuple[str, int, bytes] | None

    @cached_property
    def lines(self) -> list[bytes]:
        return re.split(rb"\r?\n|\r\Z", self.member[2])

    @cached_property
    def header(self) -> str | None:
        try:
            return self.lines[0].decode("utf-8-sig")
        except UnicodeDecodeError:
            return None

    @cached_property
    def names(self) -> list[str]:
        return fields(self.lines[0].decode("utf-8-sig", "replace"))

    @cached_property
    def status(self) -> str:
        if self.member is None:
            return "bad_archive"
        return (
            "ok"
            if all(self.names.count(name) == 1 for name in REQUIRED)
            else "missing_column"
        )

    @cached_property
    def records(self) -> list[tuple]:
        parsed = []
        for line in filter(None, self.lines[1:]) if self.status == "ok" else ():
            row = dict(zip(self.names, fields(line.decode(errors="replace"))))
            *codes, wage = (row.get(name, "") for name in REQUIRED)
            numbers = (
                int(c) if re.fullmatch(" *[+-]?[0-9]{1,9} *", c) else None
                for c in codes
            )
            parsed.append(
                (self.feed, self.month, *numbers, None if wage in ("", "NA") else wage)
            )
        return parsed


def is_staged(path: Path) -> bool:
    return path.is_file() and not {MANIFESTS_FOLDER, RETIRED_FOLDER} & set(path.parts)


def fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";"))


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def found(spark, data_dir) -> list[ReferenceArchive]:
    result = []
    for row in pq.read_table(f"{data_dir}/release_archives.parquet").to_pylist():
        match = re.fullmatch(
            r"(\d{4})/(\1\d\d)/(MOV|FOR|EXC)\2(_\d+)?\.7z", row["path"]
        )
        if match and 1 <= int(match[2]) % 100 <= 12:
            member = unpack_in_java(spark, row["content"])
            release = FEEDS[match[3]], int(match[2])
            result.append(
                ReferenceArchive(row["path"], *release, row["modified_at"], member)
            )
    return result


@pytest.fixture(scope="module")
def records_dir(tmp_path_factory, data_dir, found) -> str:
    """Write the reference records as a movements table alongside the original census table."""
    rows = [
        dict(zip(RECORD_COLUMNS, record))
        for archive in found
        for record in archive.records
    ]
    links = pq.read_table(f"{data_dir}/census_links.parquet").to_pylist()
    return write_tables(
        tmp_path_factory.mktemp("records"), movements=rows, census_links=links
    )


def test_unpack_archives(spark, data_dir, found):
    expected = Counter()
    for archive in found:
        if archive.member is None:
            expected[archive.path, "bad_archive", None, None, None, None] += 1
        else:
            name, count, data = archive.member
            digest = hashlib.sha256(data).hexdigest()
            expected[archive.path, "ok", name, count, len(data), digest] += 1
    assert bag(queries.unpack_archives(spark, data_dir)) == expected


def test_staging_contains_exactly_the_valid_members_after_rerun(
    spark, data_dir, found, tmp_path
):
    source_df = releases.release_archives(Tables(spark, data_dir).release_archives)
    staging_dir = tmp_path / "a" / "b" / "staging"
    for _ in range(2):
        log_df = archives.unpack_archives(source_df, str(staging_dir))
    staged = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if is_staged(path)
    }
    valid_archives = (archive for archive in found if archive.member)
    assert staged == {
        (staging_dir / a.path).with_suffix(".txt"): a.member[2] for a in valid_archives
    }
    assert all(
        files.size(row.staged) == row.bytes
        for row in log_df.filter("status = 'ok'").collect()
    )


def test_ingest_status(spark, data_dir, found):
    expected = Counter()
    for month in NATIONAL_RUN.months:
        for tag, feed in FEEDS.items():
            release_archives = [
                archive
                for archive in found
                if (archive.feed, archive.month) == (feed, month)
            ]
            expected.update(
                (a.path, feed, month, a.status, len(a.records))
                for a in release_archives
            )
            if not release_archives:
                expected[
                    f"{month // 100}/{month}/{tag}{month}.7z", feed, month, "missing", 0
                ] += 1
    log_df = queries.ingest_status(spark, data_dir)
    assert bag(log_df.drop("message")) == expected
    assert all(
        (row.status == "ok") == (row.message is None) for row in log_df.collect()
    )


def test_read_movement_files(spark, data_dir, found):
    loaded_df = queries.read_movement_files(spark, data_dir)
    assert (
        loaded_df.dtypes
        == Tables(spark, data_dir).movements.select(*RECORD_COLUMNS).dtypes
    )
    assert bag(loaded_df) == Counter(
        record for archive in found for record in archive.records
    )


def test_header_drift(spark, data_dir, found):
    months_by_header = defaultdict(list)
    for archive in filter(lambda archive: archive.member, found):
        header = archive.header and archive.header.replace('"', "")
        months_by_header[archive.feed, header].append(archive.month)
    expected = Counter()
    for (feed, header), months in months_by_header.items():
        names = (header or "").split(";")
        column_counts = (
            (None, None)
            if header is None
            else (len(names), len(set(REQUIRED) - set(names)))
        )
        expected[
            feed, header, len(months), min(months), max(months), *column_counts
        ] += 1
    assert bag(queries.header_drift(spark, data_dir)) == expected


def test_stream_archive_ingest(spark, data_dir, found):
    expected = Counter()
    for release in {(archive.feed, archive.month) for archive in found}:
        release_archives = [
            archive for archive in found if (archive.feed, archive.month) == release
        ]
        n_loaded = sum(archive.status == "ok" for archive in release_archives)
        signs = [
            record[-2] or 0
            for archive in release_archives
            for record in archive.records
        ]
        last_modified = max(archive.modified_at for archive in release_archives)
        expected[
            *release,
            n_loaded,
            len(release_archives) - n_loaded,
            len(signs),
            sum(signs),
            last_modified,
        ] += 1
    assert bag(stream_archive_ingest(spark, data_dir)) == expected


def test_ingest_feeds(spark, data_dir, records_dir):
    totals_df = plans.ingest_feeds(spark, data_dir)
    assert_matches_sql(totals_df, get_query_sql("ingested_totals"), records_dir)


def test_stock_report(spark, data_dir, records_dir):
    assert_matches_sql(
        plans.stock_report(spark, data_dir), get_query_sql("stock_panel"), records_dir
    )


def test_stock_report_literal(spark, data_dir, records_dir):
    report_df = plans.stock_report_literal(spark, data_dir)
    assert_matches_sql(report_df, get_query_sql("stock_panel_literal"), records_dir)


def create_archives_df(spark, server_files: dict[str, bytes]):
    return releases.release_archives(
        create_df(spark, "release_archives", posted(server_files))
    )


def test_late_checksum_failure_drops_all_records_of_large_member(spark):
    wages = [f"{n * 7919 % 10**6},00" for n in range(90_000)]
    archive = build_text_archive(
        *(f"33;202201;330010;7;1;1;1;{wage}" for wage in wages)
    )
    server_files = {
        "2022/202201/MOV202201.7z": archive,
        "2022/202201/MOV202201_2.7z": corrupt_byte(archive, -400),
    }
    blocks = (
        archives.read_text(create_archives_df(spark, server_files))
        .dropna(subset="text")
        .collect()
    )
    assert {row.path for row in blocks} == set(server_files)
    assert max(len(row.text) for row in blocks) < archives.BLOCK_BYTES + 100

    result = records.load_archives(create_archives_df(spark, server_files))
    assert bag(result.records.select("salario")) == Counter(zip(wages))
    assert set(bag(result.log.select("status", "records"))) == {
        ("ok", 90_000),
        ("bad_archive", 0),
    }


def test_state_filter_is_applied_before_staging(spark):
    lines = [
        f"{n % 20 + 21};202201;330010;7;1;1;1;{n * 7919 % 10**6},33"
        for n in range(40_000)
    ]
    lines += [
        f"{state};202201;330010;7;1;1;1;1,00"
        for state in ('"33"', " 033", "+33", "-33")
    ]
    source_df = create_archives_df(
        spark, {"2022/202201/MOV202201.7z": build_text_archive(*lines)}
    )
    national_load, state_load = (
        records.load_archives(source_df, state_code=code) for code in (None, 33)
    )
    assert bag(state_load.records) == bag(national_load.records.filter("sigla_uf = 33"))
    assert state_load.records.count() == 2003 and bag(state_load.log) == bag(
        national_load.log
    )
    staged_bytes = [
        sum(map(files.size, load.records.inputFiles()))
        for load in (national_load, state_load)
    ]
    assert staged_bytes[1] < staged_bytes[0] / 8


def test_archives_are_partitioned_by_size(spark):
    sizes = [100 << 20] * 4 + [1 << 20] * 400
    rows = [
        (f"{n * 37 % 404:03}", 202201 + n % 3, size) for n, size in enumerate(sizes)
    ]
    listing_df = spark.createDataFrame(
        rows, "path string, release_month int, bytes bigint"
    )
    partition_sizes = (
        records.repartition_by_size(listing_df)
        .groupBy(F.spark_partition_id())
        .sum("bytes")
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == sum(sizes)
    assert [size for _, size in partition_sizes if size > 35 << 20] == sizes[:4]


def test_rerun_retires_members_of_corrupt_or_deleted_archives(spark, tmp_path):
    server_files = {
        f"2022/202201/{tag}202201.7z": build_text_archive() for tag in FEEDS
    }
    staging_dir = write_server_files(tmp_path, {"2022/202201/notes.txt": b"keep"})
    archives.unpack_archives(create_archives_df(spark, server_files), staging_dir)
    del server_files["2022/202201/EXC202201.7z"]
    server_files["2022/202201/FOR202201.7z"] = b""
    archives.unpack_archives(create_archives_df(spark, server_files), staging_dir)
    remaining = {path.name for path in tmp_path.rglob("*") if is_staged(path)}
    assert remaining == {"MOV202201.txt", "notes.txt"}
    retired = {path.name for path in (tmp_path / RETIRED_FOLDER).rglob("*.txt")}
    assert retired == {"FOR202201.txt", "EXC202201.txt"}


def test_source_summary(spark, data_dir, found, caplog):
    status_by_path = {archive.path: archive.status for archive in found}
    entries_by_key = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/release_archives.parquet").to_pylist():
        match = re.fullmatch(
            r"(\d{4})/(\1\d\d)/([A-Za-z]*)(MOV|FOR|EXC)\2(_\d+)?\.7z", row["path"]
        )
        key, month = (None, None, "stray"), None
        if match and 1 <= int(match[2]) % 100 <= 12:
            month = int(match[2])
            status = status_by_path.get(row["path"], "other_prefix")
            key = (
                FEEDS[match[4]],
                match[3],
                status if month in NATIONAL_RUN.months else "other_month",
            )
        entries_by_key[key].append((len(row["content"]), month))
    available_releases = {(archive.feed, archive.month) for archive in found}
    for feed, month in (
        set(product(FEEDS.values(), NATIONAL_RUN.months)) - available_releases
    ):
        entries_by_key[feed, "", "missing"].append((0, month))
    expected = Counter()
    for key, entries in entries_by_key.items():
        sizes, months = zip(*entries)
        expected[
            *key, len(entries), sum(sizes), min(set(months)), max(set(months))
        ] += 1
    assert bag(queries.source_summary(spark, data_dir)) == expected
    assert "only for their prefix 'PREV'" in caplog.text
