"""Tests for fetching archives from a local directory and a fake FTP server."""

from __future__ import annotations

import ftplib
import hashlib
import io
import os
import sys
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle

from stockflow import files
from stockflow.config import MonthRange
from stockflow.sources import fetch
from stockflow.sources.records import ingest
from stockflow.sources.releases import release_manifest
from stockflow.sources.servers import DirectoryEntry, FtpServer, SourceError
from tests.comparison import bag
from tests.packing import corrupt_byte, build_text_archive
from tests.tables import create_df, write_server_files, posted

MONTHS = MonthRange(202201, 202202)
EXPECTED_FILES = {
    "2022/202201/XMOV202201.7z": b"first",
    "2022/202201/XMOV202201_2.7z": b"",
}
MDTM_RESPONSE = "213 20220428120000"
SERVER_FILES = EXPECTED_FILES | {
    "2022/202201/MOV202201.7z": b"stray",
    "2022/202203/XMOV202203.7z": b"later",
}


def contents(directory: Path) -> dict[str, bytes]:
    paths = (
        path
        for path in directory.rglob("*")
        if path.is_file() and path.suffix != ".json"
    )
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


class FakeDataConnection(io.BytesIO):
    recv = io.BytesIO.read


class FakeFtp:
    """Fake FTP client that serves `SERVER_FILES` from '/labour data' without opening a socket."""

    def __init__(self, timeout, encoding):
        self.files = {
            f"/labour data/{path}": content for path, content in SERVER_FILES.items()
        }
        self.binary = False

    def connect(self, host, port):
        assert (host, port) == ("files.example.invalid", 21)

    def login(self, user, password):
        if user:
            raise ftplib.error_perm("530 anonymous only")

    def voidcmd(self, command):
        self.binary = command == "TYPE I"

    def nlst(self, directory):
        if directory.endswith("202112"):
            raise ftplib.error_temp("421 too many users")
        if names := [path for path in self.files if path.startswith(f"{directory}/")]:
            return names
        raise ftplib.error_perm("550 no such folder")

    def size(self, path):
        return len(self.files[path])

    def sendcmd(self, command):
        assert command.removeprefix("MDTM ") in self.files
        return MDTM_RESPONSE

    def transfercmd(self, command):
        assert self.binary
        if (path := command.removeprefix("RETR ")) not in self.files:
            raise ftplib.error_perm("550 no such file")
        return FakeDataConnection(self.files[path])

    def voidresp(self):
        pass

    def close(self):
        pass


def test_fetch_from_directory_resumes_and_detects_republished_files(spark, tmp_path):
    source = write_server_files(tmp_path / "the source", SERVER_FILES)
    landing = tmp_path / "landing 100%"

    def run_fetch():
        log = fetch.fetch_releases(spark, source, str(landing), MONTHS, prefix="X")
        return bag(log.select("path", "status", "bytes", "sha256"))

    initial_log = run_fetch()
    assert contents(landing) == EXPECTED_FILES
    assert {row for row in initial_log if row[1] == "fetched"} == {
        (path, "fetched", len(data), hashlib.sha256(data).hexdigest())
        for path, data in EXPECTED_FILES.items()
    }
    assert initial_log["2022/202202/XEXC202202.7z", "missing", None, None] == 1
    assert initial_log.total() == 2 + 5

    cached_file, deleted_file = (landing / path for path in EXPECTED_FILES)
    deleted_file.unlink()
    original_stat = cached_file.stat().st_ino, cached_file.stat().st_mtime_ns
    assert run_fetch() == initial_log
    assert contents(landing) == EXPECTED_FILES
    assert (cached_file.stat().st_ino, cached_file.stat().st_mtime_ns) == original_stat

    write_server_files(Path(source), {"2022/202201/XMOV202201.7z": b"FIRST"})
    run_fetch()
    assert cached_file.read_bytes() == b"FIRST"

    # Corrupt the cached file without changing its size.
    cached_file.write_bytes(b"FxRST")
    run_fetch()
    assert cached_file.read_bytes() == b"FIRST"


@pytest.mark.parametrize(
    ("version", "landed"), [("monday", b"AAAA"), (None, b"BBBBBBBB")]
)
def test_cached_file_is_reused_only_with_matching_source_version(
    tmp_path, version, landed
):
    with files.writing_into(str(tmp_path)) as landing:
        for content in (b"AAAA", b"BBBBBBBB"):
            result = fetch.land_file(
                partial(list, [content]), None, version, landing, "a.7z"
            )
    assert contents(tmp_path) == {"a.7z": landed}
    assert result["sha256"] == hashlib.sha256(landed).hexdigest()


def test_corrupt_archive_is_refetched_despite_unchanged_size_and_mtime(spark, tmp_path):
    path = "2022/202201/EXC202201.7z"
    valid_archive = build_text_archive("33;202201;330010;7;1;1;1;1,00")
    source = write_server_files(tmp_path / "source", {path: valid_archive})
    cached_file = tmp_path / "landing" / path

    def run_ingest():
        result = ingest(
            spark, source, str(tmp_path), MonthRange(202201, 202201), feeds=["exc"]
        )
        return [row.status for row in result.log.collect()]

    assert run_ingest() == ["ok"]
    original_stat = cached_file.stat()
    cached_file.write_bytes(corrupt_byte(valid_archive, 40))
    os.utime(cached_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_ingest() == ["bad_archive"]
    assert run_ingest() == ["ok"]


def test_ftp_server_lists_and_reads_in_binary_mode():
    server = FtpServer("ftp://files.example.invalid/labour%20data", client=FakeFtp)
    assert server.entries("2022/202203") == [
        DirectoryEntry("XMOV202203.7z", 5, MDTM_RESPONSE)
    ]
    assert server.entries("2022/202202") == []
    assert b"".join(server.read("2022/202203/XMOV202203.7z")) == b"later"
    with pytest.raises(SourceError, match="550"):
        list(server.read("2022/202202/XMOV202202.7z"))


@pytest.fixture
def stand_in_reaches_tasks():
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    yield
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


@pytest.mark.usefixtures("stand_in_reaches_tasks")
def test_ftp_copy_tasks_continue_after_directory_listing_failure(spark, tmp_path):
    server = FtpServer("ftp://files.example.invalid/labour%20data", client=FakeFtp)
    with files.writing_into(str(tmp_path)) as landing:
        log = fetch.copy_from_server(
            spark, server, landing, MonthRange(202112, 202202), "X"
        )
        statuses = bag(log.select("release_month", "status"))
    assert statuses == {(202112, "unreachable"): 3, (202201, "fetched"): 2}
    assert contents(tmp_path) == EXPECTED_FILES


def test_login_failure_is_not_treated_as_empty_directory():
    # These are dummy credentials.
    server = FtpServer("ftp://someone:secret@files.example.invalid/", client=FakeFtp)
    with pytest.raises(SourceError, match="530"):
        server.entries("2022/202201")


@pytest.mark.parametrize(("failures", "status"), [(2, "fetched"), (3, "unreachable")])
def test_truncated_transfers_are_retried_and_leave_no_partial_file(
    tmp_path, monkeypatch, failures, status
):
    monkeypatch.setattr(fetch.time, "sleep", lambda seconds: None)
    attempts = iter([[b"cut"]] * failures + [[b"who", b"le"]])
    with files.writing_into(str(tmp_path)) as landing:
        assert (
            fetch.land_file(attempts.__next__, 5, None, landing, "a.7z")["status"]
            == status
        )
        assert contents(tmp_path) == ({"a.7z": b"whole"} if status == "fetched" else {})


def test_atomic_write_is_not_visible_until_complete(tmp_path):
    uri = f"file://{tmp_path}/new/file.gz"
    with files.atomic_write(uri) as stream:
        stream.write(b"as it is")
        assert files.size(uri) is None
    assert contents(tmp_path) == {"new/file.gz": b"as it is"}


def test_job_cleanup_removes_only_orphaned_staging_files(tmp_path):
    with files.writing_into(
        write_server_files(tmp_path, {"earlier.7z": b"keep"})
    ) as target:
        write_server_files(Path(target.drafts), {".lost.draft": b"half"})
    assert contents(tmp_path) == {"earlier.7z": b"keep"}


def test_manifest_ignores_unknown_feeds(spark):
    archives_df = create_df(spark, "release_archives", posted(SERVER_FILES))
    manifest = release_manifest(
        archives_df, "ftp://host/a%20b/", MONTHS, ["other", "mov"], "X"
    )
    assert set(bag(manifest.select("ftp", "archives"))) == {
        ("ftp://host/a%20b/2022/202201/XMOV202201.7z", 2),
        ("ftp://host/a%20b/2022/202202/XMOV202202.7z", 0),
    }
    assert release_manifest(archives_df, "ftp://host", MONTHS, ["other"]).isEmpty()
