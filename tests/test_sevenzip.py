"""Tests for the 7z reader on valid and deliberately corrupted archives."""

from __future__ import annotations

import io
import random
from unittest.mock import patch

import pytest

from stockflow.sources.sevenzip import (
    BadArchiveError,
    PackedStream,
    first_member,
    unpack,
)
from tests.packing import (
    corrupt_byte,
    build_archive,
    build_archive_in_java,
    unpack_in_java,
    with_header,
)

TEXT = "competência;município\n".encode() * 40


def read(content: bytes) -> tuple[str, int, bytes]:
    file = io.BytesIO(content)
    member = first_member(file)
    return member.name, member.count, b"".join(unpack(file, member.stream))


def read_or_none(content: bytes) -> tuple[str, int, bytes] | None:
    try:
        return read(content)
    except BadArchiveError:
        return None


@pytest.mark.parametrize("method", ["LZMA2", "LZMA", "COPY"])
@pytest.mark.parametrize("first", [TEXT, b""], ids=["text", "empty"])
@pytest.mark.parametrize(
    "others", [{}, {"b": b"second", "c": b""}], ids=["alone", "of-three"]
)
def test_reads_archives_from_java_writer(spark, method, first, others):
    content = build_archive_in_java(spark, {"março.txt": first, **others}, method)
    assert read(content) == ("março.txt", 1 + len(others), first)


@pytest.mark.parametrize("pack_header", [False, True])
def test_reads_only_first_member_of_solid_block(spark, pack_header):
    content = build_archive({"a.txt": TEXT, "b.txt": b"second"}, pack_header)
    assert read(content) == unpack_in_java(spark, content) == ("a.txt", 2, TEXT)


def test_streams_large_members_in_bounded_chunks():
    data = bytes(5 << 20) + random.Random(0).randbytes(3 << 20)
    file = io.BytesIO(build_archive({"a": data}))
    chunks = list(unpack(file, first_member(file).stream))
    assert b"".join(chunks) == data
    assert max(map(len, chunks)) <= 1 << 20


@pytest.mark.parametrize(("code", "window"), [(39, 3 << 30), (40, 2**32 - 1)])
def test_large_member_uses_full_dict_size_and_propagates_memory_error(code, window):
    stream = PackedStream(0, 0, b"\x21", bytes([code]), 8 << 30, None)
    with patch("lzma.LZMADecompressor", side_effect=MemoryError) as mock_decompressor:
        with pytest.raises(MemoryError):
            next(unpack(io.BytesIO(), stream))
    assert mock_decompressor.call_args.kwargs["filters"][0]["dict_size"] == window


def test_rejects_unsupported_and_empty_archives(spark):
    with pytest.raises(BadArchiveError, match="not supported"):
        read(build_archive_in_java(spark, {"a": TEXT}, "BZIP2"))
    with pytest.raises(BadArchiveError, match="no members"):
        read(build_archive_in_java(spark, {}, "LZMA2"))
    with pytest.raises(BadArchiveError, match="no members"):
        read(with_header(b"", b""))


def test_detects_truncation_at_every_offset():
    content = build_archive({"a.txt": TEXT})
    assert {read_or_none(content[:length]) for length in range(len(content))} == {None}


def test_single_byte_corruption_never_returns_incorrect_data():
    content = build_archive({"a.txt": TEXT, "b.txt": b"second"})
    outcomes = {
        read_or_none(corrupt_byte(content, offset)) for offset in range(len(content))
    }
    assert outcomes == {None, ("a.txt", 2, TEXT)}


def test_fuzzed_headers_with_valid_checksums_raise_only_bad_archive_error():
    content = build_archive({"a.txt": TEXT, "b.txt": b"second"})
    rng = random.Random(5)
    header_offset = 32 + int.from_bytes(content[12:20], "little")
    for _ in range(20_000):
        header = bytearray(content[header_offset:])
        for _ in range(rng.randint(1, 3)):
            header[rng.randrange(len(header))] = rng.choice(
                (0, 1, 2, 0xFF, rng.randrange(256))
            )
        read_or_none(with_header(content[32:header_offset], bytes(header)))
