"""Helpers to build 7z test archives and read them with an independent implementation."""

from __future__ import annotations

import lzma
import struct
import zlib
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

HEADER = "uf;competênciamov;município;graudeinstrução;raçacor;sexo;saldomovimentação;valorsaláriofixo"


def _number(value: int) -> bytes:
    return bytes([value]) if value < 128 else b"\xff" + value.to_bytes(8, "little")


def _checksum(data: bytes) -> bytes:
    return struct.pack("<I", zlib.crc32(data))


def _compress_block(data: bytes, offset: int) -> tuple[bytes, bytes]:
    compressed = lzma.compress(
        data, lzma.FORMAT_RAW, filters=[{"id": lzma.FILTER_LZMA2, "preset": 0}]
    )
    pack_info = (
        b"\x06" + _number(offset) + b"\x01\x09" + _number(len(compressed)) + b"\x00"
    )
    return (
        compressed,
        pack_info + b"\x07\x0b\x01\x00\x01\x21\x21\x01\x0c\x0c" + _number(len(data)),
    )


def with_header(compressed: bytes, header: bytes) -> bytes:
    """Prepend a 7z signature header with correct checksums, without validating `header`."""
    start_header = struct.pack("<QQ", len(compressed), len(header)) + _checksum(header)
    return (
        b"7z\xbc\xaf\x27\x1c\x00\x04"
        + _checksum(start_header)
        + start_header
        + compressed
        + header
    )


def build_archive(members: Mapping[str, bytes], compress_header: bool = False) -> bytes:
    """Build a solid LZMA2 archive from non-empty members."""
    contents = list(members.values())
    compressed, block_info = _compress_block(b"".join(contents), 0)
    sizes = b"".join(_number(len(content)) for content in contents[:-1])
    substreams_info = b"\x08\x0d" + _number(len(contents)) + b"\x09" + sizes
    substreams_info += b"\x0a\x01" + b"".join(map(_checksum, contents)) + b"\x00"
    names = b"\x00" + "".join(f"{name}\0" for name in members).encode("utf-16-le")
    files_info = (
        b"\x05"
        + _number(len(contents))
        + b"\x11"
        + _number(len(names))
        + names
        + b"\x00"
    )
    header = (
        b"\x01\x04"
        + block_info
        + b"\x00"
        + substreams_info
        + b"\x00"
        + files_info
        + b"\x00"
    )
    if compress_header:
        compressed_header, block_info = _compress_block(header, len(compressed))
        compressed += compressed_header
        header = b"\x17" + block_info + b"\x0a\x01" + _checksum(header) + b"\x00\x00"
    return with_header(compressed, header)


def build_text_archive(
    *lines: str, header: str = HEADER, end: str = "\n", encoding: str = "utf-8"
) -> bytes:
    """Build an archive containing a single text file."""
    return build_archive({"data.txt": end.join([header, *lines]).encode(encoding)})


def corrupt_byte(content: bytes, position: int) -> bytes:
    """Return a copy of `content` with the byte at `position` corrupted."""
    corrupted = bytearray(content)
    corrupted[position] ^= 0x55
    return bytes(corrupted)


def build_archive_in_java(
    spark: SparkSession, members: Mapping[str, bytes], method: str
) -> bytes:
    """Build an archive with Apache Commons Compress, which ships with Spark."""
    compress = spark._jvm.org.apache.commons.compress
    channel = compress.utils.SeekableInMemoryByteChannel()
    archive = compress.archivers.sevenz.SevenZOutputFile(channel)
    archive.setContentCompression(
        compress.archivers.sevenz.SevenZMethod.valueOf(method)
    )
    for name, content in members.items():
        entry = compress.archivers.sevenz.SevenZArchiveEntry()
        entry.setName(name)
        archive.putArchiveEntry(entry)
        archive.write(content, 0, len(content))
        archive.closeArchiveEntry()
    archive.finish()
    return bytes(channel.array())[: channel.size()]


def unpack_in_java(
    spark: SparkSession, content: bytes
) -> tuple[str, int, bytes] | None:
    """Return (first member name, member count, first member bytes), or None if corrupt."""
    compress = spark._jvm.org.apache.commons.compress
    try:
        channel = compress.utils.SeekableInMemoryByteChannel(content)
        archive = compress.archivers.sevenz.SevenZFile(channel)
        first_entry, *other_entries = archive.getEntries()
        data = compress.utils.IOUtils.toByteArray(archive.getInputStream(first_entry))
    except (Py4JJavaError, PySparkException, ValueError):
        return None
    return first_entry.getName(), len(other_entries) + 1, bytes(data)
