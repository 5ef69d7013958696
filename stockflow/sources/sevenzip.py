"""Stream the first member of a 7z archive, a format for which Spark has no codec.

The container is parsed only as far as needed to locate that member; the standard library handles
decompression. Members and the header may be uncompressed or compressed with LZMA or LZMA2.
"""

from __future__ import annotations

import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Signature, method IDs and header tags from the 7z format specification.
_SIGNATURE = b"7z\xbc\xaf\x27\x1c"
_STORED = b"\x00"
_LZMA = b"\x03\x01\x01"
_LZMA2 = b"\x21"
_END = 0
_HEADER = 1
_STREAMS = 4
_FILES = 5
_PACK_INFO = 6
_BLOCK_INFO = 7
_MEMBER_INFO = 8
_SIZES = 9
_CHECKSUMS = 10
_BLOCKS = 11
_BLOCK_SIZES = 12
_MEMBER_COUNTS = 13
_EMPTY = 14
_NAMES, _PACKED_HEADER = 17, 23

_SIGNATURE_HEADER_BYTES = 32
_CHUNK_BYTES = 1 << 20


class BadArchiveError(Exception):
    """The archive is damaged, or packed in a way that is not supported."""


class PackedStream(NamedTuple):
    """A compressed stream's location, codec settings, and expected output size and checksum."""

    offset: int
    packed_size: int
    method: bytes
    settings: bytes
    size: int
    checksum: int | None


class Member(NamedTuple):
    """An archive's first member and its total member count."""

    name: str
    count: int
    stream: PackedStream


_EMPTY_STREAM = PackedStream(0, 0, _STORED, b"", 0, None)


class _HeaderReader(io.BytesIO):
    """Decoder for the primitive types in a 7z header."""

    def take(self, length: int) -> bytes:
        data = self.read(min(length, 2**31))
        if len(data) != length:
            raise BadArchiveError("the header ends too early")
        return data

    def has(self, tag: int) -> bool:
        """Consume the next byte if it equals `tag`, and return whether it matched."""
        found = self.take(1)[0] == tag
        self.seek(0 if found else -1, io.SEEK_CUR)
        return found

    def expect(self, *tags: int) -> None:
        if self.take(len(tags)) != bytes(tags):
            raise BadArchiveError("the header has an unknown layout")

    def number(self) -> int:
        """Read a variable-length integer; the first byte's leading ones count the extra bytes."""
        first_byte = self.take(1)[0]
        extra_bytes = 8 - (first_byte ^ 0xFF).bit_length()
        return (
            int.from_bytes(self.take(extra_bytes), "little")
            | (first_byte & 0x7F >> extra_bytes) << 8 * extra_bytes
        )

    def numbers(self, count: int) -> list[int]:
        return [self.number() for _ in range(count)]

    def first_checksum(self, count: int) -> int | None:
        """Consume the optional checksums of `count` items and return the first item's, if any."""
        if not self.has(_CHECKSUMS):
            return None
        is_first_defined = count > 0
        if not self.take(1)[0]:
            flags = self.take((count + 7) // 8)
            count = int.from_bytes(flags).bit_count()
            is_first_defined = flags >= b"\x80"
        values = self.take(4 * count)
        return int.from_bytes(values[:4], "little") if is_first_defined else None

    def method(self) -> tuple[bytes, bytes]:
        num_coders, flags = self.number(), self.take(1)[0]
        if num_coders != 1 or flags & 0x10:
            raise BadArchiveError("filtered and encrypted members are not supported")
        return self.take(flags & 0x0F), self.take(self.number() if flags & 0x20 else 0)


def _read_first_stream(header: _HeaderReader) -> PackedStream:
    """Parse the block and member metadata and return the first stream."""
    header.expect(_PACK_INFO)
    offset, num_streams = header.numbers(2)
    header.expect(_SIZES)
    packed_sizes = header.numbers(num_streams)
    header.first_checksum(num_streams)
    header.expect(_END, _BLOCK_INFO, _BLOCKS)
    num_blocks = header.number()
    header.expect(_END)
    methods = [header.method() for _ in range(num_blocks)]
    header.expect(_BLOCK_SIZES)
    sizes = header.numbers(num_blocks)
    checksum = header.first_checksum(num_blocks)
    header.expect(_END)
    if not (num_streams and num_blocks):
        raise BadArchiveError("the header describes no data")
    if header.has(_MEMBER_INFO):
        member_counts = (
            header.numbers(num_blocks)
            if header.has(_MEMBER_COUNTS)
            else [1] * num_blocks
        )
        member_sizes = (
            header.numbers(sum(n - 1 for n in member_counts if n))
            if header.has(_SIZES)
            else []
        )
        # A single-member block with its own checksum has no separate member checksum.
        member_checksum = header.first_checksum(
            sum(n for n in member_counts if n > 1 or checksum is None)
        )
        if member_counts[0] > 1 or checksum is None:
            checksum = member_checksum
        if member_counts[0] > 1:
            sizes = member_sizes or sizes
        header.expect(_END)
    header.expect(_END)
    return PackedStream(
        _SIGNATURE_HEADER_BYTES + offset,
        packed_sizes[0],
        *methods[0],
        sizes[0],
        checksum,
    )


def _read_header(file: BinaryIO) -> _HeaderReader:
    preamble = file.read(_SIGNATURE_HEADER_BYTES)
    if len(preamble) < _SIGNATURE_HEADER_BYTES or not preamble.startswith(_SIGNATURE):
        raise BadArchiveError("not a 7z archive" if preamble else "the file is empty")
    preamble_checksum, offset, size, checksum = struct.unpack("<IQQI", preamble[8:])
    if zlib.crc32(preamble[12:]) != preamble_checksum:
        raise BadArchiveError("the start of the archive fails its checksum")
    if size == 0:
        raise BadArchiveError("the archive has no members")
    stream = PackedStream(
        _SIGNATURE_HEADER_BYTES + offset, size, _STORED, b"", size, checksum
    )
    header = _HeaderReader(b"".join(unpack(file, stream)))
    if header.has(_PACKED_HEADER):
        header = _HeaderReader(b"".join(unpack(file, _read_first_stream(header))))
    return header


def first_member(file: BinaryIO) -> Member:
    """Validate an archive's headers and return the metadata of its first member."""
    header = _read_header(file)
    header.expect(_HEADER)
    stream = None
    if header.has(_STREAMS) and not header.has(_END):
        if header.has(_MEMBER_INFO):
            # Some writers emit a member info section with no blocks when every member is empty.
            header.expect(_END, _END)
        else:
            stream = _read_first_stream(header)
    num_members = header.number() if header.has(_FILES) else 0
    if num_members == 0:
        raise BadArchiveError("the archive has no members")
    properties = {}
    while (tag := header.number()) != _END:
        properties[tag] = header.take(header.number())
    if properties.get(_EMPTY, b"") >= b"\x80":
        stream = _EMPTY_STREAM
    if stream is None:
        raise BadArchiveError("the first member has no data")
    names = properties.get(_NAMES, b"")[1:].decode("utf-16-le", "replace")
    return Member(names.partition("\0")[0], num_members, stream)


def _decompressor(stream: PackedStream) -> lzma.LZMADecompressor:
    settings = stream.settings
    if stream.method == _LZMA2 and len(settings) == 1:
        options = {"id": lzma.FILTER_LZMA2}
        dict_size = (2 | settings[0] & 1) << (settings[0] // 2 + 11)
    elif stream.method == _LZMA and len(settings) == 5:
        bits, dict_size = struct.unpack("<BI", settings)
        options = {
            "id": lzma.FILTER_LZMA1,
            "lc": bits % 9,
            "lp": bits // 9 % 5,
            "pb": bits // 45,
        }
    else:
        raise BadArchiveError(f"packing method {stream.method.hex()} is not supported")
    # The format encodes its maximum dictionary size (4 GiB minus one byte) as a power of two.
    options["dict_size"] = max(4096, min(dict_size, stream.size, 2**32 - 1))
    return lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[options])


def unpack(file: BinaryIO, stream: PackedStream) -> Iterator[bytes]:
    """Yield bounded, decompressed chunks. They are unverified until the iterator is exhausted."""
    if stream.offset + stream.packed_size > file.seek(0, io.SEEK_END):
        raise BadArchiveError("the archive is cut off")
    file.seek(stream.offset)
    remaining_input = stream.packed_size
    remaining_output = stream.size
    checksum = 0
    try:
        decoder = None if stream.method == _STORED else _decompressor(stream)
        while remaining_output:
            chunk = b""
            if decoder is None or decoder.needs_input:
                chunk = file.read(min(remaining_input, _CHUNK_BYTES))
                remaining_input -= len(chunk)
                if not chunk:
                    raise BadArchiveError("the packed data ends too early")
            chunk = (
                decoder.decompress(chunk, min(remaining_output, _CHUNK_BYTES))
                if decoder
                else chunk[:remaining_output]
            )
            remaining_output -= len(chunk)
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
    except (lzma.LZMAError, EOFError) as error:
        raise BadArchiveError(f"the packed data is garbled: {error}") from error
    if stream.checksum not in (None, checksum):
        raise BadArchiveError("the contents fail their checksum")
