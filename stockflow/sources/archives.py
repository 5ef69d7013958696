"""Extract archives on the executors.

An `archives_df` argument has one row per archive, with its `path`, `feed` and `release_month` and
either its bytes (`content`) or its landing path (`location`). Members are streamed, so they can be
of any size. A corrupt archive produces a row with a `message` instead of raising an exception.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import files
from stockflow.operators.tasks import expand_rows
from stockflow.sinks.manifests import retire_stale_files
from stockflow.sources.releases import ARCHIVE_COLUMNS
from stockflow.sources.sevenzip import BadArchiveError, first_member, unpack
from stockflow.workspace import materialize, qualify_path

OK = "ok"
BAD_ARCHIVE = "bad_archive"

BLOCK_BYTES = 32 << 10


def _source_column_name(archives_df: DataFrame) -> str:
    return "content" if "content" in archives_df.columns else "location"


def _open_archive(origin: bytes | str) -> BinaryIO:
    return files.open_file(origin) if isinstance(origin, str) else io.BytesIO(origin)


def _stage_archive(
    staging: files.Target, path: str, origin: bytes | str
) -> Iterator[dict]:
    # Use the validated archive path, not the untrusted member name, to prevent path traversal.
    staged_path = path.removesuffix(".7z") + ".txt"
    try:
        with _open_archive(origin) as archive:
            member = first_member(archive)
            with staging.write(staged_path) as staged_file:
                file_stats = files.compute_size_and_checksum(
                    unpack(archive, member.stream), staged_file.write
                )
    except BadArchiveError as error:
        yield {"status": BAD_ARCHIVE, "message": str(error)}
    else:
        member_info = {"member": member.name, "members": member.count}
        yield {
            "status": OK,
            "staged": staging.location(staged_path),
            **member_info,
            **file_stats,
        }


def unpack_archives(archives_df: DataFrame, staging_folder: str) -> DataFrame:
    """Extract the first member of each valid archive, unchanged, to its own staging file.

    Returns one row per archive with its `status`. Rows with status 'ok' also have the member's
    name, size, checksum and `staged` location, and the member count. Files previously staged for
    an archive that is now corrupt or missing are retired.
    """
    result_schema = (
        "status string, member string, members int, bytes bigint, sha256 string, "
        "staged string, message string"
    )
    input_cols = ["path", _source_column_name(archives_df)]
    with files.writing_into(
        qualify_path(archives_df.sparkSession, staging_folder)
    ) as staging:
        staged_df = expand_rows(
            archives_df,
            partial(_stage_archive, staging),
            input_cols,
            ARCHIVE_COLUMNS,
            result_schema,
        )
        log_df = materialize(staged_df, "unpacked")
    relative_path = F.substr("staged", F.lit(len(staging.location("")) + 1))
    retire_stale_files(log_df.select(relative_path).dropna(), staging_folder, "members")
    return log_df


def _line_blocks(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Split a byte stream into blocks of complete lines, with line endings removed."""
    buffer = bytearray()
    for chunk in chunks:
        search_offset = len(buffer)
        buffer += chunk
        while end := buffer.find(b"\n", max(search_offset, BLOCK_BYTES)) + 1:
            yield bytes(buffer[:end]).replace(b"\r\n", b"\n").split(b"\n")
            del buffer[:end]
            search_offset = 0
    yield bytes(buffer + b"\n").replace(b"\r\n", b"\n").split(b"\n")


def _read_text(keep_text: bool, origin: bytes | str) -> Iterator[dict]:
    try:
        with _open_archive(origin) as archive:
            blocks = _line_blocks(unpack(archive, first_member(archive).stream))
            first_line, *rest = next(blocks)
            first_line = first_line.removeprefix(codecs.BOM_UTF8)
            header, line_count = first_line.decode(errors="replace"), 0
            for block in chain([rest], blocks):
                lines = list(filter(None, block))
                line_count += len(lines)
                if keep_text and lines:
                    yield {
                        "header": header,
                        "text": b"\n".join(lines).decode(errors="replace"),
                    }
    except BadArchiveError as error:
        yield {"status": BAD_ARCHIVE, "message": str(error)}
    else:
        is_utf8 = header.encode() == first_line
        yield {"status": OK, "header": header, "is_utf8": is_utf8, "lines": line_count}


def read_text(
    archives_df: DataFrame,
    keep_text: bool = True,
    carried: Sequence[str] = ARCHIVE_COLUMNS,
) -> DataFrame:
    """Read each archive's first member in a single pass, as text with a header line.

    Each archive produces one summary row with a `status`: either 'ok', with the `header`, its
    `is_utf8` flag and the number of non-empty data `lines`, or 'bad_archive', with a `message`.
    With `keep_text`, the data lines are also emitted in small blocks, as rows with `header`, `text`
    and a null status. Invalid UTF-8 is replaced with U+FFFD. A checksum mismatch is only detected
    at the end of a member, so callers must drop the blocks of archives whose summary is not 'ok'.
    """
    result_schema = "status string, message string, header string, is_utf8 boolean, lines bigint, text string"
    read_fn = partial(_read_text, keep_text)
    return expand_rows(
        archives_df, read_fn, [_source_column_name(archives_df)], carried, result_schema
    )
