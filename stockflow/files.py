"""File utilities for shared storage: a mounted directory, HDFS or an object store.

These helpers do not require a Spark session, so they can run on executors.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyarrow import NativeFile, fs

CHUNK_BYTES = 1 << 20

_filesystems: dict[str, tuple[fs.FileSystem, str]] = {}


def join(root: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([root.rstrip("/"), *parts])


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to a filesystem and path. As in Spark, paths are not URL-encoded."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    scheme, separator, rest = location.partition("://")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(location)
    authority, _, path = rest.partition("/")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _filesystems:
        _filesystems[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystems[root_uri]
    return filesystem, join(base_path, path)


def exists(location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve_location(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def size(location: str) -> int | None:
    """Return the file size in bytes, or None if there is no such file."""
    filesystem, path = resolve_location(location)
    info = filesystem.get_file_info(path)
    return info.size if info.is_file else None


def get_file_signature(location: str) -> list[int] | None:
    """Return the file size and mtime for change detection, or None if there is no such file."""
    filesystem, path = resolve_location(location)
    info = filesystem.get_file_info(path)
    return [info.size, info.mtime_ns] if info.is_file else None


def move(location: str, destination: str) -> None:
    """Move a file within the same filesystem, creating parent directories as needed."""
    filesystem, path = resolve_location(destination)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(resolve_location(location)[1], path)


def list_folder(location: str) -> list[fs.FileInfo]:
    """List a directory non-recursively. Return an empty list if it does not exist."""
    filesystem, path = resolve_location(location)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def open_file(location: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def read_chunks(location: str) -> Iterator[bytes]:
    """Stream a file in chunks without loading it all into memory."""
    with open_file(location) as file:
        remaining = file.size()
        while remaining > 0 and (chunk := file.read(min(remaining, CHUNK_BYTES))):
            remaining -= len(chunk)
            yield chunk


def compute_size_and_checksum(
    chunks: Iterable[bytes], write: Callable[[bytes], object] | None = None
) -> dict:
    """Consume chunks, passing them to `write` if given; return their `bytes` and `sha256`."""
    digest, total_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        total_bytes += len(chunk)
        if write:
            write(chunk)
    return {"bytes": total_bytes, "sha256": digest.hexdigest()}


@contextmanager
def atomic_write(location: str, drafts: str | None = None) -> Iterator[NativeFile]:
    """Write to a temporary file and move it to `location` on success.

    Each attempt uses a unique hidden file, in the destination directory or the staging directory
    `drafts`, so retried and speculative tasks cannot collide.
    """
    filesystem, path = resolve_location(location)
    folder = posixpath.dirname(path)
    temp_path = join(
        resolve_location(drafts)[1] if drafts else folder, f".{uuid.uuid4().hex}.draft"
    )
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@dataclass(frozen=True)
class Target:
    """The output and staging directories shared by a job's tasks."""

    folder: str
    drafts: str

    def location(self, path: str) -> str:
        """Return the full location of a path relative to the output directory."""
        return join(self.folder, path)

    def write(self, path: str) -> AbstractContextManager[NativeFile]:
        """Atomically write a file under the output directory."""
        return atomic_write(self.location(path), self.drafts)


@contextmanager
def writing_into(folder: str) -> Iterator[Target]:
    """Create a per-job staging directory; on exit, delete it and any files left by failed tasks."""
    target = Target(folder, join(folder, f".drafts-{uuid.uuid4().hex}"))
    filesystem, staging_dir = resolve_location(target.drafts)
    filesystem.create_dir(staging_dir)
    try:
        yield target
    finally:
        filesystem.delete_dir(staging_dir)
