"""The places that archives are fetched from. Their methods run inside tasks."""

from __future__ import annotations

import ftplib
import posixpath
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from stockflow import files

_FTP_NOT_FOUND = "550"


class SourceError(Exception):
    """The source did not deliver. Unlike a failure of our own storage, it never stops a run."""


class DirectoryEntry(NamedTuple):
    """What lies in a server's folder, with its length and time of posting if the server tells."""

    name: str
    size: int | None
    posted: str | None
    is_folder: bool = False


@contextmanager
def _wrap_source_errors() -> Iterator[None]:
    try:
        yield
    except ftplib.all_errors as error:
        raise SourceError(str(error) or type(error).__name__) from error


def _try_ftp_request(request: Callable, argument: str):
    try:
        return request(argument)
    except ftplib.error_perm:
        return None


@dataclass(frozen=True)
class FolderServer:
    """A copy of the publisher's tree on shared storage."""

    root: str

    def entries(self, folder: str) -> list[DirectoryEntry]:
        """List a folder below the root."""
        with _wrap_source_errors():
            found = files.list_folder(files.join(self.root, folder))
        return [
            DirectoryEntry(one.base_name, one.size, str(one.mtime_ns), not one.is_file)
            for one in found
        ]

    def read(self, path: str) -> Iterator[bytes]:
        """Stream a file below the root."""
        with _wrap_source_errors():
            yield from files.read_chunks(files.join(self.root, path))


@dataclass(frozen=True)
class FtpServer:
    """The publisher's FTP server, at `ftp://[user:password@]host[:port]/root`."""

    root: str
    timeout_seconds: float = 60.0
    client: Callable[..., ftplib.FTP] = ftplib.FTP

    @contextmanager
    def _session(self) -> Iterator[ftplib.FTP]:
        address = urlsplit(self.root)
        # Latin-1 can decode any stray file name; the names of releases are plain ASCII.
        ftp = self.client(timeout=self.timeout_seconds, encoding="latin-1")
        with _wrap_source_errors(), closing(ftp):
            ftp.connect(address.hostname, address.port or ftplib.FTP_PORT)
            ftp.login(unquote(address.username or ""), unquote(address.password or ""))
            yield ftp

    def _remote(self, path: str) -> str:
        return files.join(unquote(urlsplit(self.root).path, encoding="latin-1"), path)

    def entries(self, folder: str) -> list[DirectoryEntry]:
        """List a folder below the root."""
        with self._session() as ftp:
            try:
                names = [
                    posixpath.basename(name) for name in ftp.nlst(self._remote(folder))
                ]
            except ftplib.error_perm as refusal:
                if not str(refusal).startswith(_FTP_NOT_FOUND):
                    raise
                names = []
            ftp.voidcmd("TYPE I")
            return [
                self._describe(ftp, folder, name) for name in names if name.strip(".")
            ]

    def _describe(self, ftp: ftplib.FTP, folder: str, name: str) -> DirectoryEntry:
        remote = self._remote(posixpath.join(folder, name))
        size = _try_ftp_request(ftp.size, remote)
        is_folder = size is None and _try_ftp_request(ftp.cwd, remote) is not None
        return DirectoryEntry(
            name, size, _try_ftp_request(ftp.sendcmd, f"MDTM {remote}"), is_folder
        )

    def read(self, path: str) -> Iterator[bytes]:
        """Stream a file below the root, in binary mode."""
        with self._session() as ftp:
            ftp.voidcmd("TYPE I")
            with ftp.transfercmd(f"RETR {self._remote(path)}") as connection:
                while chunk := connection.recv(files.CHUNK_BYTES):
                    yield chunk
            ftp.voidresp()


Server = FolderServer | FtpServer
