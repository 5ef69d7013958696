"""Fault injection helpers that fail a job just before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stockflow.sinks.versioned import VersionedTable


@contextmanager
def stopping_before_commit(table: VersionedTable) -> Iterator[None]:
    """Fail the enclosed job after it writes a table's new files but before it commits them."""
    failure = RuntimeError("stopped on purpose")
    with patch.object(table, "_commit", side_effect=failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def stopping_after_commit(table: VersionedTable) -> Iterator[None]:
    """Fail the enclosed job right after a commit, so that a stream replays a committed batch."""
    original_commit = table._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped on purpose")

    with patch.object(table, "_commit", commit_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
