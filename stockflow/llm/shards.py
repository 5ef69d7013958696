"""Per-shard computations for substring deduplication.

A shard's documents are sorted deterministically and their words are numbered consecutively. A
global position (a *place*) packs the shard id and a word position into one integer, so it uniquely
identifies a window in the corpus even when document ids are duplicated.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from stockflow.llm.arrays import (
    mark_run_starts,
    offsets,
    positions_in_runs,
    concat_ranges,
)

POSITION_BITS = 32
# A run's windows are tracked in a bitmask, which must fit in a non-negative long.
RUN_WINDOWS = 63

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8_texts(documents: pa.Table) -> list[bytes]:
    """Return the `text` column as bytes, treating nulls as empty."""
    return documents["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def _extend_hashes(
    hashes: np.ndarray, word_hashes: np.ndarray, current_n: int, target_n: int
) -> np.ndarray:
    """Extend all n-gram hashes from `current_n` words to `target_n` words."""
    hashes = hashes[: max(0, len(word_hashes) - target_n + 1)].copy()
    for offset in range(current_n, target_n):
        hashes *= _HASH_MULTIPLIER
        hashes ^= word_hashes[offset : offset + len(hashes)]
    return hashes


class Shard:
    """A shard's distinct documents with non-null ids, sorted by id and text."""

    def __init__(self, shard_id: int, documents: pa.Table, window_words: int):
        rows = zip(documents["doc_id"].to_pylist(), utf8_texts(documents))
        rows = sorted({row for row in rows if row[0] is not None})
        self.first_place = shard_id << POSITION_BITS
        self._ids = np.array([doc_id for doc_id, _ in rows], np.int64)
        self._words = [text.split() for _, text in rows]
        self._starts = offsets([len(words) for words in self._words])
        self._window = window_words
        self._anchor = (window_words + 1) // 2

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        words = chain.from_iterable(self._words)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, self._starts[-1]
        )

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        return _extend_hashes(self._word_hashes, self._word_hashes, 1, self._anchor)

    def _document(self, positions: np.ndarray) -> np.ndarray:
        return self._starts.searchsorted(positions, side="right") - 1

    def _anchored_windows(self, anchor_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's position and anchor (minimizer): its smallest half-length n-gram hash."""
        window_counts = np.maximum(np.diff(self._starts) - self._window + 1, 0)
        positions = concat_ranges(self._starts[:-1], window_counts)
        min_hashes = self._anchor_hashes[
            : max(0, self._starts[-1] - self._window + 1)
        ].copy()
        for offset in range(1, self._window - self._anchor + 1):
            np.minimum(
                min_hashes,
                self._anchor_hashes[offset : offset + len(min_hashes)],
                out=min_hashes,
            )
        return positions, (
            min_hashes[positions] & np.uint64((1 << anchor_bits) - 1)
        ).view(np.int64)

    def anchors(self, anchor_bits: int) -> dict[str, np.ndarray]:
        """Return each distinct `anchor`, with `several` set if multiple documents in the shard have it."""
        positions, anchors = self._anchored_windows(anchor_bits)
        doc_indices = self._document(positions)
        is_run_start = mark_run_starts(anchors) | mark_run_starts(doc_indices)
        order = np.argsort(anchors[is_run_start])
        anchors = anchors[is_run_start][order]
        doc_indices = doc_indices[is_run_start][order]
        is_first = mark_run_starts(anchors)
        in_multiple_docs = np.logical_or.reduceat(
            mark_run_starts(doc_indices) & ~is_first, np.flatnonzero(is_first)
        )
        return {"anchor": anchors[is_first], "several": in_multiple_docs}

    def windows(
        self, shared_anchors: np.ndarray, anchor_bits: int
    ) -> dict[str, np.ndarray]:
        """Return the first occurrence of each distinct window whose anchor is in `shared_anchors`.

        Windows that always occur consecutively in this shard form a `run`, identified by the global
        position of its first window. A run only ever occurs in full within the shard, so it can be
        searched for as a single phrase.
        """
        positions, anchors = self._anchored_windows(anchor_bits)
        is_new_anchor = mark_run_starts(anchors)
        positions = positions[
            np.isin(anchors[is_new_anchor], shared_anchors)[
                np.cumsum(is_new_anchor) - 1
            ]
        ]
        hashes = _extend_hashes(
            self._anchor_hashes, self._word_hashes, self._anchor, self._window
        )
        hashes = hashes[positions].view(np.int64)
        doc_ids = self._ids[self._document(positions)]
        _, first_indices, window_ids, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )

        def has_multiple_values(values: np.ndarray) -> np.ndarray:
            return (
                np.bincount(
                    window_ids,
                    values != values[first_indices][window_ids],
                    len(first_indices),
                )
                > 0
            )

        has_prev = ~mark_run_starts(
            positions - np.arange(len(positions)) + self._document(positions)
        )
        prev_ids = np.where(has_prev, np.roll(window_ids, 1), -1)
        extends_run = (
            has_prev[first_indices]
            & ~has_multiple_values(prev_ids)
            & (counts == counts[prev_ids[first_indices]])
        )
        order = np.argsort(first_indices)
        run_offsets = positions_in_runs(~extends_run[order]) % RUN_WINDOWS
        return {
            "window": hashes[first_indices[order]],
            "step": run_offsets.astype(np.int32),
            "doc_id": doc_ids[first_indices[order]],
            "run": self.first_place + positions[first_indices[order]] - run_offsets,
            "several": has_multiple_values(doc_ids)[order],
        }

    def passage(self, global_position: int, n_windows: int) -> tuple[int, list[bytes]]:
        """Return the document id and the words in `n_windows` consecutive windows from `global_position`."""
        position = global_position - self.first_place
        doc_index = self._document(position)
        start = position - self._starts[doc_index]
        words = self._words[doc_index][start : start + n_windows + self._window - 1]
        return int(self._ids[doc_index]), words
