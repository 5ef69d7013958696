"""A priority queue over merge ranks, with one bucket per rank indexed by a hierarchical bitmap."""

from __future__ import annotations

import numpy as np

from stockflow.llm.arrays import mark_run_starts

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by rank.

    The bottom level of the bitmap sets one bit per non-empty bucket, and each higher level sets one
    bit per non-zero word below it. Finding the minimum rank takes one find-first-set per level
    (three for up to 262,144 ranks), regardless of how many positions are queued.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        entries = np.sort(ranks.astype(np.int64) << 32 | positions)
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(mark_run_starts(ranks))
        boundaries = [*starts.tolist(), len(entries)]
        for rank, start, end in zip(ranks[starts].tolist(), boundaries, boundaries[1:]):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._set(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the minimum rank and return its rank and sorted positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._clear(rank)
        positions = np.concatenate(self._buckets.pop(rank), dtype=np.intp)
        positions.sort()
        return rank, positions

    def _set(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _clear(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
