"""Batched byte-pair encoding (BPE) of pre-tokens, using a shared rank queue.

Pre-tokens are stored in one doubly linked list, separated by boundary sentinels. Each step pops the
lowest-rank bucket, skips entries invalidated by earlier merges and merges the remaining pairs in
bulk. A merge enqueues at most two new pairs, so even a multi-megabyte pre-token takes roughly linear
time, and the number of steps scales with vocabulary size rather than text length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from stockflow.llm.arrays import mark_run_starts, offsets, positions_in_runs
from stockflow.llm.rank_queue import RankQueue

_WALL, _GONE = -1, -2
_NO_MERGE = np.iinfo(np.int32).max
_PAIR_BATCH_SIZE = 1 << 19


class MergeTable(NamedTuple):
    """The token id of each byte and the rank of each mergeable token pair."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> MergeTable:
        """Build the table from every split of a token into two vocabulary tokens."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = zip(*merges, (np.iinfo(np.int64).max, 0))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(byte_ids, np.array(pairs, np.int64), np.array(pair_ranks, np.int32))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, which is also the merged token's id, or `_NO_MERGE` if absent."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)


class _SymbolList:
    """Doubly linked list of symbols. `pair_rank` is each symbol's merge rank with its successor."""

    def __init__(self, table: MergeTable, ids: np.ndarray):
        self.table, self.ids = table, ids
        self.piece = np.cumsum(ids == _WALL, dtype=np.int32)
        self.previous = np.arange(-1, len(ids) - 1, dtype=np.int32)
        self.next = self.previous + 2
        self.pair_rank = np.full(len(ids), _NO_MERGE, np.int32)
        self.queue = RankQueue(int(table.ranks.max()) + 1)
        for start in range(0, len(ids) - 1, _PAIR_BATCH_SIZE):
            positions = np.arange(start, min(start + _PAIR_BATCH_SIZE, len(ids) - 1))
            self._enqueue(positions, table.rank(ids[positions], ids[positions + 1]))

    def _enqueue(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.pair_rank[positions] = ranks
        if (mergeable := ranks != _NO_MERGE).any():
            self.queue.push(ranks[mergeable], positions[mergeable])

    def _in_turn(
        self, rank: int, left: np.ndarray, is_first_pair: np.ndarray
    ) -> np.ndarray:
        """Select the pairs in each pre-token that sequential BPE would merge next.

        In a run of overlapping pairs, every second one is selected. A merge can also create a
        lower-rank pair, though never in a trained vocabulary. That pair takes priority, so later
        pairs in the pre-token are requeued.
        """
        selected = positions_in_runs(left != np.roll(self.next[left], 1)) % 2 == 0
        merged_ids = np.full(len(left), rank)
        successors = self.next[self.next[left]]
        previous_ids = self.ids[self.previous[left]]
        previous_ids[
            np.flatnonzero(selected)[left[selected] == np.roll(successors[selected], 1)]
        ] = rank
        new_ranks = np.minimum(
            self.table.rank(previous_ids, merged_ids),
            self.table.rank(merged_ids, self.ids[successors]),
        )
        preempted = np.roll(selected & (new_ranks < rank), 1)
        deferred = positions_in_runs(is_first_pair) > positions_in_runs(
            is_first_pair | preempted
        )
        self._enqueue(left[deferred], merged_ids[deferred])
        return left[selected & ~deferred]

    def merge_lowest(self) -> None:
        """Merge the queued pairs with the lowest rank."""
        rank, left = self.queue.pop()
        left = left[self.pair_rank[left] == rank]
        if not len(left):
            return
        if (
            len(left) > 1
            and not (is_first_pair := mark_run_starts(self.piece[left])).all()
        ):
            left = self._in_turn(rank, left, is_first_pair)
        right = self.next[left]
        successors = self.next[right]
        self.ids[left], self.ids[right], self.pair_rank[right] = rank, _GONE, _NO_MERGE
        self.next[left], self.previous[successors] = successors, left
        affected = np.empty(2 * len(left), np.intp)
        affected[::2], affected[1::2] = self.previous[left], left
        affected = affected[mark_run_starts(affected)]
        self._enqueue(
            affected, self.table.rank(self.ids[affected], self.ids[self.next[affected]])
        )


def merge(
    table: MergeTable, pre_tokens: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the concatenated token ids and the token count per pre-token."""
    boundaries = offsets(list(map(len, pre_tokens)))
    ids = np.insert(
        table.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)], boundaries, _WALL
    )
    symbols = _SymbolList(table, ids)
    while symbols.queue:
        symbols.merge_lowest()
    remaining = ids[ids != _GONE]
    return (
        remaining[remaining != _WALL],
        np.diff(np.flatnonzero(remaining == _WALL)) - 1,
    )
