"""The gap-weighted subsequence kernel between words and a fixed set of landmark words.

Two words are similar if they share a three-character subsequence, contiguous or not. Each character
that a subsequence skips multiplies its weight by `DECAY` (Lodhi et al., "Text classification using
string kernels", 2002), and up to `MAX_GAP` consecutive characters may be skipped. An inserted
letter thus only weakens a match. The start and end markers of a word count as characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from stockflow.llm.arrays import concat_ranges

DECAY = 0.7
MAX_GAP = 2
# The normalised kernel is raised to this power to down-weight coincidental similarity.
DEGREE = 3

_WORD_BATCH_SIZE = 192
# Three code points are packed into one key. An odd multiplier spreads keys without collisions.
_POSITION_MULTIPLIERS = [
    np.uint64((0x9E3779B97F4A7C15 << shift) % 2**64) for shift in (42, 21, 0)
]


def _transition_weights(length: int) -> np.ndarray:
    """Return the transition weight from each position in a word to each later position."""
    gaps = np.arange(length) - np.arange(length)[:, None] - 1.0
    return np.where((gaps >= 0) & (gaps <= MAX_GAP), DECAY**gaps, 0)


def _kernel_norms(code_points: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the square root of each word's kernel with itself.

    Each pair of equal middle characters contributes the product of its left and right matches.
    """
    equal = (code_points[:, None] == code_points).astype(float)
    left, right = (
        np.tensordot(side, side @ equal, 1) for side in (transitions.T, transitions)
    )
    return np.sqrt(np.einsum("ijw,ijw->w", left * equal, right))


def _iter_subsequence_batches(
    words: Sequence[str],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield indices, subsequence keys and unit-norm weights for batches of equal-length words.

    Both arrays have one column per word.
    """
    by_length = defaultdict(list)
    for index, word in enumerate(words):
        by_length[len(word) + 2].append(index)
    for length, indices in by_length.items():
        transitions = _transition_weights(length)
        positions = np.nonzero(transitions[:, :, None] * transitions)
        weights = transitions[positions[:2]] * transitions[positions[1:]]
        for start in range(0, len(indices), _WORD_BATCH_SIZE):
            batch = indices[start : start + _WORD_BATCH_SIZE]
            encoded = f"^{'$^'.join(map(words.__getitem__, batch))}$".encode(
                "utf-32-le"
            )
            code_points = np.frombuffer(encoded, np.uint32).reshape(-1, length).T.copy()
            keys = sum(
                (code_points * factor)[pos]
                for pos, factor in zip(positions, _POSITION_MULTIPLIERS)
            )
            yield batch, keys, weights[:, None] / _kernel_norms(
                code_points, transitions
            )


class LandmarkIndex:
    """An inverted index of landmark words by subsequence, so only shared ones are processed."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        frames = [
            pd.DataFrame(
                {
                    "key": keys.ravel(),
                    "word": batch * len(keys),
                    "weight": weights.ravel(),
                }
            )
            for batch, keys, weights in _iter_subsequence_batches(self.words)
        ]
        postings = pd.concat(frames).groupby(["key", "word"], as_index=False).sum()
        self._keys, self._starts, self._sizes = np.unique(
            postings["key"], return_index=True, return_counts=True
        )
        self._owners = postings["word"].to_numpy()
        self._weights = postings["weight"].to_numpy()

    def _cosines(self, words: Sequence[str]) -> Iterator[tuple[list[int], np.ndarray]]:
        index = pd.Index(self._keys)
        n_landmarks = len(self.words)
        for batch, keys, weights in _iter_subsequence_batches(words):
            key_indices = index.get_indexer(keys.ravel())
            matched = np.flatnonzero(key_indices >= 0)
            sizes = self._sizes[key_indices[matched]]
            postings = concat_ranges(self._starts[key_indices[matched]], sizes)
            cells = np.repeat(
                matched % len(batch) * n_landmarks, sizes
            ) + self._owners.take(postings)
            products = np.repeat(weights.take(matched), sizes) * self._weights.take(
                postings
            )
            yield batch, np.bincount(cells, products, len(batch) * n_landmarks).reshape(
                -1, n_landmarks
            )

    def kernel(self, words: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Compute the kernel between words and landmarks, multiplied by a vector or matrix."""
        result = np.empty((len(words), *projection.shape[1:]))
        for batch, cosines in self._cosines(words):
            result[batch] = (cosines ** (DEGREE - 1) * cosines) @ projection
        return result

    def nystrom_map(self) -> np.ndarray:
        """Return the projection to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words, np.eye(len(self.words)))
        )
        significant = eigenvalues > 1e-6
        return eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
