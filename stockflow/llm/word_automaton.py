"""An Aho-Corasick automaton over word ids, stored in a few flat arrays.

A state takes 16 bytes, so the overlapping windows of a million words fit into one automaton that
can be broadcast. A character-level automaton would need gigabytes.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stockflow.llm.arrays import offsets

# The id of out-of-vocabulary words, which occur in no phrase.
UNKNOWN = -1

_ROOT = 0
_LANE_WORDS = 128


class WordAutomaton(NamedTuple):
    """A word-level automaton. States are numbered breadth-first, which also sorts them by edge.

    Attributes:
        edges: Each state's parent and incoming word id, packed into one integer.
        fallback: Failure links: the state of the longest proper suffix that is a phrase prefix.
        ending: Output links: the state of the longest suffix that is a whole phrase, or the root.
        levels: The first state at each depth, followed by the total number of states.
    """

    edges: np.ndarray
    fallback: np.ndarray
    ending: np.ndarray
    levels: np.ndarray

    @classmethod
    def compile(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[WordAutomaton, np.ndarray]:
        """Compile phrases given as slices of `words`; also return each phrase's terminal state."""
        levels = [np.array([-1])]
        phrase_states = np.full(len(starts), _ROOT)
        for depth in range(lengths.max(initial=1)):
            active = lengths > depth
            edges = phrase_states[active] << 32 | words[starts[active] + depth]
            level, inverse = np.unique(edges, return_inverse=True)
            phrase_states[active] = sum(map(len, levels)) + inverse
            levels.append(level)

        edges = np.concatenate(levels)
        failure_links, output_links = np.full((2, len(edges)), _ROOT, np.int32)
        output_links[phrase_states] = phrase_states
        automaton = cls(
            edges, failure_links, output_links, offsets(list(map(len, levels)))
        )
        for level in (slice(*bounds) for bounds in pairwise(automaton.levels[2:])):
            parents, last_words = np.divmod(edges[level], 1 << 32)
            failure_links[level] = automaton.step(failure_links[parents], last_words)
            output_links[level] = np.maximum(
                output_links[level], output_links[failure_links[level]]
            )
        return automaton, phrase_states

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state on its word, following failure links until an edge matches."""
        next_states = np.full(len(states), _ROOT, np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | words[pending]
            candidates = self.edges.searchsorted(edge_keys, side="right") - 1
            matched = self.edges[candidates] == edge_keys
            next_states[pending[matched]] = candidates[matched]
            retry = ~matched & (states != _ROOT)
            pending = pending[retry]
            states = self.fallback[states[retry]]
        return next_states

    def read(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends on no more words than the longest phrase has. The input is therefore split
        into lanes that overlap enough to give that context, and each step is vectorised across lanes.
        """
        overlap = len(self.levels) - 3
        padded = np.pad(words, (overlap, _LANE_WORDS), constant_values=UNKNOWN)
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        states = [np.full(len(lanes), _ROOT, np.int32)]
        for column in np.ascontiguousarray(lanes.T):
            states.append(self.step(states[-1], column))
        return np.array(states[-_LANE_WORDS:]).T.ravel()[: len(words)]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return a (start, end, state) row for every phrase occurrence, sorted by end."""
        ends = np.arange(1, len(words) + 1)
        states = self.ending[self.read(words)]
        matches = []
        while not matches or len(ends):
            ends = ends[states != _ROOT]
            states = states[states != _ROOT]
            lengths = self.levels.searchsorted(states, side="right") - 1
            matches.append(np.column_stack([ends - lengths, ends, states]))
            # Shorter phrases may end at the same word.
            states = self.ending[self.fallback[states]]
        occurrences = np.concatenate(matches)
        return occurrences[np.argsort(occurrences[:, 1], kind="stable")]
