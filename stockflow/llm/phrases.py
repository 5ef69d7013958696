"""Whole-word phrase matching with Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import ahocorasick
import numpy as np

# Each state uses about 80 bytes, so this limit keeps an automaton below 200 MB.
MAX_AUTOMATON_STATES = 2_000_000


def join_and_pad_words(words: Sequence[bytes]) -> str:
    """Join words with spaces, pad both ends with a space and decode as one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def compile_automata(
    phrases: Iterable[tuple[str, Any]], max_states: int = MAX_AUTOMATON_STATES
) -> Iterator[ahocorasick.Automaton]:
    """Compile space-padded phrases, starting a new automaton whenever one reaches `max_states`.

    Each match returns the phrase's length and its set of tags.
    """
    automaton = ahocorasick.Automaton()
    remaining_states = max_states
    for phrase, tag in phrases:
        if phrase in automaton:
            automaton.get(phrase)[1].add(tag)
            continue
        if remaining_states <= 0:
            automaton.make_automaton()
            yield automaton
            automaton = ahocorasick.Automaton()
            remaining_states = max_states
        automaton.add_word(phrase, (len(phrase), {tag}))
        remaining_states -= len(phrase)
    if len(automaton):
        automaton.make_automaton()
        yield automaton


def matches_to_word_ranges(text: str, matches: Sequence[tuple[int, int]]) -> np.ndarray:
    """Convert (last character index, length) matches in space-padded text to merged word ranges."""
    spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == ord(" "))
    last_index, length = np.array(matches).T
    return merged(
        spaces.searchsorted(np.column_stack([last_index - length + 1, last_index]))
    )


def merged(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent [start, end) ranges."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=ranges.max() + 1) for bounds in ranges.T
    )
    return find_true_runs(np.cumsum(start_counts - end_counts) > 0)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one [start, end) row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def word_to_byte_ranges(normalised_text: bytes, word_ranges: np.ndarray) -> np.ndarray:
    """Convert word ranges to byte ranges in a text with each separator replaced by a space."""
    word_spans = find_true_runs(np.frombuffer(normalised_text, np.uint8) != ord(" "))
    return np.column_stack(
        [word_spans[word_ranges[:, 0], 0], word_spans[word_ranges[:, 1] - 1, 1]]
    )


def byte_ranges_to_char_spans(text: bytes, ranges: np.ndarray) -> list[tuple[int, int]]:
    """Convert byte ranges in UTF-8 text to code point ranges."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return list(map(tuple, (ranges - continuations.searchsorted(ranges)).tolist()))
