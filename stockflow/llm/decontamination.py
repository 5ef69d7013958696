"""Detect passages from benchmark questions and answers in training documents.

The benchmark's sliding word windows are compiled into an Aho-Corasick automaton, which scans each
normalised text once. Matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count, pairwise, repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import phrases
from stockflow.llm.arrays import offsets, concat_ranges
from stockflow.llm.blocks import map_blocks, unique_column_name, with_struct_fields
from stockflow.llm.word_automaton import UNKNOWN, WordAutomaton
from stockflow.workspace import materialize

WINDOW_WORDS = 10
# This many states use 160 MB, enough for the ten-word windows of a million words.
MAX_AUTOMATON_STATES = 10_000_000

_RANGES_TYPE = "array<struct<start: long, end: long>>"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# The item id and words of a question or an answer.
_BenchmarkItem = tuple[Any, list[bytes]]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class _BenchmarkIndex(NamedTuple):
    """Plain-value index of a batch of items: word ids, automaton and window-to-item mapping."""

    item_ids: list
    numbers: dict[bytes, int]
    automaton: tuple
    windows: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: Sequence[_BenchmarkItem], window_words: int) -> _BenchmarkIndex:
        vocabulary = defaultdict(count().__next__)
        all_words = chain.from_iterable(words for _, words in items)
        word_ids = np.fromiter(map(vocabulary.__getitem__, all_words), np.int32)
        word_counts = np.array([len(words) for _, words in items], np.int64)
        window_lengths = np.minimum(word_counts, window_words)
        item_indices = np.repeat(
            np.arange(len(items)), word_counts - window_lengths + 1
        )
        starts = concat_ranges(
            offsets(word_counts)[:-1], word_counts - window_lengths + 1
        )
        automaton, windows = WordAutomaton.compile(
            word_ids, starts, window_lengths[item_indices]
        )
        item_ids = [item_id for item_id, _ in items]
        order = np.argsort(windows)
        return cls(
            item_ids,
            dict(vocabulary),
            tuple(automaton),
            windows[order],
            item_indices[order],
        )

    def search(self, texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray, set]]:
        """Yield the word count, matched word ranges and matched item ids for each text."""
        # Append an unknown word as a sentinel so matches cannot cross text boundaries.
        encoded = [
            np.fromiter(
                map(self.numbers.get, (*_words(text), None), repeat(UNKNOWN)), np.int32
            )
            for text in texts
        ]
        starts = offsets(list(map(len, encoded)))
        all_matches = WordAutomaton(*self.automaton).find(np.concatenate(encoded))
        for word_ids, start, bounds in zip(
            encoded, starts, pairwise(all_matches[:, 1].searchsorted(starts))
        ):
            matches = all_matches[slice(*bounds)]
            item_ids = self._items_with(matches[:, 2]) if len(matches) else set()
            yield len(word_ids) - 1, matches[:, :2] - start, item_ids

    def _items_with(self, windows: np.ndarray) -> set:
        starts, ends = (
            self.windows.searchsorted(np.unique(windows) + step) for step in (0, 1)
        )
        item_indices = np.unique(self.owners[concat_ranges(starts, ends - starts)])
        return {self.item_ids[item_index] for item_index in item_indices}


def _batch_items(
    items: Iterable[_BenchmarkItem], max_words: int
) -> Iterator[list[_BenchmarkItem]]:
    batch, remaining_words = [], max_words
    for item in items:
        if batch and len(item[1]) > remaining_words:
            yield batch
            batch, remaining_words = [], max_words
        batch.append(item)
        remaining_words -= len(item[1])
    yield batch


class Benchmark:
    """Benchmark items to search for, given as `item_id` and one or more text columns.

    Each text, such as a question or its answer, is split into windows separately. A text shorter
    than `window_words` forms a single window, and a text with no words is skipped. Automata are
    broadcast, so `automaton_states` limits their size. Items that don't fit go into additional
    automata, each requiring another pass over the documents.
    """

    def __init__(
        self,
        items: DataFrame,
        text_columns: Sequence[str] = ("text",),
        window_words: int = WINDOW_WORDS,
        automaton_states: int = MAX_AUTOMATON_STATES,
    ):
        if window_words < 1:
            raise ValueError("a window has at least one word")
        columns = F.array(
            *(F.col(name).cast("string").cast("binary") for name in text_columns)
        )
        texts = items.select(
            "item_id", F.explode(F.array_compact(columns))
        ).toLocalIterator()
        tokenized = (
            (item_id, words)
            for item_id, text in texts
            if (words := _words(bytes(text)))
        )
        self.indexes = [
            items.sparkSession.sparkContext.broadcast(
                tuple(_BenchmarkIndex.of(batch, window_words))
            )
            for batch in _batch_items(tokenized, automaton_states // window_words)
        ]
        self.fields = (
            f"n_words long, n_hit long, item_ids array<{dict(items.dtypes)['item_id']}>, "
            f"hit_words {_RANGES_TYPE}, hit_spans {_RANGES_TYPE}"
        )


def _scan_texts(
    index: Broadcast, texts: Sequence[bytes], earlier: pa.Array
) -> Iterator[tuple]:
    """Scan each text with one automaton and merge its hits with those from `earlier` passes."""
    results = zip(
        texts, _BenchmarkIndex(*index.value).search(texts), earlier.to_pylist()
    )
    for text, (n_words, matches, item_ids), previous in results:
        if previous and previous["n_hit"]:
            matches = np.vstack(
                [matches, [tuple(hit.values()) for hit in previous["hit_words"]]]
            )
            item_ids.update(previous["item_ids"])
        if not len(matches):
            yield n_words, 0, [], [], []
            continue
        hit_words = phrases.merged(matches)
        spans = phrases.byte_ranges_to_char_spans(
            text,
            phrases.word_to_byte_ranges(
                text.translate(_NORMALISATION_TABLE), hit_words
            ),
        )
        yield n_words, np.diff(hit_words).sum(), sorted(item_ids - {None}), list(
            map(tuple, hit_words)
        ), spans


def _with_hits(
    documents: DataFrame, benchmark: Benchmark, hits_column: str
) -> DataFrame:
    scanned = documents.withColumn(
        hits_column, F.lit(None).cast(f"struct<{benchmark.fields}>")
    )
    for pass_number, index in enumerate(benchmark.indexes):
        # Force a stage boundary so that a task never holds more than one automaton.
        scanned = materialize(scanned, "screened") if pass_number else scanned
        hits = map_blocks(
            partial(_scan_texts, index), benchmark.fields, F.col(hits_column)
        )
        scanned = scanned.withColumn(hits_column, hits)
    return scanned


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `hit_words` and `hit_spans`, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; null and
    empty texts have none. Every word within a matched window counts as a hit. `hit_words` holds
    word index ranges and `hit_spans` the corresponding code point ranges in the original text, both
    zero-based and half-open. `item_ids` is deduplicated; items with a null id still produce hits
    but are not listed.

    Returns one row per input row, including long texts and duplicates. Existing columns with the
    output names are overwritten; all others are preserved, including nulls. An empty benchmark
    produces no hits.
    """
    hits_column = unique_column_name(documents)
    scanned = _with_hits(documents, benchmark, hits_column)
    return with_struct_fields(scanned, F.col(hits_column), benchmark.fields).drop(
        hits_column
    )


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving all columns unchanged."""
    hits_column = unique_column_name(documents)
    return (
        _with_hits(documents, benchmark, hits_column)
        .filter(F.col(hits_column)["n_hit"] == 0)
        .drop(hits_column)
    )
