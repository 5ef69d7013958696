"""Tests for benchmark decontamination against brute-force n-gram search, using synthetic items."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from stockflow.llm.word_automaton import UNKNOWN, WordAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, prose, create_documents_df


def reference_ngram_hits(text, items, ngram_size: int) -> tuple:
    def tokenize(value):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(value)) for item_id, value in items):
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[n : n + size]) for n in range(len(item) - size + 1) if size
        }
        for n in (n for n in range(len(words)) if tuple(words[n : n + size]) in ngrams):
            hit_positions.update(range(n, n + size))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(matched_ids - {None}))


@pytest.mark.parametrize("states", [10**6, 60])
def test_matches_brute_force_with_single_or_multiple_automata(spark, states):
    rng = random.Random(2)

    def random_text(count):
        parts = ("a ", "B,", "ab\n", "É-", "é ", "7_", "c")
        return "".join(rng.choices(parts, k=count))

    items = [(n % 7, random_text(rng.randint(3, 12))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "LA la"),
        (None, prose(909, 8)),
        (23, "X"),
        (23, "X"),
    ]
    rows = [*EDGE_CASE_ROWS, *((n, random_text(80)) for n in range(40))]
    items_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(
        create_documents_df(spark, rows), Benchmark(items_df, ["text"], 4, states)
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result_df.collect()
    ) == Counter(
        (doc_id, *reference_ngram_hits(text, items, 4)) for doc_id, text in rows
    )


def test_finds_questions_and_answers_at_original_offsets(spark):
    items_df = spark.createDataFrame(
        [("q1", "Which river crosses Évora?", "none at all")],
        ["item_id", "question", "answer"],
    )
    text = "¿Qué? WHICH  river, crosses\nÉvora -- hm: None at all!"
    docs_df = create_documents_df(spark, [(1, text), (2, "crosses Évora none at")])
    docs_df = docs_df.withColumn("n_hit", F.lit("mine"))
    benchmark = Benchmark(items_df, ["question", "answer"])
    row = find_contamination(docs_df, benchmark).filter("doc_id = 1").first()
    matches = [text[start:end] for start, end in row.hit_spans]
    assert matches == ["WHICH  river, crosses\nÉvora", "None at all"]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])
    assert drop_contaminated(docs_df, benchmark).drop("text").collect() == [(2, "mine")]


def test_automaton_finds_nested_and_overlapping_phrases_across_lanes():
    rng = np.random.default_rng(0)
    source = rng.integers(3, size=200)
    text = rng.integers(UNKNOWN, 3, size=1000)
    text[120:320] = source
    starts = rng.integers(180, size=60)
    lengths = rng.integers(1, 20, size=60)
    automaton, states = WordAutomaton.compile(source, starts, lengths)
    expected = {
        (pos, pos + length, state)
        for start, length, state in zip(starts, lengths, states)
        for pos in range(len(text))
        if np.array_equal(text[pos : pos + length], source[start : start + length])
    }
    assert sorted(map(tuple, automaton.find(text))) == sorted(expected)


def test_benchmark_automaton_is_sharded_only_when_too_large_to_broadcast(spark):
    items_df = spark.createDataFrame(
        [(n, prose(n, 100)) for n in range(2000)], ["item_id", "text"]
    )
    assert len(Benchmark(items_df).indexes) == 1
    shards = Benchmark(items_df, automaton_states=500_000).indexes
    assert len(shards) == 4
    assert all(
        len(edges) <= 500_000
        for _, _, (edges, *_), *_ in (shard.value for shard in shards)
    )
