"""Test substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.llm.substrings import (
    strip_repeated_passages,
    assign_shards,
    drop_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_query_plan,
    prose,
    create_documents_df,
    split_words,
)


def reference_substring_dedup(rows, ngram_size: int) -> Counter:
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, text in rows:
        ngrams = extract_ngrams(text) if doc_id is not None else ()
        starts = [n for n, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id]
        removed_positions = {n + offset for n in starts for offset in range(ngram_size)}
        remaining_words = tuple(
            word
            for n, word in enumerate(split_words(text))
            if n not in removed_positions
        )
        results[
            doc_id, len(split_words(text)), len(removed_positions), remaining_words
        ] += 1
    return results


def collect_dedup_results(df) -> Counter:
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )


def generate_overlapping_texts(seed: int, vocab_size: int) -> list[tuple[int, str]]:
    """Generate texts with random IDs by mixing slices of earlier texts with random words."""
    rng, documents = random.Random(seed), []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(documents) if documents and rng.random() < 0.7 else []
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(1, 150)]
            words += [
                f"é{rng.randrange(vocab_size)}" for _ in range(rng.choice((0, 1, 30)))
            ]
        documents.append(words)
    return [
        (rng.randrange(400), rng.choice((" ", "\n", " \t")).join(doc_words))
        for doc_words in documents
    ]


@pytest.mark.parametrize(
    "length, vocabulary, shard_bytes, states",
    [
        (13, 500, 1 << 20, 10**6),
        (13, 2, 2000, 500),
        (4, 6, 300, 10**6),
        (1, 9000, 5000, 200),
    ],
)
def test_overlapping_texts_match_brute_force_regardless_of_sharding(
    spark, length, vocabulary, shard_bytes, states
):
    rows = generate_overlapping_texts(length, vocabulary)
    result_df = strip_repeated_passages(
        create_documents_df(spark, rows), length, shard_bytes, states
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(rows, length)


def test_edge_cases_match_brute_force_and_texts_are_shuffled_once(spark):
    rows = [*EDGE_CASE_ROWS, (950, "la " * 20), (951, prose(907, 9_000) + " end")]
    result_df = strip_repeated_passages(create_documents_df(spark, rows))
    assert collect_dedup_results(result_df) == reference_substring_dedup(rows, 13)
    assert get_query_plan(result_df).count("LocalTableScan") == 1


def test_spans_use_original_offsets_and_remaining_text_keeps_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "né  x\na b\tc y\n\nz a b c\n"),
        (3, " untouched\n"),
        (4, None),
    ]
    df = create_documents_df(spark, rows).withColumns(
        {"n_words": F.lit("old"), "shard": F.lit("mine")}
    )
    results = {row.doc_id: row for row in strip_repeated_passages(df, 3).collect()}
    assert [results[n].text for n in (1, 2, 3, 4)] == [
        "a b c",
        "né  x\ny\n\nz",
        " untouched\n",
        None,
    ]
    assert [rows[1][1][start:end] for start, end in results[2].removed_spans] == [
        "a b\tc",
        "a b c",
    ]
    assert (results[2].n_words, results[2].shard) == (10, "mine")


def test_drops_fully_duplicated_documents_and_updates_lengths(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "a b c déjà"), (4, "")]
    df = create_documents_df(spark, rows).withColumns(
        {"size": F.lit(99), "result": F.lit("mine")}
    )
    deduped_df = drop_repeated_passages(df, 3, length_column="size")
    assert deduped_df.dtypes == df.dtypes
    expected = [(1, "a b c", 99), (3, "déjà", 4), (4, "", 99)]
    assert sorted(row[:3] for row in deduped_df.collect()) == expected


def test_sharding_colocates_small_duplicate_groups_and_splits_skewed_groups(spark):
    rows = [(n, prose(0 if n % 3 == 0 else n // 3 + 1)) for n in range(1500)]
    sharded_df, _ = assign_shards(create_documents_df(spark, rows), shard_bytes=20_000)
    assignments = sharded_df.select("shard", "text").collect()
    shards_per_text = Counter(text for _, text in set(assignments))
    assert shards_per_text.pop(prose(0)) > 20 and set(shards_per_text.values()) == {1}
    assert max(Counter(shard for shard, _ in assignments).values()) < len(rows) / 12
