"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockflow.llm.token_counts import EDITS_TYPE, TokenTree, apply_edits, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, prose, create_documents_df

# Fragments that merge or split pre-tokens when concatenated.
SNIPPETS = (
    "'",
    "r",
    "e",
    "'l",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "ab",
    "7",
    ".",
    "é",
    "🙂",
    " the",
)
# A letter added after the Unicode version used for pre-tokenization.
SNIPPETS += (chr(0x88F),)


def spliced(text: str, edits) -> str:
    for start, length, replacement in edits:
        start = max(start, 0)
        text = text[:start] + replacement + text[start + max(length, 0) :]
    return text


def test_counts_tokens_for_edge_cases(spark, tokenizer, expected_ids):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "n_tokens", F.lit("old")
    )
    rows = count_tokens(docs_df, tokenizer).collect()
    assert [row.n_tokens for row in rows] == [
        len(expected_ids(text)) for _, text in EDGE_CASE_ROWS
    ]


def test_three_batches_of_random_edits_match_full_recount(
    spark, tokenizer, expected_ids
):
    rng = random.Random(4)

    def generate_text(sizes):
        return "".join(rng.choices(SNIPPETS, k=rng.choice(sizes)))

    def generate_edits():
        lengths = (-1, 0, 1, 2, 40, 999)
        return [
            (rng.randint(-3, 300), rng.choice(lengths), generate_text((0, 1, 2, 150)))
            for _ in range(rng.randint(0, 6))
        ]

    rows = [
        (generate_text((0, 3, 200, 400)), *(generate_edits() for _ in "abc"))
        for _ in range(1500)
    ]
    df = spark.createDataFrame(
        rows, f"text string, a {EDITS_TYPE}, b {EDITS_TYPE}, c {EDITS_TYPE}"
    )
    df = count_tokens(df.coalesce(2), tokenizer)
    for edits_column in "abc":
        df = apply_edits(df, tokenizer, edits_column)
    for (text, a, b, c), row in zip(rows, df.collect(), strict=True):
        expected = spliced(text, a + b + c)
        assert (row.text, row.n_tokens) == (expected, len(expected_ids(expected)))
        tree = TokenTree.from_bytes(row.token_tree)
        assert tree.characters[tree.first_leaf :].sum() == len(expected)


def test_small_edits_to_long_text_are_reencoded_incrementally(
    spark, tokenizer, expected_ids
):
    text = prose(1, 20_000)
    edits = [(50_000, 3, "changed"), (10**6, 0, " end")]
    df = spark.createDataFrame([(text, edits)], f"text string, edits {EDITS_TYPE}")
    row = apply_edits(count_tokens(df.coalesce(1), tokenizer), tokenizer).first()
    assert row.n_tokens == len(expected_ids(spliced(text, edits)))
    assert 0 < row.n_reencoded < 400


def test_null_edits_are_ignored_and_missing_tree_is_rebuilt(spark, tokenizer):
    rows = [
        ("one two", None),
        ("one two", [None, (None, 3, "x"), (3, None, None)]),
        (None, [(5, 5, "one two")]),
    ]
    df = spark.createDataFrame(rows, f"text string, edits {EDITS_TYPE}").coalesce(1)
    counted_df = count_tokens(df, tokenizer)
    for input_df in (
        counted_df,
        counted_df.withColumn("token_tree", F.lit(None).cast("binary")),
    ):
        edited_df = apply_edits(input_df, tokenizer).select("text", "n_tokens")
        assert edited_df.collect() == [("one two", 2)] * 3
