"""Test text metrics against a Python reference and the label model on votes of known accuracy."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.llm.label_model import fit_label_model
from stockflow.llm.quality_rules import apply_quality_rules
from stockflow.llm.queries import rule_verdicts
from tests.comparison import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    read_rows,
    read_texts,
    create_documents_df,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(8)
    parts = ("a ", "b ", "a\n", "\n", " \n", "é|\r\n", "<#> ", "🙂\t")
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=n))) for n in range(120)),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows).withColumn("n_words", F.lit("old"))
    )
    assert bag(result_df.select("doc_id", *BASE_METRIC_COLUMNS)) == Counter(
        (n, *reference_metrics(t)) for n, t in rows
    )
    assert result_df.filter(
        "base_failed AND kept OR probability NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_sample_documents_match_reference_metrics_and_quality_labels(spark, medium_dir):
    verdicts = {row.doc_id: row for row in rule_verdicts(spark, medium_dir).collect()}
    for doc_id, text in read_texts(medium_dir):
        assert tuple(
            verdicts[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == reference_metrics(text)
    labels = read_rows(medium_dir, "labels")
    labelled = [(verdicts[row["doc_id"]], row["quality"]) for row in labels]
    correct = [
        verdict.kept == quality
        for verdict, quality in labelled
        if not verdict.base_failed
    ]
    assert sum(correct) / len(correct) >= 0.98


def test_document_is_dropped_only_when_multiple_rules_fail(spark):
    rows = [(n, prose(n, 120)) for n in range(30)]
    rows += [
        (30, prose(30, 120) + "\nSee below" * 9),
        (31, prose(31, 120).replace(" ", "$$ | ")),
    ]
    verdicts = {
        row.doc_id: row
        for row in apply_quality_rules(create_documents_df(spark, rows)).collect()
    }
    assert verdicts[30].votes.lines == -1
    assert [doc_id for doc_id, row in verdicts.items() if not row.kept] == [31]


def test_label_model_recovers_accuracies_without_labels():
    rng, counts = random.Random(9), Counter()
    sensitivities = (0.98, 0.9, 0.7, 0.95, 0.85)
    specificities = (0.6, 0.9, 0.8, 0.3, 0.95)
    for _ in range(50_000):
        label, accuracies = (
            (1, sensitivities) if rng.random() < 0.7 else (-1, specificities)
        )
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        sensitivities + specificities, abs=0.02
    )
