"""Tests for license scanning against a brute-force comparison of all passages and templates."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from stockflow.llm.license_templates import TEMPLATES
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.queries import license_matches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_query_plan,
    prose,
    read_texts,
    create_documents_df,
)


def ordered_bigrams(text: str) -> list:
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def bigrams(text: str) -> set:
    return set(ordered_bigrams(text))


TEMPLATE_BIGRAMS = [
    (name, bigrams(variant))
    for name, variants in TEMPLATES.items()
    for variant in variants
]
KNOWN_BIGRAMS = set().union(*(grams for _, grams in TEMPLATE_BIGRAMS))


def bigram_spans(text: str) -> list[set]:
    spans = [set()]
    for is_known, run in groupby(ordered_bigrams(text), KNOWN_BIGRAMS.__contains__):
        if len(run := list(run)) < 4 or is_known:
            spans[-1].update(run)
        else:
            spans.append(set())
    return spans


def reference_license_matches(
    text: str | None, threshold: float
) -> list[tuple[str, float]]:
    separators = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"[.!?][\x20\x09-\x0D]")
    passages = [
        text or "",
        *(part for sep in separators for part in re.split(sep, text or "")),
    ]
    best_scores = {}
    for grams in (*map(bigrams, passages), *bigram_spans(text or "")):
        neg_dice, name = min(
            (-2 * len(grams & s) / (len(grams) + len(s)), name)
            for name, s in TEMPLATE_BIGRAMS
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda entry: (-entry[1], entry[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, rows = random.Random(6), list(EDGE_CASE_ROWS)
    templates = [variant for variants in TEMPLATES.values() for variant in variants]
    for n in range(150):
        words = [
            word for word in rng.choice(templates).split() if rng.random() > n % 3 / 12
        ]
        parts = (prose(n, 12), " ".join(words), prose(-n, n % 5), rng.choice(templates))
        rows.append((n, rng.choice((" ", "\n", "\n\n")).join(parts)))
    actual = scan_licenses(
        create_documents_df(spark, rows), threshold=threshold
    ).collect()
    assert [list(map(tuple, row.licenses)) for row in actual] == [
        reference_license_matches(text, threshold) for _, text in rows
    ]


def test_detects_wrapped_headers_and_distinguishes_similar_licenses(spark):
    header = textwrap.indent(
        textwrap.fill(" ".join(TEMPLATES["GPL-2.0"][1].split()), 50), " * "
    )
    rows = [
        (1, f"/* A made-up tool\n *\n{header}\n */\nint main() {{ return 0; }}"),
        (2, f"{prose(2, 24)} LICENCED under CC BY-NC 4.0! {prose(3)}"),
        (3, "The rights of all were reserved under the license."),
        (4, f"{prose(4, 20_005)} released under the MIT license {prose(5, 6)}"),
        (
            5,
            "\n\n".join(
                [prose(5, 900), *TEMPLATES["BSD-2-Clause"][1].split("."), prose(6)]
            ),
        ),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("licenses", F.lit("old"))
    actual = [
        row[0] for row in scan_licenses(docs_df).select("licenses.license").collect()
    ]
    assert actual == [["GPL-2.0"], ["CC-BY-NC-4.0"], [], ["MIT"], ["BSD-2-Clause"]]


def test_handles_tied_and_empty_custom_templates(spark):
    docs_df = create_documents_df(spark, [(1, "free for all")])
    tied_templates = {
        "b": ["Free for all"],
        "a": ["free, for all!"],
        "unusable": ["free"],
    }
    assert scan_licenses(docs_df, tied_templates).first().licenses == [("a", 1.0)]
    assert scan_licenses(docs_df, {}).first().licenses == []


def test_scans_sample_documents_in_jvm_without_shuffle(spark, small_dir):
    result_df = license_matches(spark, small_dir)
    expected = {
        doc_id: reference_license_matches(text, 0.8)[:1]
        for doc_id, text in read_texts(small_dir)
    }
    assert any(expected.values())
    actual = {
        r.doc_id: [(r.license, r.dice)] if r.license else []
        for r in result_df.collect()
    }
    assert actual == expected
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df))
