"""Held-out accuracy and component tests for the quality, toxicity and language classifiers."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import quality_network, queries, string_kernel
from stockflow.llm.language import (
    LANGUAGE_FAMILIES,
    identify_languages,
    train_language_model,
)
from stockflow.llm.quality_network import (
    QualityNetwork,
    split_into_chunks,
    score_quality,
    train_network,
)
from stockflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from stockflow.llm.training import Example, SampleLimits, collect_labelled_sample
from tests.comparison import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    read_rows,
    read_texts,
    create_documents_df,
    write_corpus,
)

# Placeholder insults for the toxicity tests.
INSULTS = ("dunderhead", "nitwit", "clodhopper")


def fold_index(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query, table, label, column, fold",
    [
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2)),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0)),
        (queries.document_languages, "documents", "lang", "lang_pred", (4, 2)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, table, label, column, fold
):
    preds = {row.doc_id: row for row in query(spark, medium_dir).collect()}
    assert all(
        row.held_out == (fold_index(n, fold[0]) == fold[1]) for n, row in preds.items()
    )
    tables = {name: read_rows(medium_dir, name) for name in ("documents", "labels")}
    held_out = [row for row in tables[table] if preds[row["doc_id"]].held_out]
    for value in {row[label] for row in held_out}:
        correct = [
            preds[row["doc_id"]][column] == value
            for row in held_out
            if row[label] == value
        ]
        assert np.mean(correct) >= 0.94

    for row in held_out:
        row[label] = "xx" if label == "lang" else 1 - row[label]
    tables["documents"].reverse()
    relabelled_dir = write_corpus(tmp_path, **tables)
    assert bag(query(spark, relabelled_dir)) == Counter(map(tuple, preds.values()))


def test_samples_are_balanced_and_bounded_regardless_of_partitioning(spark):
    rows = [(n, f"{n:010}", "rare" if n < 30 else "common") for n in range(2000)]
    rows += [
        (None, "no id", "rare"),
        (2000, "no label", None),
        (5, "later text", "rare"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    sample = collect_labelled_sample(docs_df, docs_df, "kind", SampleLimits(rows=100))
    assert Counter(label for _, label in sample) == {"rare": 30, "common": 70}
    assert all(text.isdigit() for text, _ in sample)
    shuffled_df = docs_df.repartition(3)
    assert (
        collect_labelled_sample(
            shuffled_df, shuffled_df, "kind", SampleLimits(100, 205)
        )
        == sample[:20]
    )


@pytest.mark.parametrize("length", [0, 5, 191, 192, 193, 368, 369, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    width = quality_network.FILTER_BYTES
    rows = [row.tobytes() for row in split_into_chunks(text)]
    assert all(
        any(text[n : n + width] in row for row in rows)
        for n in range(length - width + 1)
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in train_network([], 0, 0))
    )
    batch = rng.integers(0, 256, (3, 2, quality_network.CHUNK_BYTES), np.uint8)
    targets = np.array([1.0, 0.0, 1.0])

    def loss(model: QualityNetwork) -> float:
        pooled = model.convolve(batch.reshape(6, -1)).max(axis=0)
        probs = model.combine(model.describe(pooled).reshape(3, 2, -1))
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for name, grad in network.gradient(batch, targets)._asdict().items():
        delta = rng.normal(0, 1e-8, grad.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_trailing_noise_lowers_quality_score(spark):
    def noisy_text(seed):
        return prose(seed).replace(" ", "## ")

    examples = [
        Example((prose if n % 2 else noisy_text)(n).encode(), n % 2) for n in range(40)
    ]
    rows = [
        (1, prose(50, 500)),
        (2, prose(50, 500) + noisy_text(51) * 40),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, rows).withColumn("score", F.lit("old"))
    scored_df = score_quality(docs_df, train_network(examples, 80, 0))
    scores = [row.score for row in scored_df.collect()]
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_string_kernel_matches_its_definition():
    def features(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if max(j - i, k - j) - 1 <= string_kernel.MAX_GAP:
                weights[padded[i], padded[j], padded[k]] += string_kernel.DECAY ** (
                    k - i - 2
                )
        norm = sqrt(sum(weight**2 for weight in weights.values()))
        return {key: weight / norm for key, weight in weights.items()}

    def kernel(left, right):
        cosine = sum(
            weight * features(right).get(key, 0)
            for key, weight in features(left).items()
        )
        return cosine**string_kernel.DEGREE

    landmarks = ["nitwit", "banana", "é"]
    words = ["nixtwit", "ananas", "a", "é", "aaaaaa", "漢字"]
    index = string_kernel.LandmarkIndex(landmarks)
    expected = [[kernel(word, landmark) for landmark in landmarks] for word in words]
    np.testing.assert_allclose(index.kernel(words, np.eye(3)), expected)
    word_vecs, landmark_vecs = (
        index.kernel(terms, index.nystrom_map()) for terms in (words, landmarks)
    )
    np.testing.assert_allclose(word_vecs @ landmark_vecs.T, expected, atol=1e-12)


@pytest.fixture(scope="module")
def insult_model():
    examples = [Example(prose(n, 10).encode(), 0) for n in range(400)]
    examples += [
        Example(f"{prose(-n, 6)} {INSULTS[n % 3]}".encode(), 1) for n in range(90)
    ]
    return train_toxicity_model(examples, landmarks=32)


@pytest.mark.parametrize(
    "spelling",
    [
        "NITWIT!",
        "nit-wit",
        "n.i.t.w.i.t",
        "n i t w i t",
        "n. i. t. w. i. t",
        "ni tw it",
        "nit\u200bwit",
        "n1tw1t",
        "dunderrhead",
        "clodxhopper",
        "duxnderheqad",
    ],
)
def test_detects_obfuscated_insults(insult_model, spelling):
    clean, toxic = (
        f"{prose(500, 5)} {word} mozo".encode() for word in ("kera", spelling)
    )
    assert insult_model.probabilities([clean, toxic]).round().tolist() == [0, 1]


def test_word_fragments_are_not_joined_across_documents(insult_model):
    assert insult_model.probabilities([b"kera nit", b"wit mozo"]).round().tolist() == [
        0,
        0,
    ]


def test_detects_toxic_sample_documents_after_obfuscation(spark, medium_dir):
    model = queries.fit_default_toxicity_model(spark, medium_dir)
    insult_re = re.compile("|".join(model.machine.landmarks.words[:10]))
    toxic = [
        text for _, text in read_texts(medium_dir) if len(insult_re.findall(text)) > 1
    ]
    for filler in (" ", "x", "*", ". "):
        obfuscated = [
            insult_re.sub(lambda m: m[0][:2] + filler + m[0][2:], text)
            for text in toxic
        ]
        assert (
            model.probabilities(list(map(str.encode, obfuscated))).round().mean()
            >= 0.95
        )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, insult_model):
    rows = [(1, prose(1, 20_000) + " nitwit"), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows).withColumn("score", F.lit("mine"))
    assert bag(
        score_toxicity(docs_df, insult_model).filter("score > 0.5").select("doc_id")
    ) == {(1,): 1}
    assert bag(drop_toxic(docs_df, insult_model)) == Counter(
        (*row, "mine") for row in EDGE_CASE_ROWS
    )


def test_distinguishes_languages_within_and_between_families(spark):
    # Synthetic languages; the two in the same family differ by a single syllable.
    syllables_by_lang = {
        "es": ("ca", "do", "ra", "ción"),
        "pt": ("ca", "do", "ra", "ção"),
        "de": ("sch", "ung", "keit"),
        "zz": ("ку", "ми", "ро"),
    }
    examples = [
        Example(prose(n, 40, syllables).encode(), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(20)
    ]
    model = train_language_model(examples, LANGUAGE_FAMILIES)
    assert {
        family: classifier.classes for family, classifier in model.within.items()
    } == {
        "germanic": ("de",),
        "romance": ("es", "pt"),
        "zz": ("zz",),
    }
    rows = [
        *enumerate(prose(99, 15, s) for s in syllables_by_lang.values()),
        *EDGE_CASE_ROWS,
    ]
    preds = identify_languages(
        create_documents_df(spark, rows).withColumn("family", F.lit(0)), model
    ).collect()
    assert [row.lang_pred for row in preds[:4]] == list(syllables_by_lang)
    for row in preds:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1
