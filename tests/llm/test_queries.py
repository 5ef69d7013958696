"""Test the named corpus queries and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.definitions import get_query_sql
from stockflow.llm import queries
from stockflow.workspace import materialize
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_ROWS, query_duckdb, prose, write_corpus

QUERIES = [
    queries.quality_scores,
    queries.license_matches,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.document_languages,
    queries.token_round_trip,
]
PASSAGE, ITEM = prose(700, 60), prose(701, 20)
# One test case per filtering stage. The toxic example is synthetic.
INJECTED_ROWS = [
    (800, f"{prose(800)} nitwit {prose(810)}"),
    (801, prose(1).upper()),
    (802, f"{PASSAGE}\n{prose(802)}"),
    (803, f"{prose(803)}\n{PASSAGE}"),
    (804, f"{prose(804)} {ITEM}"),
]
LABELLED_ROWS = [(n, prose(n) + " nitwit" * (n % 4 == 0)) for n in range(80)]
ROWS = [*LABELLED_ROWS, *INJECTED_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    languages = ("en", "de", None)
    documents = [
        dict(
            doc_id=doc_id,
            text=text,
            lang=languages[n % 3],
            n_chars=text and len(text) or None,
        )
        for n, (doc_id, text) in enumerate(ROWS)
    ]
    labels = [
        dict(doc_id=n, quality=n % 2, toxic=int(n % 4 == 0)) for n, _ in LABELLED_ROWS
    ]
    labels += [
        labels[0],
        dict(doc_id=None, quality=1, toxic=1),
        dict(doc_id=900),
        dict(doc_id=-5),
    ]
    benchmark = [dict(item_id=1, text=ITEM), dict(item_id=None, text=None)]
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        corpus_dir, documents=documents, labels=labels, benchmark=benchmark
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.repeated_passages]
)
def test_matches_sql_on_sample_tables(spark, medium_dir, query):
    expected = query_duckdb(get_query_sql(query.__name__), medium_dir)
    assert_same_table(query(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_document_on_edge_case_and_empty_tables(
    spark, odd_corpus, tmp_path, query
):
    edge_case_df = query(spark, odd_corpus)
    empty_df = query(spark, write_corpus(tmp_path))
    assert Counter(row.doc_id for row in edge_case_df.collect()) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, odd_corpus, expected_ids
):
    names = (
        "score",
        "fingerprint",
        "n_words",
        "n_hit",
        "Row",
        "family",
        "key",
        "a.b",
        "_" * 12,
    )
    conflicting_columns = dict.fromkeys(names, F.lit("mine")) | {
        "parts": F.lit(None).cast("map<int, int>")
    }
    docs_df = queries.read_corpus_table(spark, odd_corpus, "documents").withColumns(
        conflicting_columns
    )
    input_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, odd_corpus), "stage"
        )
        id_counts = [
            Counter(row.doc_id for row in df.collect()) for df in (previous_df, docs_df)
        ]
        dropped_ids.append(id_counts[0] - id_counts[1])
    assert dropped_ids == [
        Counter([*range(0, 80, 4), 800]),
        Counter([801, 901, 902, 909, None, None, 2**63 - 1]),
        Counter(),
        Counter([804]),
        Counter(),
    ]
    encoded = {row.doc_id: row for row in docs_df.collect()}
    assert encoded[803].token_ids == expected_ids(prose(803))
    assert encoded[803].n_chars == len(prose(803))
    assert encoded[802].token_ids == expected_ids(dict(INJECTED_ROWS)[802])
    assert all(row.round_trip and row.score == "mine" for row in encoded.values())


def test_pipeline_runs_end_to_end_on_sample_and_empty_tables(
    spark, small_dir, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, small_dir)
    assert 120 < encoded_df.filter("round_trip").count() == encoded_df.count() < 190
    empty_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert empty_df.collect() == [] and empty_df.dtypes == encoded_df.dtypes
