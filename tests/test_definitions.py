"""Tests for named queries: documented schemas, empty inputs and January runs."""

from __future__ import annotations

import inspect
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from stockflow.catalog import get_named_queries
from stockflow.definitions import list_definition_names, get_query_sql

QUERIES = get_named_queries()
DEFINED_QUERY_NAMES = [name for name in QUERIES if name in list_definition_names()]
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
# These queries report a run's expected releases, so they return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "release_manifest": 102,
    "fetch_releases": 102,
    "ingest_status": 102,
    "source_summary": 3,
}
DEFAULT_RUNS = {
    name: parameters["run"].default
    for name, query in QUERIES.items()
    if "run" in (parameters := inspect.signature(query).parameters)
}


@pytest.mark.parametrize("name", QUERIES)
def test_schema_matches_docs_on_empty_input(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    docs_match = re.search(
        rf"### `{name}`.*?Columns: (.*?)\.$", QUERY_DOCS, re.DOTALL | re.MULTILINE
    )
    assert result.dtypes == re.findall(r"`(\w+) (\S+)`", docs_match[1])
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", DEFAULT_RUNS)
def test_returns_rows_for_january_run_with_only_23_months(spark, small_dir, name):
    run = replace(DEFAULT_RUNS[name], run_date=date(2024, 1, 31))
    options = {"month": 202308} if name == "cell_lookup" else {}
    assert QUERIES[name](spark, small_dir, run, **options).toArrow().num_rows > 0
