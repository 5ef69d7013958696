"""Shared tokenizer fixtures for the encoding tests."""

from __future__ import annotations

import pytest

from stockflow.llm.queries import load_default_tokenizer
from tests.llm.corpus import reference_encoder


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="session")
def expected_ids():
    return reference_encoder()
