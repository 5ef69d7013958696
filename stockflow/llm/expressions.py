"""Text-processing column expressions that run entirely in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def shifted_word_arrays(words: Column, window_size: int) -> list[Column]:
    """Return `window_size` parallel arrays, where array i holds word i of every sliding window."""
    num_windows = F.greatest(F.size(words) - (window_size - 1), F.lit(0))
    return [F.slice(words, offset + 1, num_windows) for offset in range(window_size)]
