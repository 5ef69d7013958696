"""Quality filtering by weak supervision: each rule is a labelling function that votes or abstains.

Text metrics are computed once, using only built-in functions. Documents are then counted by vote
pattern and the label model is fitted to those counts. Filtering uses the model's posterior instead
of requiring every rule to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.expressions import (
    WORD,
    bind,
    find_all_matches,
    shifted_word_arrays,
    text_or_empty,
)
from stockflow.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from stockflow.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Vote patterns are collected to the driver, and there can be up to 3**MAX_RULES of them.
MAX_RULES = 10

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "was"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht"),
    *("le", "la", "les", "de", "des", "et", "un", "une", "du", "en"),
    *("el", "los", "las", "que", "y", "del", "se", "por", "con"),
    *("o", "e", "do", "da", "em", "um", "para", "com"),
)


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates on the text metrics. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return the rule's vote as 1, 0 or -1. Every rule abstains on texts with no words."""
        vote = F.when(F.col("n_words") == 0, ABSTAIN).when(F.expr(self.bad), BAD)
        return vote.when(F.expr(self.good), GOOD).otherwise(ABSTAIN).alias(self.name)


RULES = (
    QualityRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.02 * n_words"
    ),
    QualityRule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words <= 0.1 * n_words",
    ),
    QualityRule(
        "capitals",
        bad="n_upper_words > 0.3 * n_words",
        good="n_upper_words <= 0.1 * n_words",
    ),
    QualityRule(
        "stop_words",
        bad="n_stop_words < 0.08 * n_words",
        good="n_stop_words >= 0.15 * n_words",
    ),
    QualityRule(
        "phrases",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words <= 0.2 * n_words",
    ),
    QualityRule(
        "lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines = 0 AND n_lines > 2",
    ),
    QualityRule(
        "variety",
        bad="n_distinct < 3 * sqrt(n_words)",
        good="n_distinct >= 5 * sqrt(n_words)",
    ),
    QualityRule(
        "sentences",
        bad="n_words > 100 * (n_sentences + 1)",
        good="n_words <= 40 * n_sentences",
    ),
    QualityRule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""
    indexed_trigrams = F.arrays_zip(
        *shifted_word_arrays(words, 3), F.sequence(F.lit(1), F.size(words) - 2)
    )
    sorted_trigrams = F.sort_array(
        indexed_trigrams.cast("array<struct<a: string, b: string, c: string, at: int>>")
    )

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )
        positions = (
            trigram["at"] + offset for trigram in (left, right) for offset in range(3)
        )
        return F.when(is_duplicate, F.array(*positions))

    dup_positions = bind(
        sorted_trigrams,
        lambda arr: F.zip_with(*shifted_word_arrays(arr, 2), get_duplicate_positions),
    )
    count = F.size(F.array_distinct(F.flatten(F.array_compact(dup_positions))))
    return F.when(F.size(words) > 3, count).otherwise(0)


def text_measures() -> Column:
    """Compute the metrics available to rules over the full `text`, as a struct of longs."""
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*STOP_WORDS))
            ),
            "n_odd_words": count_matches(r"[!#-&*+/0-9<=>@\\^_`|~](?<!\p{L}!)\S*"),
            "n_upper_words": count_matches(r"\p{Lu}{2}\S*"),
            "n_sentences": count_matches(r"[.?!](?<![.?!]{2})(?!\S)"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    text_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        find_all_matches(text, WORD),
        lambda words: bind(text_lines, lambda lines: build_metrics(words, lines)),
    )


def fit_rules(metrics: DataFrame, rules: Sequence[QualityRule] = RULES) -> LabelModel:
    """Estimate each rule's accuracy from the votes on all documents in `metrics`."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    pattern_counts = (
        metrics.groupBy(F.struct(*(rule.vote() for rule in rules))).count().collect()
    )
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return `doc_id`, the text metrics, `votes`, `probability`, `base_failed` and `kept` per row.

    A text fails the base checks if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or if more than `MAX_REPEAT_PERCENT` percent of its words are in repeated trigrams. Any
    other text is kept if its probability of good quality is at least 0.5, so ties are kept. Long
    texts are not truncated. Duplicate rows and rows with a null id each produce an output row and
    contribute to the fit. Other input columns are ignored, and empty input returns no rows.
    """
    metrics = documents.select("doc_id", F.inline(F.array(text_measures())))
    metrics = materialize(metrics, "text-measures")
    votes = [rule.vote() for rule in rules]
    probability = fit_rules(metrics, rules).posterior(votes)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return metrics.withColumns(
        {
            "votes": F.struct(*votes),
            "probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= 0.5),
        }
    )
