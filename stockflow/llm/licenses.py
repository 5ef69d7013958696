"""Detect licences by comparing passages to templates using the Dice coefficient of word bigrams.

For sets A and B, the coefficient is 2 * |intersection(A, B)| / (|A| + |B|). To reach a threshold t,
both the smaller set and the intersection must be at least t / (2 - t) times the size of the larger
set. This bound prunes templates first per document and then per passage, with no false negatives.

The scan is a single column expression that runs in the JVM, in the read stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.expressions import (
    bind,
    nested_literal,
    find_all_matches,
    shifted_word_arrays,
    text_or_empty,
)
from stockflow.llm.license_templates import TEMPLATES

DICE_THRESHOLD = 0.8
MAX_TEMPLATE_CHARACTERS = 1 << 20

# Paragraph, line and sentence delimiters. A line with only comment markers counts as blank.
_SEPARATORS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s")
# Four consecutive out-of-vocabulary bigrams end a span; a two-word name produces only three.
_OUT_OF_VOCABULARY_PATTERN = r"(?:,\?[^,]*+){4,}+"
_TEMPLATE_SETS_TYPE = "array<struct<license: string, bigrams: array<string>>>"
_LICENSE_MATCHES_TYPE = "array<struct<license: string, dice: double>>"


def _bigrams(text: Column) -> Column:
    """Extract word bigrams, ignoring case, punctuation, whitespace and the spelling of "licence"."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return bind(
        find_all_matches(normalised, r"[\p{L}\p{N}]+"),
        lambda words: F.zip_with(
            *shifted_word_arrays(words, 2), lambda a, b: F.concat_ws(" ", a, b)
        ),
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Build each template's bigram set with the same expression used for documents."""
    rows = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    if sum(len(row["text"]) for row in rows) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too large to travel with the plan; scan in parts"
        )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, "array<struct<license: string, text: string>>"))
    )
    bigrams_df = templates_df.select(
        "license", F.array_distinct(_bigrams(F.col("text"))).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _passage_bigrams(text: Column) -> Column:
    """Return the bigrams of the full text and of each paragraph, line and sentence."""
    passages = F.concat(
        F.array(text), *(F.split(text, separator) for separator in _SEPARATORS)
    )
    return F.transform(F.array_distinct(passages), lambda passage: _bigrams(passage))


def _license_span_bigrams(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the bigrams of each span of licence text, regardless of the surrounding layout."""

    def mark_unknown(bigram: Column) -> Column:
        return F.when(bigram.isin(vocabulary), bigram).otherwise(
            F.concat(F.lit("?"), bigram)
        )

    delimited = F.concat(
        F.lit(","), F.array_join(F.transform(_bigrams(text), mark_unknown), ",")
    )
    return F.transform(
        F.split(delimited, _OUT_OF_VOCABULARY_PATTERN),
        lambda span: find_all_matches(span, "[^,]+"),
    )


def _passes_size_filter(bigrams: Column, reference: Column, threshold: float) -> Column:
    return F.size(bigrams) >= F.size(reference) * (threshold / (2 - threshold)) - 1e-9


def _best_template_match(
    bigrams: Column, candidates: Column, threshold: float
) -> Column:
    """Return a passage's best match as (negated Dice, licence), or null if none meets `threshold`."""

    def has_similar_size(template: Column) -> Column:
        reference = template["bigrams"]
        return _passes_size_filter(reference, bigrams, threshold) & _passes_size_filter(
            bigrams, reference, threshold
        )

    def score_template(template: Column) -> Column:
        reference = template["bigrams"]
        dice = (
            2
            * F.size(F.array_intersect(bigrams, reference))
            / (F.size(bigrams) + F.size(reference))
        )
        return F.struct((-dice).alias("negated"), template["license"].alias("license"))

    scores = F.transform(F.filter(candidates, has_similar_size), score_template)
    return F.array_min(F.filter(scores, lambda score: -score["negated"] >= threshold))


def _best_per_license(scores: Column) -> Column:
    def get_best_match(license_id: Column) -> Column:
        best = F.element_at(
            scores, F.array_position(scores["license"], license_id).cast("int")
        )
        return F.struct(license_id.alias("license"), (-best["negated"]).alias("dice"))

    return F.transform(F.array_distinct(scores["license"]), get_best_match)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Add `licenses`, an array of each matched `license` and its best `dice` score, highest first.

    `templates` maps each licence to its text variants, from one-line notices to full texts. The
    passages compared are the whole text, its paragraphs, lines and sentences, and spans of template
    vocabulary, so a licence is detected anywhere in a text of any length. Each passage matches only
    its most similar template, and ties resolve to the licence that sorts first.

    Null, empty and unmatched texts get an empty array. Returns one row per input row, including
    duplicates. An existing `licenses` column is overwritten; all others are preserved, including
    nulls.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_sets = _build_template_bigrams(documents.sparkSession, templates)
    vocabulary = sorted(
        {bigram for template in template_sets for bigram in template["bigrams"]}
    )
    text = text_or_empty()

    def select_candidates(known_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            reference = template["bigrams"]
            overlap = F.array_intersect(known_bigrams, reference)
            return _passes_size_filter(
                known_bigrams, reference, threshold
            ) & _passes_size_filter(overlap, reference, threshold)

        return F.filter(
            nested_literal(template_sets, _TEMPLATE_SETS_TYPE), has_enough_overlap
        )

    def match_passages(candidates: Column) -> Column:
        passages = F.concat(
            _passage_bigrams(text), _license_span_bigrams(text, vocabulary)
        )
        passage_sets = F.transform(passages, lambda bigrams: F.array_distinct(bigrams))
        scores = F.transform(
            passage_sets,
            lambda bigrams: _best_template_match(bigrams, candidates, threshold),
        )
        matches = bind(F.sort_array(F.array_compact(scores)), _best_per_license)
        return F.when(F.size(candidates) > 0, matches).otherwise(
            nested_literal([], _LICENSE_MATCHES_TYPE)
        )

    known_bigrams = F.array_distinct(
        F.filter(_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )
    return documents.withColumn(
        "licenses", bind(bind(known_bigrams, select_candidates), match_passages)
    )
