"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
Each SVM within a family is trained on only its two languages, so it learns the features that
distinguish closely related languages.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from stockflow.llm.blocks import map_blocks, with_struct_fields
from stockflow.llm.linear import fit_linear, sigmoid, squared_hinge
from stockflow.llm.training import Example, SampleLimits, collect_labelled_sample

UNDETERMINED = "und"

# ISO 639-1 codes grouped by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_PREDICTION_SCHEMA = "lang_pred string, score double, family string"
_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SVM_COST = 10.0
_EXCERPT_WORDS = 8
# A text on the SVM margin (decision value 1) gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that preserves letters and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(ord(" "))
    )


def _extract_features(text: bytes, letter_table: np.ndarray) -> np.ndarray | None:
    """Return square roots of hashed n-gram relative frequencies, or None if there are no letters."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = letter_table.take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != ord(" ")
    if not is_letter.any():
        return None
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    hashes = np.zeros_like(code_points)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[: len(code_points) - offset] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes, in `itertools.combinations` order."""

    classes: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: Sequence[str]
    ) -> OneVsOneClassifier:
        """Train each pairwise SVM on the rows of its two classes."""
        pairs = list(combinations(classes, 2))
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        biases = np.zeros(len(pairs))
        for pair_index, pair in enumerate(pairs):
            mask = np.isin(labels, pair)
            weights[pair_index], biases[pair_index] = fit_linear(
                features[mask], labels[mask] == pair[0], squared_hinge, _SVM_COST
            )
        return cls(tuple(classes), weights, biases)

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its confidence.

        A class's minimum margin determines its confidence and breaks ties.
        """
        margins: dict[str, list[float]] = {label: [] for label in self.classes}
        decision_values = (self.weights @ features + self.biases).tolist()
        for (first, second), margin in zip(
            combinations(self.classes, 2), decision_values
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        scores = {
            label: (
                sum(margin > 0 for margin in class_margins),
                min(class_margins, default=np.inf),
            )
            for label, class_margins in margins.items()
        }
        best = max(scores, key=scores.get)
        return best, float(sigmoid(_CONFIDENCE_SLOPE * scores[best][1]))


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: Sequence[bytes]) -> list[tuple[str, float, str | None]]:
        """Return the predicted language, confidence and family for each text."""
        letter_table = _build_letter_table()
        predictions = []
        for text in texts:
            features = _extract_features(text, letter_table)
            if features is None or not self.within:
                predictions.append((UNDETERMINED, 0.0, None))
                continue
            family, family_confidence = self.between.winner(features)
            language, confidence = self.within[family].winner(features)
            predictions.append((language, family_confidence * confidence, family))
        return predictions


def _extract_excerpt(text: bytes) -> bytes:
    words = text.split()
    return b" ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])


def train_language_model(
    examples: Sequence[Example], families: Mapping[str, Sequence[str]]
) -> LanguageModel:
    """Train on full texts, augmented with an excerpt of every second one to cover short inputs."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    augmented = [
        *examples,
        *(Example(_extract_excerpt(text), label) for text, label in examples[::2]),
    ]
    letter_table = _build_letter_table()
    languages = []
    features = np.empty((len(augmented), 1 << _FEATURE_BITS), np.float32)
    for text, label in augmented:
        if (row := _extract_features(text, letter_table)) is not None:
            features[len(languages)] = row
            languages.append(label)
    features = features[: len(languages)]

    codes_by_family: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        codes_by_family.setdefault(family_by_code.get(language, language), []).append(
            language
        )
    family_labels = np.array(
        [family_by_code.get(language, language) for language in languages]
    )
    return LanguageModel(
        between=OneVsOneClassifier.fit(
            features, family_labels, sorted(codes_by_family)
        ),
        within={
            family: OneVsOneClassifier.fit(features, np.array(languages), codes)
            for family, codes in codes_by_family.items()
        },
    )


def fit_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(rows=3000),
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit the model on a sample of documents that have an id and a `lang`, capped by `limits`."""
    return train_language_model(
        collect_labelled_sample(documents, documents, "lang", limits), families
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1 and its `family`, in one scan without a shuffle.

    Texts that are null or contain no letters get `und`, score 0 and a null family, as do all texts
    if the model had no training examples. Long texts are not truncated, and exact ties resolve to
    the label that sorts first. Returns one row per input row, including duplicates. Existing
    columns with the output names are overwritten; all others are preserved, including nulls.
    """
    return with_struct_fields(
        documents, map_blocks(model.predict, _PREDICTION_SCHEMA), _PREDICTION_SCHEMA
    )
