"""Split texts into sentences of normalised words, and infer sentence labels from document labels."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import chain, pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockflow.llm.arrays import mark_run_starts, positions_in_runs

# The distinct words in a sentence.
Sentence = tuple[str, ...]

MAX_SENTENCE_WORDS = 32

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_LEETSPEAK_TABLE = bytes.maketrans(
    *("".join(chars).encode() for chars in zip(*_LEETSPEAK_MAP.items()))
)
_NON_LETTERS = "".join(
    set(string.punctuation + string.digits) - set(_LEETSPEAK_MAP)
).encode()
_SPACED_LETTERS_PATTERN = re.compile(r" \w \w \w(?: \w)+(?!\S)")
# Log-likelihood ratio at which a word's association with flagged documents is significant.
_SIGNIFICANCE_THRESHOLD = 12.0
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)


def _normalise_text(text: bytes) -> str:
    """Normalise words to letters, marking the text start with ". ." and later sentences with "."."""
    for terminator in (b"\n", b". ", b"! ", b"? "):
        text = text.replace(terminator, b"\n ")
    normalised = ". . " + text.translate(_LEETSPEAK_TABLE, _NON_LETTERS).decode(
        errors="replace"
    )
    normalised = _SPACED_LETTERS_PATTERN.sub(
        lambda match: " " + match[0].replace(" ", ""), normalised
    )
    return normalised.rstrip().replace("\n", " .")


class SplitWordJoiner:
    """Rejoins target words that have been split by spaces or full stops."""

    def __init__(
        self, target_words: Collection[str] = (), common_words: Collection[str] = ()
    ):
        self._whole = set(target_words)
        self._starts = {
            word[:end] for word in target_words for end in range(1, len(word))
        }
        continuations = {
            part[n:] for part in self._starts | self._whole for n in range(1, len(part))
        }
        self._inner = {".", *continuations}
        self._ordinary = {
            ".",
            *(part for part in self._starts | continuations if part in common_words),
        }

    def mend(self, vocabulary: list[str], word_ids: np.ndarray) -> None:
        """Replace each split word's first part with the full word, unless all parts are common words."""
        is_prefix, is_continuation = (
            np.fromiter(map(fragments.__contains__, vocabulary), bool)[word_ids]
            for fragments in (self._starts, self._inner)
        )
        for position in np.flatnonzero(is_prefix[:-1] & is_continuation[1:]).tolist():
            parts = []
            for word_id in word_ids[position:]:
                parts.append(vocabulary[word_id])
                joined = "".join(parts).replace(".", "")
                if joined in self._whole and not self._ordinary.issuperset(parts):
                    word_ids[position] = len(vocabulary)
                    vocabulary.append(joined)
                # Two consecutive full stops mark the start of the next text.
                if joined not in self._starts or parts[-2:] == [".", "."]:
                    break


class TokenizedSentences:
    """The sentences in a batch of texts, encoded as indices into a lower-case vocabulary.

    Space-separated letters are joined, sentences longer than `MAX_SENTENCE_WORDS` are split, and
    words are deduplicated within each sentence. Every text has at least one sentence, which may
    contain only the "." marker.
    """

    def __init__(self, texts: Sequence[bytes], joiner: SplitWordJoiner | None = None):
        normalised = pc.utf8_lower(
            pa.array(map(_normalise_text, texts), pa.large_string())
        )
        words_by_text = pc.utf8_split_whitespace(normalised)
        encoded = words_by_text.flatten().dictionary_encode()
        self.vocabulary: list[str] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        word_ids = encoded.indices.to_numpy().copy()
        if joiner:
            joiner.mend(self.vocabulary, word_ids)
        text_offsets = words_by_text.offsets.to_numpy()[:-1]
        is_sentence_start = (word_ids == 0) & mark_run_starts(word_ids)
        is_sentence_start[text_offsets] = True
        sentence_ids = (
            np.cumsum(positions_in_runs(is_sentence_start) % MAX_SENTENCE_WORDS == 0)
            - 1
        )
        pairs = np.sort(sentence_ids << 32 | word_ids)
        pairs = pairs[mark_run_starts(pairs)]

        self.first_of_text = sentence_ids[text_offsets]
        self._words = pairs.astype(np.int32)
        self._starts = np.flatnonzero(mark_run_starts(pairs >> 32))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one value per vocabulary word, over each sentence."""
        return np.add.reduceat(word_values[self._words], self._starts)

    @cached_property
    def by_text(self) -> list[list[Sentence]]:
        """Each text's sentences, decoded to tuples of words."""
        words = np.array(self.vocabulary, object)[self._words].tolist()
        sentences = [
            tuple(words[a:b]) for a, b in pairwise([*self._starts.tolist(), len(words)])
        ]
        return [
            sentences[a:b] for a, b in pairwise([*self.first_of_text, len(sentences)])
        ]


def _stems(word: str) -> set[str]:
    return {f"{word}$", *(word[:length] for length in _STEM_LENGTHS)}


def _score_flagged_words(
    flagged_counts: Counter[str], clean_counts: Counter[str]
) -> dict[str, float]:
    """Score words in flagged documents by the highest log-likelihood ratio of the word or its stems.

    Aggregating by stem pools a word's inflected forms, which may be rare individually.
    """
    # Assume that an indicator word multiplies the odds of its document being flagged by 50.
    base_rate = (flagged_counts.total() + 1) / (
        flagged_counts.total() + clean_counts.total() + 2
    )
    indicator_rate = 50 * base_rate / (50 * base_rate + 1 - base_rate)
    flagged_llr = log(indicator_rate / base_rate)
    clean_llr = log((1 - indicator_rate) / (1 - base_rate))
    word_scores = {
        word: flagged_llr * flagged_counts[word] + clean_llr * clean_counts[word]
        for word in flagged_counts + clean_counts
    }
    stem_scores: dict[str, float] = {}
    for word, score in word_scores.items():
        for stem in _stems(word):
            stem_scores[stem] = stem_scores.get(stem, 0) + score
    return {
        word: max(map(stem_scores.__getitem__, _stems(word)))
        for word in flagged_counts
        if word_scores[word] > -_SIGNIFICANCE_THRESHOLD / 2
    }


def label_sentences(
    flagged_docs: Sequence[Sequence[Sentence]], clean_docs: Sequence[Sequence[Sentence]]
) -> tuple[list[Sentence], Counter[str]]:
    """Infer the positive sentences in flagged documents, and count their indicator words.

    A sentence is positive if it contains a significant word or, when the document has none, its
    highest-scoring word. Sentences that also appear in a clean document are excluded.
    """
    seen_labels: dict[Sentence, bool] = {}
    counts = {True: Counter(), False: Counter()}
    for is_flagged, documents in ((False, clean_docs), (True, flagged_docs)):
        for document in documents:
            unseen = [sentence for sentence in document if sentence not in seen_labels]
            # Count only a near-duplicate's unseen sentences, to avoid biasing its words towards its label.
            to_count = document if 2 * len(unseen) >= len(document) else unseen
            counts[is_flagged].update(
                dict.fromkeys(chain.from_iterable(to_count)).keys()
            )
            seen_labels.update(dict.fromkeys(unseen, is_flagged))
    word_scores = _score_flagged_words(counts[True], counts[False])

    positives, indicator_counts = {}, Counter()
    for document in flagged_docs:
        candidates = [sentence for sentence in document if seen_labels[sentence]]
        candidate_scores = {
            word: word_scores.get(word, 0) for word in chain.from_iterable(candidates)
        }
        indicators = [
            word
            for word, score in candidate_scores.items()
            if score >= _SIGNIFICANCE_THRESHOLD
        ]
        if not indicators and max(candidate_scores.values(), default=0) > 0:
            indicators = [max(candidate_scores, key=candidate_scores.get)]
        indicator_counts.update(indicators)
        positives.update(
            (sentence, None)
            for sentence in candidates
            if not set(sentence).isdisjoint(indicators)
        )
    return list(positives), indicator_counts
