"""A toxicity classifier: a string-kernel support vector machine (SVM) over sentences.

The kernel of two sentences is the sum of the subsequence kernels of their words, approximated
through Nystrom landmarks. A sentence's margin is therefore a sum over its words, and a task
computes the kernel once per distinct word. A document's score is derived from its two highest
sentence margins and the fraction of its sentences that are toxic.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain, compress, repeat

import numpy as np
from pyspark.sql import DataFrame

from stockflow.llm.arrays import offsets
from stockflow.llm.blocks import map_blocks
from stockflow.llm.linear import fit_linear, logistic, sigmoid, squared_hinge
from stockflow.llm.sentences import (
    SplitWordJoiner,
    Sentence,
    TokenizedSentences,
    label_sentences,
)
from stockflow.llm.string_kernel import LandmarkIndex
from stockflow.llm.training import Example, SampleLimits, collect_labelled_sample

_MAX_WORD_LENGTH = 24
_WORD_CACHE_SIZE = 500_000
_SENTENCES_PER_ROUND = 4000
_MINING_ROUNDS = 2
# A word flagged in fewer documents may be benign, so its obfuscated variants are not trained on.
_MIN_DOCUMENT_FREQUENCY = 3
_INSERTION_COUNTS = (1, 1, 2)
_SENTENCE_COST = 10.0
_DOCUMENT_COST = 30.0


def _split_long_word(word: str) -> list[str]:
    """Return a word's letters, split into overlapping chunks if they exceed `_MAX_WORD_LENGTH`."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word)) or "."
    if len(letters) <= _MAX_WORD_LENGTH:
        return [letters]
    step = _MAX_WORD_LENGTH // 2
    return [
        letters[start : start + _MAX_WORD_LENGTH]
        for start in range(0, len(letters) - step, step)
    ]


def _word_kernel(
    landmarks: LandmarkIndex, words: Sequence[str], projection: np.ndarray
) -> np.ndarray:
    chunks = list(map(_split_long_word, words))
    by_chunk = landmarks.kernel(list(chain.from_iterable(chunks)), projection)
    return np.add.reduceat(by_chunk, offsets(list(map(len, chunks)))[:-1])


def _sentence_kernel(
    landmarks: LandmarkIndex, sentences: Sequence[Sentence], projection: np.ndarray
) -> np.ndarray:
    vocabulary = {
        word: row
        for row, word in enumerate(dict.fromkeys(chain.from_iterable(sentences)))
    }
    by_word = _word_kernel(landmarks, list(vocabulary), projection)
    result = np.empty((len(sentences), *projection.shape[1:]), np.float32)
    for row, sentence in enumerate(sentences):
        result[row] = by_word[[vocabulary[word] for word in sentence]].sum(axis=0)
    return result


@dataclass(frozen=True)
class SentenceClassifier:
    """A fitted SVM with one coefficient per landmark."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float
    _remembered: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def __reduce__(self):
        """Exclude the word cache when pickling for the executors."""
        return type(self), (self.landmarks, self.coefficients, self.bias)

    def margins(self, sentences: TokenizedSentences) -> np.ndarray:
        """Return the margin of each sentence; a positive margin means toxic."""
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        cached = map(self._remembered.get, sentences.vocabulary, repeat(np.nan))
        word_scores = np.fromiter(cached, float)
        is_new = np.isnan(word_scores)
        new_words = list(compress(sentences.vocabulary, is_new.tolist()))
        word_scores[is_new] = _word_kernel(self.landmarks, new_words, self.coefficients)
        self._remembered.update(zip(new_words, word_scores[is_new].tolist()))
        return sentences.sums(word_scores) + self.bias


def _summarise_margins(margins: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: arcsinh of the top two margins and sqrt of the toxic fraction."""
    n_sentences = np.diff(text_offsets, append=len(margins))
    ranked = margins[np.lexsort((-margins, np.repeat(text_offsets, n_sentences)))]
    top_margins = np.arcsinh(
        [ranked[text_offsets], ranked[text_offsets + (n_sentences > 1)]]
    )
    n_toxic = np.add.reduceat(margins > 0, text_offsets)
    return np.column_stack([*top_margins, np.sqrt(n_toxic / (n_sentences + 1))])


@dataclass(frozen=True)
class ToxicityModel:
    """The sentence classifier, and the logistic model that turns its margins into a score."""

    machine: SentenceClassifier | None = None
    mender: SplitWordJoiner | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.machine is None:
            return np.zeros(len(texts))
        sentences = TokenizedSentences(texts, self.mender)
        features = _summarise_margins(
            self.machine.margins(sentences), sentences.first_of_text
        )
        # Round off floating-point noise: summation order depends on the other texts in the block.
        return sigmoid(features @ self.weights + self.bias).round(9)


def _choose_landmarks(
    flagged_words: Counter[str], clean_words: Counter[str], count: int
) -> LandmarkIndex:
    """Select the most frequent flagged words, then the clean words most confusable with them."""
    selected = [
        _split_long_word(word)[0]
        for word, _ in flagged_words.most_common(max(1, count * 3 // 4))
    ]
    words = list(clean_words)
    similarity = _word_kernel(LandmarkIndex(selected), words, np.ones(len(selected)))
    hard_negatives = np.argsort(
        -similarity * np.log1p(list(clean_words.values())), kind="stable"
    )[: count // 4]
    selected += [_split_long_word(words[index])[0] for index in hard_negatives]
    return LandmarkIndex(list(dict.fromkeys(selected)))


def _obfuscate_sentence(
    sentence: Sentence, flagged_words: Counter[str], rng: random.Random
) -> Sentence:
    """Keep only one of a sentence's frequently flagged words, and insert one or two letters in it."""
    if not (
        candidates := [
            word for word in sentence if flagged_words[word] >= _MIN_DOCUMENT_FREQUENCY
        ]
    ):
        return sentence
    word = rng.choice(candidates)
    for _ in range(rng.choice(_INSERTION_COUNTS)):
        position = rng.randint(1, max(1, len(word) - 1))
        word = (
            word[:position]
            + rng.choice(string.ascii_lowercase + word)
            + word[position:]
        )
    return (*(other for other in sentence if other not in flagged_words), word)


def _train_sentence_classifier(
    landmarks: LandmarkIndex,
    toxic: Sequence[Sentence],
    clean: TokenizedSentences,
    rng: random.Random,
) -> SentenceClassifier:
    """Train with hard negative mining: sample clean sentences, then add margin violators."""
    projection = landmarks.nystrom_map()
    features = _sentence_kernel(landmarks, toxic, projection)
    negatives = list(chain.from_iterable(clean.by_text))
    unused = np.ones(len(negatives), bool)
    batch = rng.sample(
        range(len(negatives)), min(len(negatives), 2 * _SENTENCES_PER_ROUND)
    )
    for rounds_left in range(_MINING_ROUNDS, -1, -1):
        unused[batch] = False
        batch_features = _sentence_kernel(
            landmarks, [negatives[index] for index in batch], projection
        )
        features = np.vstack([features, batch_features])
        is_toxic = np.arange(len(features)) < len(toxic)
        weights, bias = fit_linear(features, is_toxic, squared_hinge, _SENTENCE_COST)
        classifier = SentenceClassifier(landmarks, projection @ weights, bias)
        if rounds_left:
            margins = classifier.margins(clean)
            hard_negatives = np.flatnonzero(unused & (margins > -1))
            batch = hard_negatives[
                np.argsort(-margins[hard_negatives], kind="stable")[
                    :_SENTENCES_PER_ROUND
                ]
            ]
    return classifier


def train_toxicity_model(examples: Sequence[Example], landmarks: int) -> ToxicityModel:
    """Train the SVM on labelled sentences, then fit the document-level logistic model.

    Both use each toxic sentence twice: as written, and with letters inserted into a flagged word.
    """
    if len({label == 1 for _, label in examples}) < 2:
        return ToxicityModel()
    flagged = TokenizedSentences([text for text, label in examples if label == 1])
    clean = TokenizedSentences([text for text, label in examples if label != 1])
    toxic, flagged_words = label_sentences(flagged.by_text, clean.by_text)
    if not toxic:
        return ToxicityModel()

    rng = random.Random(0)
    clean_words = Counter(chain.from_iterable(chain.from_iterable(clean.by_text)))
    basis = _choose_landmarks(flagged_words, clean_words, landmarks)
    toxic = rng.sample(toxic, min(len(toxic), _SENTENCES_PER_ROUND))
    obfuscated = [
        _obfuscate_sentence(sentence, flagged_words, rng) for sentence in toxic
    ]
    classifier = _train_sentence_classifier(basis, toxic + obfuscated, clean, rng)

    original_margins = classifier.margins(flagged)
    obfuscated_margins = (
        _sentence_kernel(basis, obfuscated, classifier.coefficients) + classifier.bias
    )
    overrides = dict(zip(toxic, obfuscated_margins))
    augmented_margins = map(
        overrides.get, chain.from_iterable(flagged.by_text), original_margins
    )
    features = np.vstack(
        [
            _summarise_margins(original_margins, flagged.first_of_text),
            _summarise_margins(
                np.fromiter(augmented_margins, float), flagged.first_of_text
            ),
            _summarise_margins(classifier.margins(clean), clean.first_of_text).repeat(
                2, axis=0
            ),
        ]
    )
    is_toxic = np.arange(len(features)) < 2 * len(flagged.by_text)
    weights, bias = fit_linear(features, is_toxic, logistic, _DOCUMENT_COST)
    return ToxicityModel(
        classifier,
        SplitWordJoiner(flagged_words.keys() & basis.words, clean_words),
        weights,
        bias,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=3000, text_bytes=8 << 20),
    landmarks: int = 256,
) -> ToxicityModel:
    """Fit the model to `labels.toxic` on a sample within `limits`.

    The labelled texts may be single sentences or whole documents. Without examples of both classes
    that differ in some word, the model scores every text as 0.
    """
    return train_toxicity_model(
        collect_labelled_sample(documents, labels, "toxic", limits), landmarks
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, in one scan without a shuffle.

    Null and empty texts have no toxic sentence and score like any clean text, and long texts are
    scored in full. The score depends only on the text, so duplicate rows get the same score. Other
    columns pass through, nulls included; an existing `score` is replaced.
    """
    return documents.withColumn("score", map_blocks(model.probabilities, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below the threshold, with all columns unchanged."""
    return documents.filter(map_blocks(model.probabilities, "double") < threshold)
