"""A label model that combines noisy rule votes, fitted without labels by expectation-maximisation.

Votes are assumed to be conditionally independent given a document's true quality. Each rule has
separate accuracies on good and bad documents (Dawid and Skene, 1979), because a rule that detects
one kind of low-quality text is nearly always right on good text but misses the other kinds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their strength as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.7
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def _weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds of good quality."""
        return [
            {
                GOOD: log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]

    def posteriors(self, patterns: Sequence[tuple[int, ...]]) -> list[float]:
        """Return the posterior probability of good quality for each vote pattern."""
        prior = log(self.good_share / (1 - self.good_share))
        weights = self._weights()
        log_odds = (prior + sum(map(dict.get, weights, votes)) for votes in patterns)
        return [0.5 + 0.5 * tanh(value / 2) for value in log_odds]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of good quality, given one vote column per rule."""
        log_odds = F.lit(log(self.good_share / (1 - self.good_share)))
        for vote, weight in zip(votes, self._weights()):
            log_odds += (
                F.when(vote == GOOD, weight[GOOD])
                .when(vote == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _smoothed_accuracy(
    votes: Sequence[int], weights: Sequence[float], label: int, prior: float
) -> float:
    correct_weight = sum(
        weight for vote, weight in zip(votes, weights) if vote == label
    )
    total_weight = sum(
        weight for vote, weight in zip(votes, weights) if vote != ABSTAIN
    )
    return (correct_weight + _PRIOR_DOCUMENTS * prior) / (
        total_weight + _PRIOR_DOCUMENTS
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the model to the document count of each vote pattern.

    Rules are constrained to be no worse than chance. Otherwise the class labels could switch, or a
    clean corpus could be split into two classes on a feature unrelated to quality.
    """
    patterns = sorted(pattern_counts)
    counts = [pattern_counts[pattern] for pattern in patterns]
    votes_by_rule = [
        [pattern[rule] for pattern in patterns] for rule in range(num_rules)
    ]
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * num_rules, (_PRIOR_ON_BAD,) * num_rules
    )
    posteriors = model.posteriors(patterns)
    for _ in range(_MAX_ITERATIONS):
        good_counts = [
            count * posterior for count, posterior in zip(counts, posteriors)
        ]
        bad_counts = [
            count - good_count for count, good_count in zip(counts, good_counts)
        ]
        on_good = [
            max(0.5, _smoothed_accuracy(votes, good_counts, GOOD, _PRIOR_ON_GOOD))
            for votes in votes_by_rule
        ]
        on_bad = [
            max(1 - accuracy, _smoothed_accuracy(votes, bad_counts, BAD, _PRIOR_ON_BAD))
            for votes, accuracy in zip(votes_by_rule, on_good)
        ]
        good_share = (sum(good_counts) + _PRIOR_DOCUMENTS * _PRIOR_GOOD_SHARE) / (
            sum(counts) + _PRIOR_DOCUMENTS
        )
        model = LabelModel(good_share, tuple(on_good), tuple(on_bad))
        previous, posteriors = posteriors, model.posteriors(patterns)
        if all(abs(new - old) < 1e-9 for new, old in zip(posteriors, previous)):
            break
    return model
