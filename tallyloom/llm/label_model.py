"""Weak supervision: estimate the accuracy of labelling rules from their agreement alone.

Each row has a latent label, good or bad. Each rule either abstains or votes with its own accuracy,
independently of the other rules given the label (Dawid and Skene, 1979; Ratner et al., 2016).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns

GOOD, ABSTAIN, BAD = 1, 0, -1
# Rows are aggregated by vote pattern, so at most 3 ** 12 counts are collected to the driver.
MAX_RULES = 12

# Priors, and their strength as an equivalent number of rows.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_RATE = 0.7
_PRIOR_PSEUDOCOUNT = 10
# Floor accuracy at chance level, and cap it below 1 because rules are never fully independent.
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good rows, and accuracies keyed by rule name."""

    good_share: float
    accuracies: dict[str, float]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        weighted_votes = (
            votes[rule] * float(_logit(accuracy))
            for rule, accuracy in self.accuracies.items()
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.good_share)))))
        )


def vote(bad: Column, good: Column | None = None) -> Column:
    """Return `BAD` if `bad` holds, else `GOOD` if `good` holds, else `ABSTAIN`. Null is false."""
    label = F.when(bad, BAD)
    return (label if good is None else label.when(good, GOOD)).otherwise(ABSTAIN)


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Count vote patterns over all rows in one aggregation, then fit by expectation-maximisation."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    pattern_counts = df.groupBy(F.struct(*alias_columns(votes))).count().collect()
    matrix = np.array(
        sorted((*pattern, count) for pattern, count in pattern_counts), np.float64
    )
    matrix = matrix.reshape(-1, len(votes) + 1)
    good_share, accuracies = estimate_parameters(
        patterns=matrix[:, :-1], counts=matrix[:, -1]
    )
    return LabelModel(good_share, dict(zip(votes, accuracies.tolist())))


def estimate_parameters(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the fraction of good rows and each rule's accuracy from vote pattern counts."""
    good_share = _PRIOR_GOOD_RATE
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    votes_cast = counts @ (patterns != ABSTAIN)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-_logit(good_share) - patterns @ _logit(accuracies))
        )
        expected_correct = expected_good @ (patterns == GOOD) + (
            counts - expected_good
        ) @ (patterns == BAD)
        good_share = _smooth_with_prior(
            expected_good.sum(), counts.sum(), _PRIOR_GOOD_RATE
        )
        prev_accuracies = accuracies
        accuracies = _smooth_with_prior(
            expected_correct, votes_cast, _PRIOR_ACCURACY
        ).clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - prev_accuracies).max() < 1e-9:
            break
    return float(good_share), accuracies


def _smooth_with_prior(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + prior * _PRIOR_PSEUDOCOUNT) / (trials + _PRIOR_PSEUDOCOUNT)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
