"""Estimate labeler accuracies from their votes without ground truth, then train a span classifier.

Both steps need only the candidate count for each combination of votes and features. Spark aggregates these over
the whole corpus, and there are at most a few thousand combinations regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, when

from inkmeter.llm.pii.kinds import PII_RULES

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = {"form": 0.98, "gazetteer": 0.85, "cue": 0.8, "counter_cue": 0.9}
PRIOR_VOTES = 20
# Assume labelers are better than chance but never perfect. This prevents label switching between the two classes.
ACCURACY_RANGE = (0.6, 0.999)
# L2 penalties that shrink vote weights towards the labelers' prior log-odds, and other feature weights towards 0.
VOTE_PENALTY, TRAIT_PENALTY = 1.0, 4.0
TOLERANCE = 1e-9


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation, assuming independent errors (Dawid and Skene, 1979).

    ``votes`` has one row per combination and ``counts`` holds its frequency. Rows with a single vote carry no
    information about that labeler's accuracy, so dropping them only speeds up convergence.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    accuracies = prior
    while True:
        posterior = _sigmoid(votes @ _log_odds(accuracies))[:, None]
        num_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        updated = (
            (num_correct + PRIOR_VOTES * prior) / (counts @ np.abs(votes) + PRIOR_VOTES)
        ).clip(*ACCURACY_RANGE)
        if np.abs(updated - accuracies).max() < TOLERANCE:
            return updated
        accuracies = updated


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft labels with damped Newton steps, L2-regularised towards ``prior_weights``."""
    weights = prior_weights
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (soft_labels - predicted)) - penalties * (
            weights - prior_weights
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE * (1 + counts.sum()):
            return weights
        weights = weights + step / max(1.0, np.abs(features @ step).max())


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model per rule in ``PII_RULES``, each with a row of labeler ``accuracies`` and feature ``weights``."""

    features: list[str]
    accuracies: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame, extra_features: list[str]) -> "SpanClassifier":
        """Train on soft labels derived from the weighted votes. Candidates with no votes are ignored."""
        labelers = list(PRIOR_ACCURACY)
        prior = np.array(list(PRIOR_ACCURACY.values()))
        features = [*labelers, *extra_features]
        group_counts = np.array(
            sorted(candidates.groupBy("rule", *features).count().collect()), float
        )
        group_counts = group_counts.reshape(-1, len(features) + 2)
        penalties = np.repeat(
            [VOTE_PENALTY, TRAIT_PENALTY], [len(labelers), len(extra_features)]
        )
        accuracies, weights = [], []
        for rule_index in range(len(PII_RULES)):
            rows = group_counts[
                (group_counts[:, 0] == rule_index)
                & group_counts[:, 1 : 1 + len(labelers)].any(axis=1)
            ]
            feature_matrix = rows[:, 1:-1]
            counts = rows[:, -1]
            votes = feature_matrix[:, : len(labelers)]
            accuracies.append(estimate_accuracies(votes, counts, prior))
            soft_labels = _sigmoid(votes @ _log_odds(accuracies[-1]))
            prior_weights = np.concatenate(
                [_log_odds(prior), np.zeros(len(extra_features))]
            )
            weights.append(
                fit_logistic(
                    feature_matrix, soft_labels, counts, prior_weights, penalties
                )
            )
        return cls(features, np.array(accuracies), np.array(weights))

    def probability(self) -> Column:
        """The chance that a candidate is personal data; 0 if no labeler votes for it."""
        logit = sum(
            lit(weights.tolist())[col("rule")] * col(feature)
            for feature, weights in zip(self.features, self.weights.T)
        )
        return when(greatest(*PRIOR_ACCURACY) > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
