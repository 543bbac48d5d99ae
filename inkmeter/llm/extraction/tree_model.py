"""A conditional random field (CRF) that labels each node of a forest as content (1) or non-content (0).

A node's unary score for content is ``features @ weights``. The parent-child potential adds an enter score when a
content node has a non-content parent, and a leave score when a non-content node has a content parent. On trees,
one upward and one downward sum-product pass give exact marginals. Each pass is vectorized by depth.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees stored as flat arrays. A root has depth 0 and is its own parent."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def at_or_below(self, mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parents[level]]
        return mask


@dataclass(frozen=True)
class TreeFeatures:
    """CRF inputs: one row of ``features`` per node, and one row of ``edge_features`` for the edge to its parent."""

    forest: Forest
    features: np.ndarray
    edge_features: np.ndarray

    def statistics(
        self, content: np.ndarray, entering: np.ndarray, leaving: np.ndarray
    ) -> np.ndarray:
        """Return the observed or expected sufficient statistics, in the same order as the weights."""
        return np.concatenate(
            [
                content @ self.features,
                entering @ self.edge_features,
                leaving @ self.edge_features,
            ]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def compute_marginals(
    tree_features: TreeFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's marginal probabilities of being, entering and leaving content. Messages are log-odds."""
    parents = tree_features.forest.parents
    levels = tree_features.forest.levels
    node_weights, edge_weights = np.split(weights, [tree_features.features.shape[1]])
    enter_score, leave_score = (
        edge_weights.reshape(2, -1) @ tree_features.edge_features.T
    )

    belief = tree_features.features @ node_weights
    for level in reversed(levels):
        message = np.logaddexp(leave_score[level], belief[level]) - np.logaddexp(
            0, enter_score[level] + belief[level]
        )
        np.add.at(belief, parents[level], message)

    p_given_content = _sigmoid(belief - leave_score)
    p_given_other = _sigmoid(belief + enter_score)
    p_content = _sigmoid(belief)
    for level in levels:
        p_parent = p_content[parents[level]]
        p_content[level] = (
            p_parent * p_given_content[level] + (1 - p_parent) * p_given_other[level]
        )
    p_parent = p_content[parents]
    has_parent = tree_features.forest.depths > 0
    return (
        p_content,
        has_parent * (1 - p_parent) * p_given_other,
        has_parent * p_parent * (1 - p_given_content),
    )


def fit_weights(
    tree_features: TreeFeatures,
    labels: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    steps: int = 80,
) -> np.ndarray:
    """Fit MAP weights for ``labels`` under a Gaussian prior, using resilient backpropagation (Rprop)."""
    parent_labels = labels[tree_features.forest.parents]
    observed_stats = tree_features.statistics(
        labels, labels & ~parent_labels, ~labels & parent_labels
    )
    weights = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_signs = np.zeros(len(prior))
    for _ in range(steps):
        signs = np.sign(
            observed_stats
            - tree_features.statistics(*compute_marginals(tree_features, weights))
            - l2_penalty * (weights - prior)
        )
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 1.0
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        weights += step_sizes * prev_signs
    return weights
