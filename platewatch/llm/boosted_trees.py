"""Gradient-boosted trees, trained on a small labelled sample and evaluated as a single SQL expression.

The expression can score array elements in place, which avoids exploding and re-aggregating rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    feature: int
    cut: float
    below: Tree
    above: Tree


type Tree = Split | float


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree greedily, choosing each split to minimise a second-order approximation of the loss."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + 1e-6
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bin_indices = np.unique(features[:, feature], return_inverse=True)
        left_grad, left_hess = (
            np.bincount(bin_indices, weights).cumsum()[:-1]
            for weights in (gradients, hessians)
        )
        gains = left_grad**2 / (left_hess + _L2_PENALTY) + (
            grad_sum - left_grad
        ) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, float(values[gains.argmax() :][:2].mean()))
    if best_split is None:
        return round(float(-learning_rate * grad_sum / (hess_sum + _L2_PENALTY)), 6)
    is_below = features[:, best_split[0]] < best_split[1]
    subtrees = (
        _grow_tree(
            features[mask], gradients[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_below, ~is_below)
    )
    return Split(*best_split, *subtrees)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_below = features[:, tree.feature] < tree.cut
    return np.where(
        is_below,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit an ensemble of trees whose summed output estimates the log-odds of a positive label."""
    trees, scores = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-scores))
        trees.append(
            _grow_tree(
                features, probs - labels, probs * (1 - probs), depth, learning_rate
            )
        )
        scores += _predict_tree(trees[-1], features)
    return trees


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum(_predict_tree(tree, features) for tree in trees)


def to_sql(trees: Sequence[Tree], features: str) -> str:
    """Build a SQL expression equivalent to ``predict`` over the array ``features``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree}D"
        return f"IF({features}[{tree.feature}] < {tree.cut}D, {tree_to_sql(tree.below)}, {tree_to_sql(tree.above)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def calibrated_threshold(
    scores: np.ndarray, labels: np.ndarray, probability: float
) -> float:
    """Return the score threshold at which isotonic calibration on held-out rows reaches ``probability``.

    The isotonic fit crosses a probability where the sum of ``label - probability`` over all higher scores peaks. The
    threshold is the midpoint of the scores around that peak. If all rows fall on one side, the uncalibrated log-odds
    of ``probability`` provide the other bound.
    """
    values, bin_indices = np.unique(scores, return_inverse=True)
    suffix_sums = np.append(
        np.bincount(bin_indices, labels - probability)[::-1].cumsum()[::-1], 0
    )
    log_odds = np.log(probability / (1 - probability))
    edges = [
        values.min(initial=log_odds) - 1e-6,
        *values,
        values.max(initial=log_odds) + 1e-6,
    ]
    return float(np.mean(edges[suffix_sums.argmax() :][:2]))
