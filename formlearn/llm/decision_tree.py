"""A pruned decision tree for binary classification on small datasets."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows go to `low` if feature <= threshold, else `high`. Leaves are bools."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    min_leaf: int,
    split_cost: float = 5.0,
) -> Split | bool:
    """Fit a tree, pruning subtrees that correct at most `split_cost` errors per split.

    Ties are broken in favour of the first feature, the lowest threshold and the label False.
    """

    def build_subtree(rows: np.ndarray, depth: int) -> tuple[Split | bool, float]:
        n_true = labels[rows].sum()
        leaf = bool(2 * n_true > len(rows)), min(n_true, len(rows) - n_true)
        if depth == 0 or leaf[1] <= split_cost:
            return leaf
        if not (split := _best_split(features[rows], labels[rows], min_leaf)):
            return leaf
        is_low = features[rows, split[0]] <= split[1]
        children, costs = zip(
            *(build_subtree(rows[mask], depth - 1) for mask in (is_low, ~is_low))
        )
        cost = sum(costs) + split_cost
        return (Split(*split, *children), cost) if cost < leaf[1] else leaf

    return build_subtree(np.arange(len(labels)), depth)[0]


def predict_row(tree: Split | bool, features: tuple[float, ...]) -> bool:
    """Predict the class of a single row."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple | None:
    """Return the feature and threshold with the highest gain, or None if no gain is positive.

    Features with many candidate thresholds are penalised, as chance alone would favour them.
    """
    n = len(labels)
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    positions, columns = np.nonzero(
        (values[:-1] < values[1:])[min_leaf - 1 : max(n - min_leaf, 0)]
    )
    n_low = positions + min_leaf
    n_true = labels.sum()
    n_true_low = np.cumsum(labels[order], axis=0)[n_low - 1, columns]
    child_impurity = _impurity(n_true_low, n_low) + _impurity(
        n_true - n_true_low, n - n_low
    )
    gains = _impurity(n_true, n) - child_impurity
    gains -= np.log(np.bincount(columns)[columns])
    if not (gains > 0).any():
        return None
    best = np.lexsort((columns, -gains))[0]
    feature = int(columns[best])
    split_index = n_low[best]
    return feature, float(values[split_index - 1 : split_index + 1, feature].mean())


def _impurity(n_true: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Compute the Kearns and Mansour (1996) impurity, which favours splits with a pure child."""
    return 2 * np.sqrt(n_true * (n - n_true))
