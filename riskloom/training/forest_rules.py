"""Random forest split criteria and feature sampling, shared by level-wise and subtree training.

Each node has three counts: positive (defaulted) samples and total samples, both including bootstrap duplicates, and
distinct rows.
"""

from typing import NamedTuple, Self

import numpy as np


class GrowthConfig(NamedTuple):
    """Settings for growing a set of trees. The first three fields are per tree; a tree's salt seeds its sampling."""

    salts: np.ndarray
    held_out: np.ndarray
    class_weights: np.ndarray
    bootstrap: bool
    features_per_split: int
    max_depth: int
    min_split: int
    min_leaf: int

    def of_trees(self, trees: slice | np.ndarray) -> Self:
        return GrowthConfig(
            self.salts[trees],
            self.held_out[trees],
            self.class_weights[trees],
            *self[3:]
        )

    def divisible(
        self, positives: np.ndarray, totals: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the nodes that have enough rows to split and contain both classes."""
        return (row_counts >= self.min_split) & (0 < positives) & (positives < totals)


def impurity_decrease(
    left: np.ndarray, right: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted Gini impurity decrease, in a form that is exactly 0 when both sides' class ratios match."""
    imbalance = (
        (left[0] * right[1] - right[0] * left[1])
        * class_weights[:, 0]
        * class_weights[:, 1]
    )
    left_weight = weighted_counts(left, class_weights)
    right_weight = weighted_counts(right, class_weights)
    return (
        2 * imbalance**2 / (left_weight * right_weight * (left_weight + right_weight))
    )


def weighted_counts(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return each node's class-weighted sample count, including bootstrap duplicates."""
    return (counts[1] - counts[0]) * class_weights[:, 0] + counts[0] * class_weights[
        :, 1
    ]


def sample_features(salts: np.ndarray, num_features: int, count: int) -> np.ndarray:
    """Sample ``count`` candidate split features for each node."""
    hashes = _splitmix64(
        salts[:, None] ^ _splitmix64(np.arange(1, num_features + 1, dtype=np.uint64))
    )
    return np.argpartition(hashes, count - 1, axis=1)[:, :count]


def derive_child_salts(salts: np.ndarray) -> np.ndarray:
    """Return the salts of each node's left and right child, in that order."""
    return _splitmix64(salts[:, None] + np.array([1, 2], dtype=np.uint64)).ravel()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
