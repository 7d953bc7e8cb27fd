"""Grow the subtrees of small nodes locally, in the task that their rows were shuffled to.

Counts are bit-packed into a single integer. The node's total is subtracted from each feature's last histogram bin, so
one cumulative sum over all cells resets at each feature and gives the left-side counts of every candidate split.
"""

import numpy as np

from riskloom.training.forest_rules import (
    GrowthConfig,
    derive_child_salts,
    sample_features,
    impurity_decrease,
)
from riskloom.training.histograms import (
    ROW_MASK,
    add_to_cells,
    narrowed,
    packed,
    take_unchecked,
    unpack_sums,
)

_MAX_ROWS = 1 << 14
_MAX_CELLS = 1 << 24


def most_rows(num_bins: int) -> int:
    """Return the row limit for growing a node's subtree in one task. This also bounds the task's histogram size."""
    return min(_MAX_ROWS, _MAX_CELLS // num_bins)


def grow_subtrees(
    feature_of_bin: np.ndarray,
    config: GrowthConfig,
    node: np.ndarray,
    x: np.ndarray,
    measures: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Grow one subtree per tree entry in ``config``, given each sample's root node, bins and measures.

    Returns the number of splits at each depth and, per split, its node's index among all nodes at that depth, its
    gain, its last left bin and the packed counts of its left child.
    """
    num_bins = len(feature_of_bin)
    num_features = x.shape[1]
    counts = packed(measures)
    last_bins = np.flatnonzero(np.diff(feature_of_bin, append=num_features))
    subsample_features = config.features_per_split < num_features

    def build_histograms(
        row: np.ndarray, node: np.ndarray, totals: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros((len(totals), num_bins), dtype=np.int64)
        if subsample_features:
            features = sample_features(salts, num_features, config.features_per_split)
            np.put_along_axis(sums, last_bins[features], -totals[:, None], axis=1)
            sample_bins = take_unchecked(
                x, take_unchecked(features.T, node, axis=1) + row * num_features
            ).T
        else:
            sums[:, last_bins], sample_bins = -totals[:, None], x.take(row, axis=0)
        add_to_cells(
            sums.ravel(), node * num_bins, sample_bins, take_unchecked(counts, row)
        )
        return sums

    salts, weights, level_splits = config.salts, config.class_weights, []
    row, node_ids, totals = (
        np.arange(len(node)),
        np.arange(len(salts)),
        np.zeros(len(salts), dtype=np.int64),
    )
    np.add.at(totals, node, counts)
    histograms = build_histograms(row, node, totals, salts)
    while True:
        split_nodes, gain, last_bin, left = _best_splits(
            histograms, totals, weights, config.min_leaf
        )
        level_splits.append((node_ids[split_nodes], gain, last_bin, left))
        child_counts, salts = np.column_stack(
            [left, totals[split_nodes] - left]
        ).ravel(), derive_child_salts(salts[split_nodes])
        node_ids = np.flatnonzero(config.divisible(*unpack_sums(child_counts)))
        if len(level_splits) == config.max_depth or not len(node_ids):
            break
        row, node = _select_node_members(split_nodes, len(totals), row, node)
        node = 2 * node + (
            take_unchecked(
                x, row * num_features + take_unchecked(feature_of_bin[last_bin], node)
            )
            > take_unchecked(last_bin, node)
        )
        totals, weights = child_counts[node_ids], weights[split_nodes[node_ids // 2]]
        if subsample_features:
            histograms = build_histograms(
                *_select_node_members(node_ids, len(child_counts), row, node),
                totals,
                salts[node_ids]
            )
        else:
            # Histogram subtraction: build only the smaller child's histogram and derive its sibling's from the parent.
            parents, parent_idx = np.unique(node_ids // 2, return_inverse=True)
            smaller = 2 * parents + (child_counts & ROW_MASK).reshape(-1, 2)[
                parents
            ].argmin(axis=1)
            child_histograms = build_histograms(
                *_select_node_members(smaller, len(child_counts), row, node),
                child_counts[smaller],
                salts[smaller]
            )[parent_idx]
            larger = np.flatnonzero(node_ids != smaller[parent_idx])
            child_histograms[larger] = (
                histograms[split_nodes[node_ids[larger] // 2]]
                - child_histograms[larger]
            )
            histograms = child_histograms
        (row, node), salts = (
            _select_node_members(node_ids, len(child_counts), row, node),
            salts[node_ids],
        )
    node_ids, gain, last_bin, left = map(np.concatenate, zip(*level_splits))
    return (
        np.array([len(level[0]) for level in level_splits]),
        narrowed(node_ids),
        gain,
        last_bin.astype(np.int16),
        left,
    )


def _select_node_members(
    selected: np.ndarray, num_nodes: int, row: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter samples to the ``selected`` nodes, which must be in ascending order, and reindex those nodes from 0."""
    if len(selected) == num_nodes:
        return row, node
    new_index = np.full(num_nodes, -1)
    new_index[selected] = np.arange(len(selected))
    node = take_unchecked(new_index, node)
    sample_idx = np.flatnonzero(node >= 0)
    return take_unchecked(row, sample_idx), take_unchecked(node, sample_idx)


def _best_splits(
    histograms: np.ndarray, totals: np.ndarray, class_weights: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Return the nodes with positive gain, each with its first best split's gain, last left bin and left counts."""
    num_bins = histograms.shape[1]
    cells = np.flatnonzero(histograms != 0)
    left, bounds = (
        take_unchecked(histograms, cells).cumsum(),
        np.arange(len(totals) + 1) * num_bins,
    )
    right = totals.repeat(np.diff(cells.searchsorted(bounds))) - left
    candidates = np.flatnonzero(
        (left & ROW_MASK >= min_leaf) & (right & ROW_MASK >= min_leaf)
    )
    cells, left, right, gains = (
        take_unchecked(cells, candidates),
        take_unchecked(left, candidates),
        take_unchecked(right, candidates),
        np.zeros(histograms.shape),
    )
    child_counts = (
        [counts.astype(float) for counts in unpack_sums(side)[:2]]
        for side in (left, right)
    )
    gains.ravel()[cells] = impurity_decrease(
        *child_counts, class_weights.T.repeat(np.diff(cells.searchsorted(bounds)), 1).T
    )
    last_bin = gains.argmax(axis=1)
    best = bounds[:-1] + last_bin
    split_nodes = np.flatnonzero(gains.take(best) > 0)
    return (
        split_nodes,
        gains.take(best[split_nodes]),
        last_bin[split_nodes],
        left[cells.searchsorted(best[split_nodes])],
    )
