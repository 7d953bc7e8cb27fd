"""Level-wise training of a group of random forest trees, with one data scan per level.

For large nodes, each partition builds histograms. Spark merges them one slice of nodes at a time and finds the best
splits where they are merged. A small node's rows take less space than its subtree's histograms would, so they are
shuffled once, in batches of bounded size, to tasks that grow the whole subtree. In both cases only the splits are
returned (Panda, Herbach, Basu and Bayardo, 2009).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD

from riskloom.models.predictors import Tree
from riskloom.training.binning import Bins
from riskloom.training.blocks import Block
from riskloom.training.forest_rules import (
    GrowthConfig,
    derive_child_salts,
    sample_features,
    impurity_decrease,
    weighted_counts,
)
from riskloom.training.forest_subtrees import grow_subtrees, most_rows
from riskloom.training.histograms import (
    SparseHistogram,
    merge_tallies,
    node_histograms,
    nodes_per_slice,
    take_unchecked,
    slice_sizes,
    unpack_sums,
)
from riskloom.training.passes import Statistics, KeyedStatistics, merge_partitions

_MEMBERS_AT_ONCE = 1 << 17

# Approximate number of rows that take as much space as one feature's histogram for one node and partition.
_ROWS_PER_HISTOGRAM = 4

# A row's bootstrap count is Poisson(1), sampled as the number of these CDF bounds at or below its 64-bit random draw.
_POISSON_CDF_BOUNDS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]) * 2.0**64
).astype(np.uint64)


class _TreeLevel:
    """The nodes of all trees at one depth, ordered by tree. The next level has two children per node in ``split``.

    ``finished`` has one entry per batch of subtrees already grown by a task: the batch's nodes at this level and its
    splits from this level down.
    """

    def __init__(self, tree: np.ndarray, salt: np.ndarray, counts: np.ndarray):
        self.tree = tree
        self.salt = salt
        self.counts = counts
        self.split = np.empty(0, np.intp)
        self.last_bin = np.empty(0, np.int16)
        self.gain = np.empty(0)
        self.finished: list[tuple[np.ndarray, tuple]] = []


def grow_group(blocks: RDD, bins: Bins, recipe: GrowthConfig) -> list[Tree]:
    """Grow the trees configured by ``recipe`` on binned blocks."""
    is_active = np.ones(len(recipe.salts), dtype=bool)
    layers = [
        _TreeLevel(
            np.arange(len(is_active)), recipe.salts, np.zeros((len(is_active), 3))
        )
    ]
    while (is_active.any() or layers[-1].finished) and len(layers) <= recipe.max_depth:
        best_splits = (
            _scan(blocks, bins, recipe, layers, np.flatnonzero(is_active))
            if is_active.any()
            else []
        )
        layers.append(_split_level(layers[-1], best_splits))
        is_active = recipe.divisible(*layers[-1].counts.T)
        for nodes, _ in layers[-1].finished:
            is_active[nodes] = False
    return _assemble_trees(layers, bins, recipe.class_weights)


def _scan(
    blocks: RDD,
    bins: Bins,
    recipe: GrowthConfig,
    layers: Sequence[_TreeLevel],
    active_nodes: np.ndarray,
) -> list[tuple]:
    """Return the best splits of the last level's large active nodes; add small nodes' subtrees to its ``finished``."""
    level = layers[-1]
    remaining_depth = recipe.max_depth - len(layers) + 1
    num_partitions = blocks.getNumPartitions()
    row_counts = (
        level.counts[:, 2] if len(layers) > 1 else np.full(len(level.tree), np.inf)
    )
    num_histograms = (
        num_partitions * recipe.features_per_split * (2**remaining_depth - 1)
    )
    is_small = row_counts[active_nodes] <= min(
        most_rows(len(bins)), _ROWS_PER_HISTOGRAM * num_histograms
    )
    large_nodes = active_nodes[~is_small]
    small_nodes = active_nodes[is_small]
    batch_starts = np.flatnonzero(
        np.diff(
            row_counts[small_nodes].cumsum() // (2 * most_rows(len(bins))), prepend=-1
        )
    )
    slice_bytes = slice_sizes(
        row_counts[large_nodes] * recipe.features_per_split / num_partitions, len(bins)
    )
    batch_bytes = (
        np.add.reduceat(row_counts[small_nodes], batch_starts)
        * (bins.feature[-1] + 8)
        / num_partitions
    )

    roots, steps = _routes(layers, np.concatenate([large_nodes, small_nodes]))
    weights = recipe.class_weights[level.tree[large_nodes]]
    subtree_config = recipe.of_trees(level.tree[small_nodes])
    find_splits = partial(
        _best_splits, bins.feature, weights, recipe.min_split, recipe.min_leaf
    )
    grow_batch = partial(
        _grow_subtree_batch,
        bins.feature,
        subtree_config._replace(
            salts=level.salt[small_nodes], max_depth=remaining_depth
        ),
    )
    results = merge_partitions(
        blocks,
        partial(
            _compute_level_stats,
            bins.feature,
            recipe.of_trees(roots),
            steps,
            level.salt[large_nodes],
            batch_starts,
        ),
        [*slice_bytes, *batch_bytes],
        _merge_level_stats,
        lambda key, merged: (
            find_splits(key, merged) if key < len(slice_bytes) else grow_batch(*merged)
        ),
        collectable=not len(small_nodes),
    )
    batch_ranges = enumerate(
        pairwise([*batch_starts, len(small_nodes)]), len(slice_bytes)
    )
    level.finished += [
        (small_nodes[start:stop], results.pop(key))
        for key, (start, stop) in batch_ranges
    ]
    return [(large_nodes[nodes], *columns) for nodes, *columns in results.values()]


def _split_level(level: _TreeLevel, best_splits: Sequence[tuple]) -> _TreeLevel:
    """Apply ``best_splits`` and the splits of finished subtrees to a level in place, and return the next level."""
    gain = np.zeros(len(level.tree))
    last_bin = np.zeros(len(level.tree), np.int16)
    left = np.zeros(len(level.tree), int)
    deeper_splits = []
    for nodes, (sizes, *columns) in level.finished:
        indices, *values = (column[: sizes[0]] for column in columns)
        node_ids = nodes[indices]
        gain[node_ids], last_bin[node_ids], left[node_ids] = values
        deeper_splits.append(
            (
                node_ids,
                (
                    sizes[1:] if len(sizes) > 1 else [0],
                    *(column[sizes[0] :] for column in columns),
                ),
            )
        )
    left = np.column_stack(unpack_sums(left)).astype(float)
    for node_ids, *values in best_splits:
        gain[node_ids], last_bin[node_ids], level.counts[node_ids], left[node_ids] = (
            values
        )

    split_nodes = level.split = np.flatnonzero(gain > 0)
    level.last_bin, level.gain, level.finished = (
        last_bin[split_nodes],
        gain[split_nodes],
        [],
    )
    child_counts = np.hstack(
        [left[split_nodes], level.counts[split_nodes] - left[split_nodes]]
    )
    next_level = _TreeLevel(
        level.tree[split_nodes].repeat(2),
        derive_child_salts(level.salt[split_nodes]),
        child_counts.reshape(-1, 3),
    )
    children = 2 * np.cumsum(gain > 0)[:, None] - [2, 1]
    next_level.finished = [
        (children[node_ids].ravel(), splits)
        for node_ids, splits in deeper_splits
        if len(node_ids)
    ]
    return next_level


def _routes(
    layers: Sequence[_TreeLevel], active_nodes: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Return the trees that have active nodes and, per depth, the splits on the paths to those nodes.

    Each step holds the splits' last left bins and child indices. Nodes are reindexed among those on a path, and a
    child that leads to no active node is -1.
    """
    steps, targets = [], active_nodes
    for level in reversed(layers[:-1]):
        children = np.full((len(level.split), 2), -1, dtype=np.int32)
        children.ravel()[targets] = np.arange(len(targets))
        on_path = children.max(axis=1) >= 0
        steps.append((level.last_bin[on_path], children[on_path].ravel()))
        targets = level.split[on_path]
    return targets, steps[::-1]


def _compute_level_stats(
    feature_of_bin: np.ndarray,
    recipe: GrowthConfig,
    steps: Sequence[tuple],
    large_salts: np.ndarray,
    firsts: np.ndarray,
    items: Iterator[tuple],
) -> KeyedStatistics:
    """Yield one partition's histogram for each slice of large nodes and its samples for each batch of small nodes.

    Small nodes are indexed after the large ones, and ``firsts`` holds each batch's start offset among the small nodes.
    Slices and batches are emitted as they complete, so only a few are in memory at a time.
    """
    blocks = []
    held_out_parts = np.unique(recipe.held_out)[:, None]
    for block in map(Block._make, items):
        if len(train_rows := np.flatnonzero(block.trains(held_out_parts).any(axis=0))):
            blocks.append([column.take(train_rows, axis=0) for column in block[1:]])
    if not blocks:
        return
    block = Block((), *map(np.concatenate, zip(*blocks)))
    (num_rows, num_features), num_bins, num_large = (
        block.x.shape,
        len(feature_of_bin),
        len(large_salts),
    )
    label = block.label.astype(np.int8)
    first_bins = feature_of_bin.searchsorted(np.arange(num_features)).astype(np.int16)
    compact = (block.x - first_bins).astype(
        np.min_scalar_type(np.bincount(feature_of_bin).max() - 1)
    )
    thresholds = (np.arange(num_bins) - first_bins[feature_of_bin]).astype(
        compact.dtype
    )
    splits = [
        (thresholds[last_bin], feature_of_bin[last_bin], children.astype(np.intp))
        for last_bin, children in steps
    ]

    def route_samples(trees: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node, row and (positive, total) bootstrap counts of samples in active nodes, sorted by node."""
        is_train = block.trains(recipe.held_out[trees, None])
        draws = (recipe.salts[trees, None] | np.uint64(1)) * block.draw
        sample_idx = np.flatnonzero(
            is_train & (draws >= _POISSON_CDF_BOUNDS[0])
            if recipe.bootstrap
            else is_train
        )
        node = sample_idx // num_rows
        row_offset = (sample_idx - node * num_rows) * num_features
        node = node + trees.start
        for threshold, feature, children in splits:
            node = take_unchecked(
                children,
                2 * node
                + (
                    take_unchecked(compact, row_offset + take_unchecked(feature, node))
                    > take_unchecked(threshold, node)
                ),
            )
            if node.min(initial=0) < 0:
                active = np.flatnonzero(node >= 0)
                sample_idx = take_unchecked(sample_idx, active)
                node = take_unchecked(node, active)
                row_offset = take_unchecked(row_offset, active)
        order = np.sort(node << 32 | np.arange(len(node))) & 0xFFFFFFFF
        row = take_unchecked(row_offset, order) // num_features
        bootstrap_counts = np.ones(len(node), dtype=np.int8)
        if recipe.bootstrap:
            sample_draws = take_unchecked(draws, take_unchecked(sample_idx, order))
            bootstrap_counts = sum(
                (
                    (sample_draws >= bound).view(np.int8)
                    for bound in _POISSON_CDF_BOUNDS[1:]
                ),
                bootstrap_counts,
            )
        return (
            take_unchecked(node, order),
            row,
            np.array([bootstrap_counts * take_unchecked(label, row), bootstrap_counts]),
        )

    def build_histograms(
        node: np.ndarray, row: np.ndarray, measures: np.ndarray
    ) -> KeyedStatistics:
        def get_bins(chunk: slice) -> np.ndarray:
            if recipe.features_per_split == num_features:
                return block.x.take(row[chunk], axis=0)
            chunk_nodes = node[chunk]
            sizes = np.diff(
                chunk_nodes.searchsorted(np.arange(chunk_nodes[0], chunk_nodes[-1] + 2))
            )
            features = sample_features(
                large_salts[chunk_nodes[0] : chunk_nodes[-1] + 1],
                num_features,
                recipe.features_per_split,
            ).T
            relative_bins = take_unchecked(
                compact, features.repeat(sizes, axis=1) + row[chunk] * num_features
            )
            return (relative_bins + first_bins[features].repeat(sizes, axis=1)).T

        return node_histograms(node, get_bins, measures, num_bins)

    def build_batches(
        node: np.ndarray, row: np.ndarray, measures: np.ndarray
    ) -> KeyedStatistics:
        if len(node):
            lo, hi = firsts.searchsorted(node[[0, -1]] - num_large, "right").tolist()
            bounds = [0, *node.searchsorted(num_large + firsts[lo:hi]), len(node)]
            for key, (start, stop) in enumerate(
                pairwise(bounds), lo - 1 + -(-num_large // nodes_per_slice(num_bins))
            ):
                small_node_ids = (node[start:stop] - num_large).astype(np.int32)
                yield key, (
                    small_node_ids,
                    compact.take(row[start:stop], axis=0),
                    measures[:, start:stop].T,
                )

    trees_per_chunk = max(_MEMBERS_AT_ONCE // num_rows, 1)
    buffers = {build_histograms: {}, build_batches: {}}
    for start in range(0, len(recipe.salts), trees_per_chunk):
        node, row, measures = route_samples(slice(start, start + trees_per_chunk))
        small_start = node.searchsorted(num_large)
        for builder, samples in (
            (build_histograms, slice(small_start)),
            (build_batches, slice(small_start, None)),
        ):
            for key, stats in builder(
                node[samples], row[samples], measures[:, samples]
            ):
                if key not in buffers[builder]:
                    yield from (
                        (prev_key, _merge_level_stats(*parts))
                        for prev_key, parts in buffers[builder].items()
                    )
                    buffers[builder] = {key: []}
                buffers[builder][key].append(stats)
    yield from (
        (key, _merge_level_stats(*parts))
        for buffer in buffers.values()
        for key, parts in buffer.items()
    )


def _merge_level_stats(*parts: Statistics) -> Statistics:
    """Sum a slice's histograms, or concatenate a batch's samples (identified by their 2-D bin array)."""
    if len(parts) == 1:
        return parts[0]
    return (
        tuple(map(np.concatenate, zip(*parts)))
        if parts[0][1].ndim == 2
        else merge_tallies(*parts)
    )


def _grow_subtree_batch(
    feature_of_bin: np.ndarray,
    subtrees: GrowthConfig,
    places: np.ndarray,
    compact: np.ndarray,
    measures: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Grow the subtrees of a batch's nodes from the samples shuffled from all partitions, and return their splits."""
    x = compact + feature_of_bin.searchsorted(np.arange(compact.shape[1])).astype(
        np.int16
    )
    node_range = slice(int(places.min()), int(places.max()) + 1)
    return grow_subtrees(
        feature_of_bin,
        subtrees.of_trees(node_range),
        places.astype(np.intp) - node_range.start,
        x,
        measures.T,
    )


def _best_splits(
    feature_of_bin: np.ndarray,
    class_weights: np.ndarray,
    min_split: int,
    min_leaf: int,
    number: int,
    tally: SparseHistogram,
) -> tuple[np.ndarray, ...]:
    """Return a slice's nodes, each with its best gain, that split's last left bin, and its total and left counts."""
    node, last_bin = np.divmod(tally[0].astype(np.intp), len(feature_of_bin))
    counts = np.array(tally[1:], dtype=np.int64)
    starts = np.flatnonzero(
        np.diff(node * len(feature_of_bin) + feature_of_bin[last_bin], prepend=-1)
    )
    lengths = np.diff(starts, append=len(node))
    cumulative = np.cumsum(counts, axis=1)
    left = (
        cumulative - (cumulative[:, starts] - counts[:, starts]).repeat(lengths, axis=1)
    ).astype(float)
    total = left[:, starts + lengths - 1].repeat(lengths, axis=1)
    node += number * nodes_per_slice(len(feature_of_bin))

    candidates = np.flatnonzero(
        (left[2] >= min_leaf)
        & (total[2] - left[2] >= min_leaf)
        & (total[2] >= min_split)
    )
    gain = np.zeros(len(node))
    gain[candidates] = impurity_decrease(
        left.take(candidates, axis=1),
        (total - left).take(candidates, axis=1),
        class_weights[node[candidates]],
    )
    node_starts = np.flatnonzero(np.diff(node, prepend=-1))
    maxima = np.flatnonzero(
        gain
        == np.maximum.reduceat(gain, node_starts).repeat(
            np.diff(node_starts, append=len(node))
        )
    )
    best = maxima[maxima.searchsorted(node_starts)]
    return (
        node[best],
        gain[best],
        last_bin[best].astype(np.int16),
        total[:, best].T,
        left[:, best].T,
    )


def _assemble_trees(
    layers: Sequence[_TreeLevel], bins: Bins, class_weights: np.ndarray
) -> list[Tree]:
    """Group the nodes of all levels into trees. A tree with an empty sample is a single leaf that predicts 0.5."""
    tree = np.concatenate([level.tree for level in layers])
    counts = np.vstack([level.counts for level in layers]).T
    feature = np.full(len(tree), -1)
    threshold = np.zeros(len(tree))
    gain = np.zeros(len(tree))
    children = np.arange(len(tree)).repeat(2).reshape(-1, 2)
    offset = 0
    for level in layers:
        split_nodes = offset + level.split
        offset = offset + len(level.tree)
        feature[split_nodes], threshold[split_nodes], gain[split_nodes] = (
            bins.feature[level.last_bin],
            bins.upper[level.last_bin],
            level.gain,
        )
        children[split_nodes] = offset + np.arange(2 * len(split_nodes)).reshape(-1, 2)
    cover = weighted_counts(counts, class_weights[tree])
    leaf_value = np.divide(
        counts[0] * class_weights[tree, 1],
        cover,
        out=np.full(len(tree), 0.5),
        where=cover > 0,
    )
    return [
        Tree(
            feature[nodes],
            threshold[nodes],
            nodes.searchsorted(children[nodes]),
            leaf_value[nodes],
            cover[nodes],
            gain[nodes],
        )
        for nodes in np.split(
            np.argsort(tree, kind="stable"), np.cumsum(np.bincount(tree))[:-1]
        )
    ]
