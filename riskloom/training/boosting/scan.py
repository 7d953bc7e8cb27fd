"""Executor-side boosting steps: per-round setup of each fit's next tree, and per-level histogram aggregation.

The per-block state is a tuple of the margins keyed by fit ID, a bitmap of each fit's sampled rows, and the gradients
and Hessians of the sampled rows only. The last two follow the order of the fits in the round. Margins, gradients and
Hessians are stored as integers in units of their grids. Blocks use the columnar layout of :func:`by_columns`.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np

from riskloom.models.predictors import sigmoid
from riskloom.training.blocks import Block
from riskloom.training.boosting.growth import GRADIENT_GRID, MARGIN_GRID
from riskloom.training.histograms import (
    SparseHistogram,
    column_histograms,
    merge_tallies,
    narrowed,
    nodes_per_slice,
    take_unchecked,
)
from riskloom.training.passes import KeyedStatistics

_BLOCK_ROWS = 1 << 16
_BLOCKS_PER_MERGE = 32
_MAX_CACHED_CUTS = 1024


class TreeStart(NamedTuple):
    """Inputs for a fit's next tree: the last tree's leaf ``conditions`` and values (``steps``), and sampling settings."""

    fit: int
    conditions: np.ndarray
    steps: np.ndarray
    held_out: int
    class_weights: np.ndarray
    row_share: float
    row_salt: int


def by_columns(feature_of_bin: np.ndarray, items: Iterator[tuple]) -> Iterator[tuple]:
    """Concatenate binned blocks into larger columnar blocks, downcast to the smallest dtypes for fast scans.

    ``x`` has one row per feature, with bin indices relative to that feature's first bin.
    """

    def concat_blocks(blocks: Sequence[tuple]) -> tuple:
        block = Block(*map(np.concatenate, zip(*blocks)))
        x = block.x - _feature_bin_offsets(feature_of_bin).astype(block.x.dtype)
        columns = np.ascontiguousarray(
            x.T, dtype=np.min_scalar_type(np.bincount(feature_of_bin).max() - 1)
        )
        return (), columns, narrowed(block.label), narrowed(block.part), block.draw

    buffer, num_rows = [], 0
    for item in items:
        buffer.append(item)
        if (num_rows := num_rows + len(Block(*item).label)) >= _BLOCK_ROWS:
            yield concat_blocks(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield concat_blocks(buffer)


def start_trees(
    feature_of_bin: np.ndarray,
    starts: Sequence[TreeStart],
    block: Block,
    state: tuple | None,
) -> tuple:
    """Compute a block's state for a new round. Finished fits are dropped, and new fits start at margin 0."""
    num_rows = len(block.label)
    prev_margins = state[0] if state else {}
    matcher = _make_condition_matcher(block.x, feature_of_bin)
    margins, sample_bitmaps, derivatives = {}, [], []
    for start in starts:
        leaf_ids, _ = _decode_bitmaps(matcher(start.conditions), num_rows)
        margin = take_unchecked(start.steps, leaf_ids)
        margin += prev_margins.get(start.fit, 0)

        is_sampled = block.trains(start.held_out) & block.chance(
            start.row_share, start.row_salt
        )
        row_indices = np.flatnonzero(is_sampled)
        label = take_unchecked(block.label, row_indices)
        p = sigmoid(take_unchecked(margin, row_indices) * MARGIN_GRID)
        weight = start.class_weights.take(label)
        margins[start.fit] = narrowed(margin)
        sample_bitmaps.append(np.packbits(is_sampled))
        derivatives.append([weight * (p - label), weight * p * (1 - p)])
    return (
        margins,
        np.array(sample_bitmaps),
        narrowed(np.rint(np.hstack(derivatives) / GRADIENT_GRID)),
    )


def margins_only(state: tuple) -> tuple:
    """Reduce a state to its margins, which are all that the next round needs."""
    return state[:1]


def measure_level(
    feature_of_bin: np.ndarray,
    features: np.ndarray,
    owners: np.ndarray,
    conditions: np.ndarray,
    judged: Sequence[tuple[int, int]],
    pairs: Iterator[tuple],
) -> KeyedStatistics:
    """Yield a partition's histograms: held-out margins per ``judged`` (fit, part), then gradients per slice of nodes.

    Node ``i`` contains the rows sampled by fit ``owners[i]`` that satisfy ``conditions[i]``.
    Only the features selected by the mask ``features[owners[i]]`` are aggregated.
    """
    num_bins = len(feature_of_bin)
    step = nodes_per_slice(len(feature_of_bin))
    bin_offsets = _feature_bin_offsets(feature_of_bin)
    sums = np.zeros((3, len(owners) * num_bins), dtype=np.int64)
    margin_histograms = [[] for _ in judged]
    starts = np.union1d(
        np.flatnonzero(np.diff(owners, prepend=-1)), np.arange(0, len(owners), step)
    ).tolist()
    for (_, x, label, part, _), (margins, sample_bitmaps, derivatives) in pairs:
        for partials, (fit_id, held_out) in zip(margin_histograms, judged):
            row_indices = np.flatnonzero(part == held_out)
            partials.append(
                (
                    margins[fit_id].take(row_indices),
                    label.take(row_indices),
                    np.ones(len(row_indices), dtype=np.int8),
                )
            )
            if len(partials) > _BLOCKS_PER_MERGE:
                partials[:] = [merge_tallies(*partials)]
        sample_sizes = np.bitwise_count(sample_bitmaps).sum(axis=1, dtype=np.intp)
        matcher = _make_condition_matcher(x, feature_of_bin)
        for start, stop in pairwise([*starts, len(owners)]):
            owner = owners[start]
            node_ids, matched_bitmap = _decode_bitmaps(
                matcher(conditions[start:stop]), len(label)
            )
            row_indices = (
                np.unpackbits(matched_bitmap & sample_bitmaps[owner])
                .view(bool)
                .nonzero()[0]
            )
            if len(row_indices):
                grad_hess = take_unchecked(
                    derivatives,
                    sample_sizes[:owner].sum()
                    + _bitmap_rank(sample_bitmaps[owner], row_indices),
                    axis=1,
                )
                columns = compress(zip(bin_offsets, x), features[owner])
                histograms = column_histograms(
                    take_unchecked(node_ids, row_indices),
                    row_indices,
                    columns,
                    grad_hess,
                    num_bins,
                )
                sums[
                    :, start * num_bins : start * num_bins + histograms.shape[1]
                ] += histograms

    yield from (
        (key, merge_tallies(*partials))
        for key, partials in enumerate(margin_histograms)
        if partials
    )
    for key, start in enumerate(range(0, sums.shape[1], step * num_bins), len(judged)):
        nonempty_cells = np.flatnonzero(sums[2, start : start + step * num_bins])
        yield key, (
            nonempty_cells.astype(np.uint16),
            *map(narrowed, sums.take(start + nonempty_cells, axis=1)),
        )


def auc_of(tally: SparseHistogram) -> float | None:
    """Compute the ROC AUC from the positive and total counts per margin, or ``None`` if only one class is present."""
    positives = tally[1].astype(float)
    negatives = tally[2].astype(float) - tally[1]
    num_pairs = positives.sum() * negatives.sum()
    return (
        float((positives * (np.cumsum(negatives) - negatives / 2)).sum() / num_pairs)
        if num_pairs
        else None
    )


def _make_condition_matcher(
    columns: np.ndarray, feature_of_bin: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each list of conditions to a bitmap of the block's rows that satisfy all of them.

    Split bitmaps are cached and shared by all fits.
    """
    bin_offsets = _feature_bin_offsets(feature_of_bin).tolist()
    num_bytes = -(-columns.shape[1] // 8)

    @lru_cache(_MAX_CACHED_CUTS)
    def get_split_bitmaps(last_bin: int) -> tuple[np.ndarray, np.ndarray]:
        feature = feature_of_bin[last_bin]
        above = np.packbits(columns[feature] > last_bin - bin_offsets[feature])
        return ~above, above

    def match_conditions(conditions: np.ndarray) -> np.ndarray:
        bitmaps = np.empty((len(conditions), num_bytes), dtype=np.uint8)
        trie_root = (np.uint8(255), {})
        for bitmap, rule in zip(bitmaps, conditions.tolist()):
            matched, children = trie_root
            for condition in dict.fromkeys(rule):
                if condition not in children:
                    children[condition] = (
                        matched & get_split_bitmaps(condition >> 1)[condition & 1],
                        {},
                    )
                matched, children = children[condition]
            bitmap[:] = matched
        return bitmaps

    return match_conditions


def _decode_bitmaps(
    bitmaps: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given disjoint bitmaps, return the index of the one containing each row, and their union. Mutates ``bitmaps``.

    Merging adjacent bitmaps yields the index one bit at a time, so only a few bitmaps are ever unpacked.
    """
    bitmap_indices = np.zeros(num_rows, dtype=np.min_scalar_type(len(bitmaps)))
    for bit in range((len(bitmaps) - 1).bit_length()):
        bitmaps, odd = bitmaps[::2], bitmaps[1::2]
        bitmap_indices += np.unpackbits(
            np.bitwise_or.reduce(odd), count=num_rows
        ) * bitmap_indices.dtype.type(1 << bit)
        bitmaps[: len(odd)] |= odd
    return bitmap_indices, bitmaps[0]


def _bitmap_rank(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each of ``positions``, whose own bits must be set."""
    cum_counts = np.bitwise_count(bitmap).cumsum(dtype=np.intp)
    byte_indices = positions >> 3
    return take_unchecked(cum_counts, byte_indices) - np.bitwise_count(
        take_unchecked(bitmap, byte_indices) << (positions & 7).astype(np.uint8)
    )


def _feature_bin_offsets(feature_of_bin: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(feature_of_bin, prepend=-1))
