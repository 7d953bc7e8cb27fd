"""Histogram-based split finding for boosted trees."""

import heapq
import math
from typing import NamedTuple

import numpy as np

from riskloom.models.predictors import Tree
from riskloom.training.binning import Bins
from riskloom.training.boosting.params import BoostingParams

ROOT = 1

# Gradients quantized to this grid sum exactly, so the trees do not depend on how rows are partitioned.
GRADIENT_GRID = 2.0**-20
# Margins quantized to this grid have bounded cardinality, so their histogram gives the exact AUC without a sort.
MARGIN_GRID = 2.0**-16
_MAX_NEWTON_STEP = 20.0


class GradientStats(NamedTuple):
    """Gradient sum, Hessian sum and row count of a set of rows, as scalars or arrays."""

    gradient: np.ndarray
    hessian: np.ndarray
    rows: np.ndarray


class GrowingTree:
    """A tree under construction. Nodes are identified by path: the children of ``n`` are ``2n`` and ``2n + 1``.

    ``features`` is a mask of the features available for splitting. ``splits`` maps each evaluated node to its best
    split, as the gain and the last bin of the left child. ``sums`` holds each node's :class:`GradientStats` as a list.
    ``conditions`` holds each node's predicates from the root down: ``2b`` for "bin <= b" and ``2b + 1`` for "bin > b".
    ``to_sum`` lists the nodes whose histograms are needed next; the tree is complete when it is empty.
    """

    def __init__(self, params: BoostingParams, bins: Bins, features: np.ndarray):
        self.params = params
        self.bins = bins
        self.features = features
        self.splits: dict[int, tuple[float, int]] = {}
        self.sums: dict[int, list[float]] = {}
        self.conditions: dict[int, tuple[int, ...]] = {ROOT: ()}
        self._usable = np.flatnonzero(features[bins.feature])
        self._laps = (np.cumsum(features) - 1.0)[bins.feature[self._usable]]
        self._divisible = {ROOT} if params.max_depth != 0 else set()
        self._histograms: dict[int, np.ndarray] = {}
        self._lay_out()

    def rows(self, path: int) -> float:
        """Return the number of sampled rows in a node, or infinity if it is not yet known."""
        return self.sums[path][-1] if path in self.sums else math.inf

    def extend(self, histograms: np.ndarray) -> None:
        """Grow the tree from the histograms of the ``to_sum`` nodes, given as an array of shape (3, nodes, bins)."""
        by_path = dict(
            zip(
                self.to_sum,
                histograms.take(self._usable, axis=2).swapaxes(0, 1),
                strict=True,
            )
        )
        self._histograms = {
            path: (
                by_path[path]
                if path in by_path
                else self._histograms[path // 2] - by_path[path ^ 1]
            )
            for path in self._open
        }
        best_splits = self._best_splits(
            np.stack(list(self._histograms.values()), axis=1)
        )
        for path, gain, last_bin, node_stats, *child_stats in zip(
            self._open, *(values.tolist() for values in best_splits)
        ):
            self.splits[path], self.sums[path] = (gain, last_bin), node_stats
            for side, stats in enumerate(child_stats):
                child = 2 * path + side
                conditions = (*self.conditions[path], 2 * last_bin + side)
                self.sums[child], self.conditions[child] = stats, conditions
                if len(conditions) != self.params.max_depth and self._fills(
                    GradientStats(*stats), 2
                ):
                    self._divisible.add(child)
        self._lay_out()

    def as_tree(self) -> Tree:
        """Return the tree built so far, with its nodes in the order of ``paths``."""
        num_nodes = len(self.paths)
        feature = np.full(num_nodes, -1)
        last_bin = np.zeros(num_nodes, dtype=np.intp)
        gain = np.zeros(num_nodes)
        children = np.repeat(np.arange(num_nodes), 2).reshape(num_nodes, 2)
        for left, node in zip(range(1, num_nodes, 2), self._taken):
            gain[node], last_bin[node] = self.splits[self.paths[node]]
            feature[node], children[node] = self.bins.feature[last_bin[node]], (
                left,
                left + 1,
            )
        stats = GradientStats(
            *np.array([self.sums.get(path, [0.0] * 3) for path in self.paths]).T
        )
        step = np.clip(self._newton_step(stats), -_MAX_NEWTON_STEP, _MAX_NEWTON_STEP)
        leaf_values = np.where(
            feature < 0,
            round_to_grid(self.params.learning_rate * step, MARGIN_GRID),
            0.0,
        )
        return Tree(
            feature, self.bins.upper[last_bin], children, leaf_values, stats.rows, gain
        )

    def _lay_out(self) -> None:
        """Rebuild the tree best-first from the known splits. At the leaf limit, a new split may displace an old one."""
        heap = []
        new_paths = (ROOT,)
        max_leaves = self.params.leaves or math.inf
        self.paths, self._open, self._taken = [ROOT], [], []
        while len(self._taken) + 1 < max_leaves or not self.splits:
            for index, path in enumerate(new_paths, len(self.paths) - len(new_paths)):
                if path in self.splits:
                    if (gain := self.splits[path][0]) > self.params.min_gain:
                        heapq.heappush(heap, (-gain, path, index))
                elif path in self._divisible:
                    self._open.append(path)
            if not heap:
                break
            _, path, index = heapq.heappop(heap)
            self._taken.append(index)
            self.paths += (new_paths := (2 * path, 2 * path + 1))
        self.to_sum = sorted(
            {
                path if path == ROOT else min(path & ~1, path | 1, key=self.rows)
                for path in self._open
            }
        )

    def _newton_step(self, stats: GradientStats) -> np.ndarray:
        return stats.gradient / (-self.params.l2 - GRADIENT_GRID - stats.hessian)

    def _fills(self, stats: GradientStats, num_leaves: int) -> np.ndarray:
        return (stats.rows >= num_leaves * self.params.min_leaf) & (
            stats.hessian >= num_leaves * self.params.min_child_weight
        )

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best gain, the last bin of the left child, and the stats of the node and both children."""
        cumulative = np.cumsum(histograms, axis=2)
        totals = cumulative[:, :, [self._laps.searchsorted(1) - 1]]
        # Each feature's bins cover all of the node's rows, so subtract one node total per preceding feature.
        left = cumulative - totals * self._laps
        right = totals - left

        def loss_change(stats: np.ndarray) -> np.ndarray:
            return stats[0] * self._newton_step(GradientStats(*stats)) / 2

        is_valid = self._fills(GradientStats(*left), 1) & self._fills(
            GradientStats(*right), 1
        )
        gain = (loss_change(totals) - loss_change(left) - loss_change(right)) * is_valid
        nodes = np.arange(len(gain))
        best = gain.argmax(axis=1)
        return (
            gain[nodes, best],
            self._usable[best],
            totals[:, :, 0].T,
            left[:, nodes, best].T,
            right[:, nodes, best].T,
        )


def round_to_grid(values: np.ndarray, grid: float) -> np.ndarray:
    """Round values to the nearest multiple of ``grid``."""
    return np.rint(values / grid) * grid
