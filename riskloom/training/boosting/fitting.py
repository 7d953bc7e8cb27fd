"""The training loop that grows the trees of all boosted fits on a training set, round by round, until each stops."""

import threading
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import (
    FIRST_COMPLETED,
    CancelledError,
    Future,
    ThreadPoolExecutor,
    wait,
)
from functools import partial
from itertools import batched, count, groupby
from typing import Self

import numpy as np
from pyspark import RDD, inheritable_thread_target

from riskloom.models.predictors import TreeEnsemble, Tree
from riskloom.runtime import PrePickled
from riskloom.training.binning import Bins, binned_blocks
from riskloom.training.blocks import BlockState, cache_blocks, rebalance_to_cores
from riskloom.training.boosting import scan
from riskloom.training.boosting.growth import (
    GRADIENT_GRID,
    MARGIN_GRID,
    GrowingTree,
    round_to_grid,
)
from riskloom.training.dataset import FitSpec, FitResult, TrainingSet
from riskloom.training.histograms import (
    BYTES_PER_CELL,
    SparseHistogram,
    merge_tallies,
    nodes_per_slice,
    slice_sizes,
)
from riskloom.training.passes import FEW_PARTITIONS, merge_partitions

# After an executor is lost, its margins are recomputed from the last checkpoint. This interval bounds that work.
ROUNDS_PER_CHECKPOINT = 8
# A margin histogram has nearly one entry per held-out row. Above this row count, only its AUC is sent to the driver.
COLLECTED_MARGINS = 1 << 15
# A large table's histograms are merged on the executors, unless a level's total size is too small to justify a shuffle.
COLLECTED_HISTOGRAM_BYTES = 1 << 18
# Sharing a scan amortizes its fixed cost, but each fit then waits for the deepest tree and every other split search.
FITS_PER_WORKER = 30
MAX_WORKERS = 2


def fit_boosters(data: TrainingSet, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Train all fits to completion. A fit without held-out rows keeps all of its trees."""
    return [future.result() for future in _submit_fits(data, fits)]


def boosted_aucs(
    data: TrainingSet, fits: Sequence[FitSpec]
) -> Iterator[dict[int, float | None]]:
    """Yield held-out AUCs, keyed by index in ``fits``, as the fits complete."""
    pending = {future: index for index, future in enumerate(_submit_fits(data, fits))}
    while pending:
        completed = {
            pending.pop(done): done.result().metrics
            for done in wait(pending, return_when=FIRST_COMPLETED).done
        }
        yield {
            index: metrics["round_auc"][metrics["best_round"] - 1]
            for index, metrics in completed.items()
        }


def _submit_fits(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Future]:
    fits_by_bins = groupby(fits, lambda fit: fit.params.bins)
    return [
        future
        for max_bins, group in fits_by_bins
        for future in data.shared(BoostingLoop, max_bins).submit(list(group))
    ]


class _Booster:
    """Driver-side state of one fit between scans. The ``outcome`` future resolves when the fit stops."""

    def __init__(self, number: int, fit: FitSpec, data: TrainingSet, bins: Bins):
        self.number = number
        self.params = fit.params
        self.held_out = fit.held_out
        self.bins = bins
        profile = data.profile(fit.held_out)
        odds = profile.positives / profile.negatives
        self.class_weights = np.array([1.0, 1 / odds if self.params.balanced else 1.0])
        self.intercept = (
            0.0
            if self.params.balanced
            else float(round_to_grid(np.log(odds), MARGIN_GRID))
        )
        self.trees: list[Tree] = []
        self.aucs: list[float | None] = []
        self.growing: GrowingTree | None = None
        self.best_round, self.outcome = 0, Future()

    def start_tree(self) -> scan.TreeStart:
        """Finalize the current tree, and sample the features and rows for the next one."""
        conditions, leaf_values = (
            self._close_tree() if self.growing else ([()], np.array([self.intercept]))
        )
        params = self.params
        tree_index = len(self.trees)
        num_features = self.bins.feature[-1] + 1
        shuffled = np.random.default_rng([params.seed, 0, tree_index]).permutation(
            num_features
        )
        self.growing = GrowingTree(
            params,
            self.bins,
            shuffled < max(1, round(params.feature_share * num_features)),
        )
        salt = int(
            np.random.default_rng(
                [params.seed, 1, tree_index // params.redraw_period]
            ).integers(2**63)
        )
        leaves = np.array(conditions, dtype=np.uint16), (
            leaf_values / MARGIN_GRID
        ).astype(np.int64)
        return scan.TreeStart(
            self.number,
            *leaves,
            self.held_out,
            self.class_weights,
            params.row_share,
            salt
        )

    def judge(self, auc: float | None) -> None:
        """Record the held-out AUC of the finalized trees, and stop once ``patience`` or ``max_rounds`` is reached."""
        self.aucs.append(auc)
        if auc is None or not self.best_round or auc > self.aucs[self.best_round - 1]:
            self.best_round = len(self.aucs)
        if len(self.aucs) >= min(
            self.params.max_rounds, self.best_round + self.params.patience
        ):
            ensemble = TreeEnsemble(
                tuple(self.trees[: self.best_round]), self.intercept
            )
            self.outcome.set_result(
                FitResult(
                    ensemble, {"best_round": self.best_round, "round_auc": self.aucs}
                )
            )

    def to_sum(self) -> list[int]:
        return [] if self.outcome.done() else self.growing.to_sum

    def _close_tree(self) -> tuple[list[tuple], np.ndarray]:
        """Finalize the current tree and return the conditions and values of its leaves.

        Each leaf's conditions are padded to the same length by repeating the last one.
        """
        tree = self.growing.as_tree()
        self.trees.append(tree)
        leaf_rules = [
            self.growing.conditions[path]
            for path, feature in zip(self.growing.paths, tree.feature)
            if feature < 0
        ]
        depth = max(map(len, leaf_rules))
        return [
            rule + rule[-1:] * (depth - len(rule)) for rule in leaf_rules
        ], tree.leaf[tree.feature < 0]


class _FitWorker:
    """A group of fits that share scans, and the driver thread that runs them."""

    def __init__(self):
        self.joining: deque[_Booster] = deque()
        self.thread = ThreadPoolExecutor(1)
        self._outcomes = []

    def admit(self, boosters: Sequence[_Booster]) -> None:
        self._outcomes = self.unfinished() + [booster.outcome for booster in boosters]
        self.joining.extend(boosters)

    def unfinished(self) -> list[Future]:
        return [future for future in self._outcomes if not future.done()]


class BoostingLoop:
    """Runs fits from any number of callers in shared scans. A newly submitted fit starts at the next round.

    Large numbers of fits are spread across independent worker threads, so the executors can scan for one worker
    while another is searching for splits or launching its next job.

    The binned rows are written once. Each round adds the latest trees to the per-block margins and computes each
    fit's row sample and gradients, which the per-level scans then only read. Checkpoints contain only the margins.
    """

    def __init__(self, data: TrainingSet, max_bins: int):
        self._data, (self._bins, binned_rdd) = data, data.shared(
            binned_blocks, max_bins
        )
        self._blocks = cache_blocks(
            rebalance_to_cores(binned_rdd).mapPartitions(
                partial(scan.by_columns, self._bins.feature)
            )
        )
        self._measure = PrePickled(partial(scan.measure_level, self._bins.feature))
        self._numbers = count()
        self._lanes = [_FitWorker() for _ in range(MAX_WORKERS)]
        self._admitting = threading.Lock()
        self._closed = False

    def submit(self, fits: Sequence[FitSpec]) -> list[Future]:
        """Start the fits and return a future :class:`FitResult` for each."""
        boosters = [
            _Booster(next(self._numbers), fit, self._data, self._bins) for fit in fits
        ]
        with self._admitting:
            for batch in batched(boosters, FITS_PER_WORKER):
                # Pick the first worker with capacity for the batch, falling back to the least loaded.
                worker = min(
                    self._lanes,
                    key=lambda worker: max(
                        len(worker.unfinished()) + len(batch), FITS_PER_WORKER
                    ),
                )
                worker.admit(batch)
                worker.thread.submit(
                    inheritable_thread_target(self._data.spark)(self._run),
                    worker.joining,
                )
        return [booster.outcome for booster in boosters]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._closed = True
        for worker in self._lanes:
            worker.thread.shutdown()
        self._blocks.unpersist()

    def _run(self, pending: deque[_Booster]) -> None:
        boosters: list[_Booster] = []
        try:
            with BlockState(self._data.spark, self._blocks) as state:
                for finished_rounds in count():
                    boosters = [
                        booster for booster in boosters if not booster.outcome.done()
                    ]
                    boosters += [pending.popleft() for _ in range(len(pending))]
                    if not boosters:
                        return
                    if self._closed:
                        raise CancelledError("the training set was closed")
                    if finished_rounds and finished_rounds % ROUNDS_PER_CHECKPOINT == 0:
                        state.save(scan.margins_only)
                    self._grow_trees(state, boosters)
        except BaseException as error:
            for booster in boosters:
                if not booster.outcome.done():
                    booster.outcome.set_exception(error)

    def _grow_trees(self, state: BlockState, boosters: Sequence[_Booster]) -> None:
        """Run one boosting round. The root-level scan also evaluates the trees built so far."""
        state.update(
            partial(
                scan.start_trees,
                self._bins.feature,
                [booster.start_tree() for booster in boosters],
            )
        )
        self._grow_level(
            state.pairs,
            boosters,
            judged=[booster for booster in boosters if booster.trees],
        )
        while any(booster.to_sum() for booster in boosters):
            self._grow_level(state.pairs, boosters, judged=[])

    def _grow_level(
        self, pairs: RDD, boosters: Sequence[_Booster], judged: Sequence[_Booster]
    ) -> None:
        data = self._data
        num_bins = len(self._bins)
        num_evals = len(judged)
        num_tasks = pairs.getNumPartitions()
        pending_paths = [booster.to_sum() for booster in boosters]
        nodes = [
            (booster.growing, path)
            for booster, paths in zip(boosters, pending_paths)
            for path in paths
        ]
        owners = np.repeat(np.arange(len(boosters)), list(map(len, pending_paths)))
        conditions = np.array(
            [tree.conditions[path] for tree, path in nodes], dtype=np.uint16
        )
        values_per_task = (
            np.array([tree.rows(path) for tree, path in nodes])
            * len(data.features)
            / num_tasks
        )
        feature_masks = np.array([booster.growing.features for booster in boosters])
        held_out = [(booster.number, booster.held_out) for booster in judged]
        held_out_counts = [data.part_rows(booster.held_out) for booster in judged]
        sizes = [BYTES_PER_CELL * n / num_tasks for n in held_out_counts] + slice_sizes(
            values_per_task, num_bins
        ).tolist()
        # The scan runs at most one task per core, so only the training set's partition count reflects the table size.
        is_small = (
            data.partitions <= FEW_PARTITIONS
            or num_tasks * sum(sizes) <= COLLECTED_HISTOGRAM_BYTES
        )

        merged = merge_partitions(
            pairs,
            partial(self._measure, feature_masks, owners, conditions, held_out),
            sizes,
            merge_tallies,
            lambda key, hist: scan.auc_of(hist) if key < num_evals else hist,
            is_small and max(held_out_counts, default=0) <= COLLECTED_MARGINS,
        )
        for key, booster in enumerate(judged):
            booster.judge(merged.pop(key, None))
        histograms = _to_dense_histograms(
            {key - num_evals: hist for key, hist in merged.items()},
            len(nodes),
            num_bins,
        )
        stop = 0
        for booster, paths in zip(boosters, pending_paths):
            start, stop = stop, stop + len(paths)
            if paths:
                booster.growing.extend(histograms[:, start:stop])


def _to_dense_histograms(
    slices: dict[int, SparseHistogram], nodes: int, num_bins: int
) -> np.ndarray:
    """Expand sparse slices into a dense array of gradient sums, Hessian sums and row counts by node and bin."""
    histograms = np.zeros((3, nodes * num_bins))
    for slice_index, (cells, *sums) in slices.items():
        indices = (
            cells.astype(np.intp) + slice_index * nodes_per_slice(num_bins) * num_bins
        )
        for histogram, values, scale in zip(
            histograms, sums, (GRADIENT_GRID, GRADIENT_GRID, 1.0)
        ):
            histogram[indices] = values * scale
    return histograms.reshape(3, nodes, num_bins)
