"""Random forests of any size, trained in groups of trees that share data scans.

Each leaf predicts its weighted default rate, and splits maximise the decrease in Gini impurity. A tree's bootstrap
sample and feature subsets are derived from the seed, the tree index and the row keys, so results do not depend on
grouping or partitioning. Deep trees grow with the data, so each group is capped at ``GROUP_NODES`` nodes, and a forest
that is only being evaluated is never fully held in memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.conventions import SEED
from riskloom.models.predictors import TreeEnsemble, Tree
from riskloom.runtime import checkpoint
from riskloom.training.binning import binned_blocks
from riskloom.training.blocks import Block, BlockState, to_frame
from riskloom.training.dataset import FitSpec, FitResult, TrainingSet
from riskloom.training.forest_growth import grow_group
from riskloom.training.forest_rules import GrowthConfig

# A full tree of depth 20 takes half a group. Retained forests are sent to every executor and may total two groups.
GROUP_NODES = 1 << 22
MAX_KEPT_NODES = 1 << 23


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    ``max_features`` is ``sqrt``, ``log2``, ``all`` or a fraction of the features. ``min_split`` and ``min_leaf``
    count the distinct applications in a tree's sample, ignoring bootstrap duplicates.
    """

    trees: int = 50
    max_depth: int = 8
    min_split: int = 2
    min_leaf: int = 1
    max_features: str | float = "sqrt"
    balanced: bool = True
    bootstrap: bool = True
    bins: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_leaf) < 1:
            raise ValueError("trees, max_depth and min_leaf must be at least 1")

    def features_per_split(self, features: int) -> int:
        presets = {
            "sqrt": math.sqrt(features),
            "log2": math.log2(features),
            "all": features,
        }
        requested = (
            presets[self.max_features]
            if isinstance(self.max_features, str)
            else self.max_features * features
        )
        return min(max(1, int(requested)), features)

    def most_nodes(self, rows: int) -> int:
        """Return an upper bound on a tree's node count: twice the leaves that its depth and row count allow."""
        return 2 * min(2**self.max_depth, max(rows // self.min_leaf, 1))


def fit_forests(data: TrainingSet, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Train one forest per fit. Raises ``ValueError`` as soon as they are too large to send to executors."""
    forests, num_nodes = [[] for _ in fits], 0
    for group in _grow_tree_groups(data, fits):
        for fit_idx, trees in group.items():
            forests[fit_idx] += trees
            num_nodes += sum(len(tree.feature) for tree in trees)
        if num_nodes > MAX_KEPT_NODES:
            raise ValueError(
                "the forest is too large to keep; lower trees or max_depth, or raise min_leaf"
            )
    return [FitResult(TreeEnsemble(tuple(trees), averaged=True)) for trees in forests]


def score_forests(data: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
    """Return a checkpointed DataFrame of held-out scores for forests of any size.

    Each tree group's predictions are added to running sums stored with the cached rows, then the group is discarded.
    """
    held_out = [fit.held_out for fit in fits]
    tree_counts = [fit.params.trees for fit in fits]
    schema = data.held_out_schema()
    arrow_schema = to_arrow_schema(schema)

    def accumulate_predictions(
        group: Mapping[int, Sequence[Tree]], block: Block, sums: dict | None
    ) -> dict:
        sums = dict(sums or {})
        for fit_idx, trees in group.items():
            x = np.asfortranarray(block.x[block.part == held_out[fit_idx]])
            sums[fit_idx] = sum(
                (tree.output(x) for tree in trees), sums.get(fit_idx, np.zeros(len(x)))
            )
        return sums

    def to_score_batches(pair: tuple) -> Iterator[pa.RecordBatch]:
        block = Block(*pair[0])
        for fit_idx, total in pair[1].items():
            id_columns = (
                column[block.part == held_out[fit_idx]]
                for column in (block.key, block.part, block.label)
            )
            yield pa.record_batch(
                [
                    *id_columns,
                    np.full(len(total), fit_idx),
                    total / tree_counts[fit_idx],
                ],
                schema=arrow_schema,
            )

    with BlockState(data.spark, data.blocks) as sums:
        for group_idx, group in enumerate(_grow_tree_groups(data, fits)):
            if group_idx:
                sums.save()
            sums.update(partial(accumulate_predictions, group))
        return checkpoint(
            to_frame(data.spark, sums.pairs.flatMap(to_score_batches), schema)
        )


def _grow_tree_groups(
    data: TrainingSet, fits: Sequence[FitSpec]
) -> Iterator[dict[int, list[Tree]]]:
    """Yield each group's trees keyed by fit index. Fits with equal parameters, e.g. a trial's folds, share groups."""
    fits_by_params = defaultdict(list)
    for fit_idx, fit in enumerate(fits):
        fits_by_params[fit.params].append(fit_idx)
    for params, fit_indices in fits_by_params.items():
        group_size = GROUP_NODES // params.most_nodes(data.sizes["train"])
        if not group_size:
            raise ValueError(
                f"a single tree of depth {params.max_depth} could have over {GROUP_NODES} nodes"
            )
        tree_to_fit = np.repeat(fit_indices, params.trees).tolist()
        config = _build_growth_config(data, [fits[fit_idx] for fit_idx in fit_indices])
        bins, blocks = data.shared(binned_blocks, params.bins)
        for start in range(0, len(tree_to_fit), group_size):
            group = defaultdict(list)
            tree_slice = slice(start, start + group_size)
            for fit_idx, tree in zip(
                tree_to_fit[tree_slice],
                grow_group(blocks, bins, config.of_trees(tree_slice)),
                strict=True,
            ):
                group[fit_idx].append(tree)
            yield group


def _build_growth_config(data: TrainingSet, fits: Sequence[FitSpec]) -> GrowthConfig:
    params = fits[0].params
    profiles = [data.profile(fit.held_out) for fit in fits]
    weights = [
        profile.balanced_weights() if params.balanced else np.ones(2)
        for profile in profiles
    ]
    salts = np.random.default_rng(params.seed).integers(
        2**64, size=params.trees, dtype=np.uint64
    )
    return GrowthConfig(
        salts=np.tile(salts, len(fits)),
        held_out=np.repeat([fit.held_out for fit in fits], params.trees),
        class_weights=np.repeat(weights, params.trees, axis=0),
        bootstrap=params.bootstrap,
        features_per_split=params.features_per_split(len(data.features)),
        max_depth=params.max_depth,
        min_split=max(params.min_split, 2 * params.min_leaf),
        min_leaf=params.min_leaf,
    )
