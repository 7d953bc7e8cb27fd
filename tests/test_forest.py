"""Test random forests against a reference implementation and for invariance to partitioning and tree grouping."""

import numpy as np
import pytest

from riskloom.training import dataset, forest, forest_growth, passes
from riskloom.training.binning import learn_bins
from riskloom.training.dataset import FitSpec
from riskloom.training.families import get_family
from riskloom.training.validation import fit_family
from tests.learning_rows import collect_arrays, evict_cached_blocks, make_training_set

FOREST = get_family("forest")
SETTINGS = {"trees": 7, "max_depth": 4}


def fit_reference_tree(
    x: np.ndarray, label: np.ndarray, candidate_splits: list[tuple], params
) -> tuple[np.ndarray, float]:
    """Fit a tree by exhaustive split search and return its training scores and total impurity decrease."""
    weight = len(label) / (2 * np.bincount(label))[label]
    scores = np.empty(len(x))

    def impurity(rows: np.ndarray) -> float:
        positive_rate = np.average(label[rows], weights=weight[rows])
        return 2 * positive_rate * (1 - positive_rate) * weight[rows].sum()

    def grow(rows: np.ndarray, depth: int) -> float:
        scores[rows] = np.average(label[rows], weights=weight[rows])
        splits = [
            (rows[x[rows, feature] <= threshold], rows[x[rows, feature] > threshold])
            for feature, threshold in candidate_splits
        ]
        splits = [
            children
            for children in splits
            if min(map(len, children)) >= params.min_leaf
        ]
        gains = [
            impurity(rows) - impurity(left) - impurity(right) for left, right in splits
        ]
        if (
            depth == params.max_depth
            or len(rows) < params.min_split
            or max(gains, default=0) < 1e-12
        ):
            return 0.0
        return max(gains) + sum(
            grow(child, depth + 1) for child in splits[np.argmax(np.round(gains, 9))]
        )

    return scores, grow(np.arange(len(x)), 0)


def held_out_scores(data) -> dict:
    return dict(
        forest.score_forests(data, [FitSpec(FOREST.params(SETTINGS))])
        .select("sk_id_curr", "score")
        .collect()
    )


def test_single_tree_matches_reference_implementation(data):
    settings = {
        "trees": 1,
        "bootstrap": False,
        "max_features": "all",
        "max_depth": 6,
        "min_split": 30,
        "min_leaf": 8,
    }
    predictor, bins, (x, label) = (
        fit_family(data, FOREST, settings).predictor,
        learn_bins(data, 32),
        collect_arrays(data),
    )
    scores, total_gain = fit_reference_tree(
        x, label, list(zip(bins.feature, bins.upper)), FOREST.params(settings)
    )
    assert predictor.score(x) == pytest.approx(scores) and predictor.trees[
        0
    ].gain.sum() == pytest.approx(total_gain)


def test_rows_are_bootstrapped_per_tree_and_features_sampled_per_node(data):
    settings = {"trees": 400, "max_depth": 2, "max_features": 0.2, "balanced": False}
    trees = fit_family(data, FOREST, settings).predictor.trees
    num_rows = data.sizes["train"]
    sample_sizes = [tree.cover[0] for tree in trees]
    assert np.mean(sample_sizes) == pytest.approx(num_rows, rel=0.01) and np.std(
        sample_sizes
    ) == pytest.approx(num_rows**0.5, rel=0.15)
    # The last of the five features is constant, so a node that samples it stays a leaf.
    assert np.bincount([tree.feature[0] + 1 for tree in trees]) == pytest.approx(
        [80] * 5, abs=25
    )
    reuses_root_feature = [
        tree.feature[1] == tree.feature[0] for tree in trees if tree.feature[0] >= 0
    ]
    assert np.mean(reuses_root_feature) == pytest.approx(0.2, abs=0.08)


def test_tree_grouping_preserves_scores_without_shuffling_running_sums(
    data, monkeypatch
):
    expected = held_out_scores(data)
    to_frame = forest.to_frame
    lineages = []

    def spy_to_frame(spark, batches, schema):
        lineages.append(batches.toDebugString().decode())
        return to_frame(spark, batches, schema)

    monkeypatch.setattr(forest, "to_frame", spy_to_frame)
    monkeypatch.setattr(forest, "GROUP_NODES", 100)
    assert (
        held_out_scores(data) == expected and len(expected) == data.sizes["validation"]
    )
    assert "ZippedPartitionsRDD" in lineages[0] and "Shuffled" not in lineages[0]


def test_scores_are_independent_of_partitioning(spark, data, monkeypatch):
    monkeypatch.setattr(dataset, "partitions_for", lambda num_rows: 1)
    with make_training_set(spark) as single_partition_data:
        expected = held_out_scores(single_partition_data)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", 0)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(forest_growth, "_MEMBERS_AT_ONCE", 1000)
    assert held_out_scores(data) == expected


def test_running_sums_survive_cache_eviction(spark, data, monkeypatch):
    expected = held_out_scores(data)
    grow_group = forest.grow_group
    monkeypatch.setattr(forest, "GROUP_NODES", 100)
    monkeypatch.setattr(
        forest,
        "grow_group",
        lambda *args: evict_cached_blocks(spark) or grow_group(*args),
    )
    assert held_out_scores(data) == expected


@pytest.mark.parametrize(
    "max_features, most_rows", [("all", 400), ("sqrt", 400), ("all", 150)]
)
def test_local_subtree_training_reduces_scans_and_yields_identical_trees(
    data, monkeypatch, max_features, most_rows
):
    def fit_and_count_scans(row_limit: int) -> tuple[tuple, int]:
        scans = []
        settings = {
            "trees": 5,
            "max_depth": 10,
            "min_leaf": 2,
            "max_features": max_features,
        }

        def spy_merge_partitions(*args, **kwargs):
            scans.append(args)
            return passes.merge_partitions(*args, **kwargs)

        monkeypatch.setattr(forest_growth, "merge_partitions", spy_merge_partitions)
        monkeypatch.setattr(forest_growth, "most_rows", lambda bins: row_limit)
        return fit_family(data, FOREST, settings).predictor.trees, len(scans)

    (levelwise_trees, levelwise_scans), (local_trees, local_scans) = (
        fit_and_count_scans(0),
        fit_and_count_scans(most_rows),
    )
    assert levelwise_scans == 10 and local_scans < levelwise_scans
    for actual, expected in zip(local_trees, levelwise_trees, strict=True):
        assert all(
            np.array_equal(values, vars(expected)[name])
            for name, values in vars(actual).items()
        )


def test_large_aggregation_cleans_up_shuffle_files_and_keeps_input_reusable(
    data, monkeypatch
):
    original_cleanup = type(data.blocks).cleanShuffleDependencies
    cleanup_calls = []
    monkeypatch.setattr(
        "pyspark.RDD.cleanShuffleDependencies",
        lambda rdd: cleanup_calls.append(original_cleanup(rdd, True)),
    )
    for _ in range(2):
        actual = passes.aggregate_blocks(
            data.blocks,
            lambda blocks: ((0, (len(block.x),)) for block in blocks),
            [1 << 25],
        )
        assert actual == {0: (data.sizes["train"] + data.sizes["validation"],)}
    assert len(cleanup_calls) == 2
