"""Test scan sharing, checkpointing and reuse of intermediate results in the boosting loop."""

import threading
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext

from riskloom.training import blocks, dataset
from riskloom.training.boosting import fitting, scan
from riskloom.training.dataset import FitSpec
from riskloom.training.families import get_family
from tests.learning_rows import collect_arrays, make_training_set

LEAFWISE_FIT = FitSpec(get_family("boost_leaf").params({"max_rounds": 7, "leaves": 4}))
WEIGHTED_FIT = FitSpec(
    get_family("boost_weighted").params({"max_rounds": 3, "max_depth": 2})
)


def spy_on_scans(monkeypatch, before_scan=lambda scan_index: None) -> list:
    original_merge = fitting.merge_partitions
    scans = []

    def merge_spy(*args):
        before_scan(len(scans))
        scans.append(args)
        return original_merge(*args)

    monkeypatch.setattr(fitting, "merge_partitions", merge_spy)
    return scans


def test_fit_submitted_to_running_loop_adds_no_scans_and_builds_same_trees(
    data, monkeypatch
):
    x, [weighted_baseline] = collect_arrays(data)[0], fitting.fit_boosters(
        data, [WEIGHTED_FIT]
    )
    with monkeypatch.context() as patch:
        baseline_scans = spy_on_scans(patch)
        [leafwise_baseline] = fitting.fit_boosters(data, [LEAFWISE_FIT])

    loop = data.shared(fitting.BoostingLoop, LEAFWISE_FIT.params.bins)
    futures = []
    scans = spy_on_scans(
        monkeypatch,
        lambda scan_index: scan_index == 4
        and futures.extend(loop.submit([WEIGHTED_FIT])),
    )
    concurrent_results = (
        *fitting.fit_boosters(data, [LEAFWISE_FIT]),
        futures[0].result(),
    )
    assert len(scans) == len(baseline_scans)
    for actual, expected in zip(
        concurrent_results, (leafwise_baseline, weighted_baseline)
    ):
        assert actual.metrics == expected.metrics
        assert np.array_equal(actual.predictor.score(x), expected.predictor.score(x))


def test_bins_are_written_once_and_later_checkpoints_contain_only_margins(
    spark, monkeypatch
):
    original_checkpoint = blocks.scratch_checkpoint
    checkpoints = []

    @contextmanager
    def checkpoint_spy(session, rdd):
        with original_checkpoint(session, rdd):
            checkpoints.append(
                (
                    rdd,
                    rdd.first(),
                    [
                        checkpoint_dir(earlier_rdd).exists()
                        for earlier_rdd, *_ in checkpoints
                    ],
                )
            )
            yield rdd

    def checkpoint_dir(rdd) -> Path:
        return Path(urlparse(rdd.getCheckpointFile()).path)

    monkeypatch.setattr(blocks, "scratch_checkpoint", checkpoint_spy)
    monkeypatch.setattr(fitting, "ROUNDS_PER_CHECKPOINT", 2)
    with make_training_set(spark) as training_set:
        fitting.fit_boosters(training_set, [LEAFWISE_FIT])
        fitting.fit_boosters(training_set, [WEIGHTED_FIT])
        get_family("forest").fit(
            training_set, [FitSpec(get_family("forest").params({"trees": 1}))]
        )

    (_, binned, _), *later_checkpoints = checkpoints
    assert blocks.Block(*binned).x.dtype == np.int16 and len(later_checkpoints) >= 4
    for _, (margins,), earlier_dirs_exist in later_checkpoints:
        assert [values.shape for values in margins.values()] == [
            blocks.Block(*binned).label.shape
        ]
        assert earlier_dirs_exist[0] and not any(earlier_dirs_exist[1:-1])
    assert not any(checkpoint_dir(rdd).exists() for rdd, *_ in checkpoints)


def test_gradients_are_computed_once_per_tree_and_only_for_sampled_rows(
    spark, data, monkeypatch
):
    original_start_trees = scan.start_trees
    gradient_count = spark.sparkContext.accumulator(0)

    def start_trees_spy(*args):
        state = original_start_trees(*args)
        gradient_count.add(state[2].shape[1])
        return state

    monkeypatch.setattr(scan, "start_trees", start_trees_spy)
    scans = spy_on_scans(monkeypatch)
    fitting.fit_boosters(data, [LEAFWISE_FIT])
    trees_started = LEAFWISE_FIT.params.max_rounds + 1
    assert len(scans) > 1.8 * trees_started
    assert gradient_count.value == pytest.approx(
        trees_started * LEAFWISE_FIT.params.row_share * data.sizes["train"], rel=0.05
    )


def test_scan_failure_propagates_to_fits_and_leaves_loop_usable(data, monkeypatch):
    def fail_third_scan(scan_index: int) -> None:
        if scan_index == 2:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        spy_on_scans(patch, fail_third_scan)
        fitting.fit_boosters(data, [LEAFWISE_FIT, WEIGHTED_FIT])
    assert len(fitting.fit_boosters(data, [WEIGHTED_FIT])[0].metrics["round_auc"]) == 3


@pytest.mark.parametrize(
    "settings", [{"leaves": 1}, {"min_leaf": 10_000}, {"row_share": 1e-9}]
)
def test_tree_without_valid_split_has_single_leaf(data, settings):
    [fitted] = fitting.fit_boosters(
        data, [FitSpec(get_family("boost_leaf").params({"max_rounds": 2}, settings))]
    )
    assert [len(tree.leaf) for tree in fitted.predictor.trees] == [
        1
    ] and fitted.metrics["round_auc"] == [0.5, 0.5]


def test_many_partitions_are_scanned_with_one_task_per_core_and_build_same_trees(
    spark, data, monkeypatch
):
    x, [expected] = collect_arrays(data)[0], fitting.fit_boosters(data, [WEIGHTED_FIT])
    num_cores = spark.sparkContext.defaultParallelism
    scans = spy_on_scans(monkeypatch)
    monkeypatch.setattr(dataset, "partitions_for", lambda rows: num_cores + 3)
    with make_training_set(spark) as training_set:
        [actual] = fitting.fit_boosters(training_set, [WEIGHTED_FIT])
        assert {rdd.getNumPartitions() for rdd, *_ in scans} == {num_cores}
    assert actual.metrics == expected.metrics and np.array_equal(
        actual.predictor.score(x), expected.predictor.score(x)
    )


def test_large_validation_set_margins_are_not_collected_to_driver(data, monkeypatch):
    [expected], original_auc_of = (
        fitting.fit_boosters(data, [WEIGHTED_FIT]),
        scan.auc_of,
    )
    monkeypatch.setattr(fitting, "COLLECTED_MARGINS", data.sizes["validation"] - 1)
    monkeypatch.setattr(
        scan,
        "auc_of",
        lambda counts: original_auc_of(counts) if TaskContext.get() else -1.0,
    )
    assert fitting.fit_boosters(data, [WEIGHTED_FIT])[0].metrics == expected.metrics


def test_fits_beyond_lane_capacity_run_independently_and_build_same_trees(
    data, monkeypatch
):
    fits = [LEAFWISE_FIT] * 30 + [WEIGHTED_FIT]
    x = collect_arrays(data)[0]
    baselines = dict(
        zip(
            (LEAFWISE_FIT, WEIGHTED_FIT),
            fitting.fit_boosters(data, [LEAFWISE_FIT, WEIGHTED_FIT]),
        )
    )
    original_grow_trees = fitting.BoostingLoop._grow_trees
    release_event = threading.Event()

    def blocking_grow_trees(loop, state, boosters):
        if any(booster.params == LEAFWISE_FIT.params for booster in boosters):
            release_event.wait()
        original_grow_trees(loop, state, boosters)

    monkeypatch.setattr(fitting.BoostingLoop, "_grow_trees", blocking_grow_trees)
    futures = data.shared(fitting.BoostingLoop, LEAFWISE_FIT.params.bins).submit(fits)
    try:
        futures[-1].result(timeout=90)
        assert not futures[0].done()
    finally:
        release_event.set()
    for fit, future in zip(fits, futures, strict=True):
        assert future.result().metrics == baselines[fit].metrics
        assert np.array_equal(
            future.result().predictor.score(x), baselines[fit].predictor.score(x)
        )
