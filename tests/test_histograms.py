"""Test sparse histograms and partition merging against plain dictionary references."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from riskloom.training import passes
from riskloom.training.histograms import (
    merge_tallies,
    narrowed,
    node_histograms,
    nodes_per_slice,
)


def histogram_to_dict(histogram: tuple, offset: int = 0) -> dict:
    return {
        cell + offset: sums
        for cell, *sums in zip(*(values.tolist() for values in histogram))
    }


@given(st.lists(st.integers(-(2**62), 2**62)))
def test_downcasting_is_lossless(values):
    assert narrowed(np.array(values, dtype=np.int64)).tolist() == values


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 9), st.integers(-(2**55), 2**55)), max_size=12
        ),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([np.uint16, np.int64]),
)
def test_merged_histograms_are_exact_beyond_double_precision(partitions, cell_dtype):
    expected = defaultdict(lambda: [0, 0])
    for cell, value in sum(partitions, []):
        expected[cell] = [expected[cell][0] + value, expected[cell][1] + 1]
    columns = (
        np.array(partition, dtype=np.int64).reshape(-1, 2).T for partition in partitions
    )
    histograms = (
        (cells.astype(cell_dtype), narrowed(values), np.ones(len(cells), np.int8))
        for cells, values in columns
    )
    assert histogram_to_dict(merge_tallies(*histograms)) == expected


@settings(deadline=None, max_examples=10)
@given(st.integers(0, 6000), st.integers(1, 9))
def test_histograms_count_every_row_across_slices(num_rows, num_nodes):
    rng = np.random.default_rng(num_rows)
    num_bins = 20_000
    node_ids = np.sort(rng.integers(num_nodes, size=num_rows))
    values = rng.integers(-99, 99, num_rows)
    x = rng.choice(np.array([0, 7, num_bins - 1], dtype=np.int16), (num_rows, 2))
    expected, actual = defaultdict(lambda: [0, 0]), {}
    for cell, value in zip(
        (x + node_ids[:, None] * num_bins).ravel().tolist(), values.repeat(2).tolist()
    ):
        expected[cell] = [expected[cell][0] + value, expected[cell][1] + 1]
    for slice_index, histogram in node_histograms(
        node_ids, x.__getitem__, [values], num_bins
    ):
        actual |= histogram_to_dict(
            histogram, slice_index * nodes_per_slice(num_bins) * num_bins
        )
    assert actual == expected


@pytest.mark.parametrize("collected_bytes", [0, 1 << 20], ids=["shuffled", "collected"])
def test_partitions_are_merged_in_order_whether_shuffled_or_collected(
    spark, monkeypatch, collected_bytes
):
    monkeypatch.setattr(passes, "COLLECTED_BYTES", collected_bytes)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    actual = passes.merge_partitions(
        spark.sparkContext.parallelize("abcdefg", 7),
        lambda letters: [
            (key, ([letter],))
            for letter in letters
            for key in range(1 + (letter > "d"))
        ],
        [1, 1, 1],
        passes.add_up,
        lambda key, statistics: "".join(statistics[0]).upper(),
    )
    assert actual == {0: "ABCDEFG", 1: "EFG"}


@pytest.mark.parametrize(
    "partitions, size, in_task",
    [(8, 100_000, False), (9, 100_000, True), (9, 100, False)],
)
def test_large_histograms_from_many_partitions_are_merged_on_executors(
    spark, partitions, size, in_task
):
    actual = passes.merge_partitions(
        spark.sparkContext.parallelize(range(partitions), partitions),
        lambda numbers: [(0, (1,)) for _ in numbers],
        [size],
        passes.add_up,
        lambda key, statistics: (*statistics, TaskContext.get() is not None),
    )
    assert actual == {0: (partitions, in_task)}
