"""Test the compact blocks used for boosting and the histograms aggregated from them."""

import numpy as np
import pytest

from riskloom.training.blocks import Block
from riskloom.training.boosting import scan
from riskloom.training.histograms import column_histograms


@pytest.mark.parametrize("largest", [3, 2**20, 2**40])
def test_packed_sums_are_exact_for_any_magnitude(largest):
    rng = np.random.default_rng(0)
    num_samples = 40_000
    nodes = np.sort(rng.choice([0, 1, 4], num_samples))
    rows = rng.integers(500, size=num_samples)
    columns = [
        (0, np.zeros(500, dtype=np.uint8)),
        (1, rng.integers(3, size=500, dtype=np.uint8)),
    ]
    stats = np.array(
        [
            rng.integers(-largest, largest, num_samples),
            largest - rng.integers(2, size=num_samples),
        ]
    )
    expected = np.zeros((3, 5 * 4), dtype=np.int64)
    for bin_offset, column in columns:
        for histogram, values in zip(expected, (*stats, 1)):
            np.add.at(histogram, nodes * 4 + bin_offset + column[rows], values)
    assert np.array_equal(column_histograms(nodes, rows, columns, stats, 4), expected)


@pytest.mark.parametrize("bins, width", [(256, 1), (257, 2)])
def test_blocks_are_concatenated_and_downcast_losslessly(monkeypatch, bins, width):
    monkeypatch.setattr(scan, "_BLOCK_ROWS", 4)
    x = np.array([[0, 2 * bins - 1], [bins - 1, bins]], dtype=np.int16)
    raw_block = (
        (),
        x,
        np.array([0, 1]),
        np.array([-1, 2]),
        np.array([7, 8], dtype=np.uint64),
    )
    first, last = map(
        Block._make, scan.by_columns(np.repeat([0, 1], bins), iter([raw_block] * 3))
    )
    assert (
        first.x.T + [0, bins]
    ).tolist() == x.tolist() * 2 and first.x.itemsize == width
    assert (last.label.tolist(), last.part.tolist(), last.draw.tolist()) == (
        [0, 1],
        [-1, 2],
        [7, 8],
    )


def test_rows_are_assigned_to_leaves_without_unpacking_each_leaf_bitmap(monkeypatch):
    values = np.arange(1001) % 300
    original_unpackbits = np.unpackbits
    unpack_calls = []
    block = Block(
        (),
        values[None].astype(np.uint16),
        values % 2,
        values * 0,
        values.astype(np.uint64),
    )
    leaves = np.array(
        [[2 * leaf, max(2 * leaf - 1, 0)] for leaf in range(300)], dtype=np.uint16
    )
    start = scan.TreeStart(0, leaves, 7 * np.arange(300), -1, np.ones(2), 1.0, 1)
    monkeypatch.setattr(
        np,
        "unpackbits",
        lambda bitmap, **kwargs: unpack_calls.append(1)
        or original_unpackbits(bitmap, **kwargs),
    )
    margins, *_ = scan.start_trees(np.zeros(300, dtype=int), [start], block, None)
    assert np.array_equal(margins[0], 7 * values) and len(unpack_calls) < 12


def test_histograms_accept_unsorted_nodes():
    nodes = np.array([2, 0, 2, 1])
    stats = np.array([[-5, 1, 2, 3], [1, 2, 3, 4]])
    actual = column_histograms(
        nodes, np.arange(4), [(0, np.zeros(4, dtype=np.uint8))], stats, 1
    )
    assert actual.tolist() == [[1, 3, -3], [2, 4, 4], [1, 1, 2]]


def test_split_shared_by_multiple_fits_is_evaluated_once_per_block(monkeypatch):
    values = np.arange(50) % 4
    original_packbits = np.packbits
    pack_calls = []
    block = Block(
        (),
        values[None].astype(np.uint8),
        values % 2,
        values * 0,
        values.astype(np.uint64),
    )
    leaves = np.array([[2, 0], [2, 1], [3, 4], [3, 5]], dtype=np.uint16)
    starts = [
        scan.TreeStart(fit, leaves, fit * np.arange(4), -1, np.ones(2), 1.0, 1)
        for fit in range(10)
    ]
    monkeypatch.setattr(
        np, "packbits", lambda mask: pack_calls.append(1) or original_packbits(mask)
    )
    margins, row_samples, _ = scan.start_trees(
        np.zeros(4, dtype=int), starts, block, None
    )
    assert all(np.array_equal(margins[fit], fit * values) for fit in range(10)) and len(
        pack_calls
    ) == 3 + len(row_samples)
