"""Sparse sums of whole numbers: what partitions exchange when trees are grown.

A tally is a tuple of arrays: the occupied cells in rising order, then one array of sums per measure, then the row
counts. Whole numbers add up exactly, so trees do not depend on how the rows are partitioned. In the histograms of
tree nodes a cell is a node and a bin, and a tally covers one slice of consecutive nodes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np

SparseHistogram = tuple[np.ndarray, ...]

BYTES_PER_CELL = 16

_FIELD_BITS = 21
ROW_MASK = (1 << _FIELD_BITS) - 1

_CELLS_PER_SLICE = 1 << 16
_ROWS_PER_BATCH = 8192
_MEMBERS_PER_CHUNK = 1 << 14


def nodes_per_slice(num_bins: int) -> int:
    """Return the nodes per slice, chosen so that a slice's sums fit in CPU cache and its cell indices in 16 bits."""
    return _CELLS_PER_SLICE // num_bins


def slice_sizes(values_per_node: np.ndarray, num_bins: int) -> np.ndarray:
    """Estimate each slice's histogram size in bytes from each node's feature value count in an average partition."""
    starts = np.arange(0, len(values_per_node), nodes_per_slice(num_bins))
    return BYTES_PER_CELL * np.add.reduceat(
        np.minimum(values_per_node, num_bins), starts
    )


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Run ``take`` without bounds checking, which is about twice as fast. The indices must be valid."""
    return values.take(indices, axis, mode="wrap")


def packed(measures: Iterable[np.ndarray]) -> np.ndarray:
    """Bit-pack each sample's measures (at most two) and a row count of 1 into one integer, so one addition sums all.

    The absolute value of every sum must stay below ``2**20``.
    """
    return (
        reduce(
            lambda acc, measure: (acc + measure.astype(np.int64)) << _FIELD_BITS,
            measures,
            0,
        )
        + 1
    )


def unpack_sums(sums: np.ndarray, num_measures: int = 2) -> list[np.ndarray]:
    """Unpack sums of :func:`packed` values into one array per measure, followed by the row counts."""
    fields = [sums >> _FIELD_BITS, sums & ROW_MASK]
    half = 1 << _FIELD_BITS - 1
    for _ in range(num_measures - 1):
        upper = (fields[0] + half) >> _FIELD_BITS
        fields[:1] = upper, fields[0] - (upper << _FIELD_BITS)
    return fields


def add_to_cells(
    sums: np.ndarray, offsets: np.ndarray, bins: np.ndarray, numbers: np.ndarray
) -> None:
    """Scatter-add each sample's value in ``numbers`` to ``sums``, at its offset plus each of its ``bins``."""
    cells = np.empty(len(numbers), dtype=np.intp)
    for column in bins.T:
        cells[:] = column
        cells += offsets
        np.add.at(sums, cells, numbers)


def node_histograms(
    nodes: np.ndarray,
    get_bins: Callable[[slice], np.ndarray],
    measures: Sequence[np.ndarray],
    num_bins: int,
) -> Iterator[tuple[int, SparseHistogram]]:
    """Yield (slice index, histogram) pairs for samples sorted by ``nodes``. ``get_bins`` returns a chunk's bins.

    The measures must be small enough to be :func:`packed`. Samples are chunked so that packed sums cannot overflow.
    """
    slice_size = nodes_per_slice(num_bins)
    stop = 0
    packed_values = packed(measures)
    max_abs = max(int(np.abs(measure).max(initial=1)) for measure in measures)
    chunk_size = min(_ROWS_PER_BATCH, ROW_MASK // 2 // max_abs)
    while (start := stop) < len(nodes):
        slice_idx = int(nodes[start]) // slice_size
        stop = int(nodes.searchsorted((slice_idx + 1) * slice_size))
        sums = np.zeros(
            (len(measures) + 1, int(nodes[stop - 1] - nodes[start] + 1) * num_bins),
            dtype=np.int64,
        )
        for chunk_start in range(start, stop, chunk_size):
            chunk = slice(chunk_start, min(chunk_start + chunk_size, stop))
            offsets = (nodes[chunk] - nodes[chunk_start]) * np.intp(num_bins)
            chunk_sums = np.zeros(offsets[-1] + num_bins, dtype=np.int64)
            add_to_cells(chunk_sums, offsets, get_bins(chunk), packed_values[chunk])
            for total, values in zip(
                sums[:, (nodes[chunk_start] - nodes[start]) * num_bins :],
                unpack_sums(chunk_sums, len(measures)),
            ):
                total[: len(chunk_sums)] += values
        occupied = np.flatnonzero(sums[-1] > 0)
        cells = occupied + int(nodes[start]) % slice_size * num_bins
        yield slice_idx, (
            cells.astype(np.uint16),
            *map(narrowed, sums.take(occupied, axis=1)),
        )


def column_histograms(
    nodes: np.ndarray,
    rows: np.ndarray,
    columns: Iterable[tuple[int, np.ndarray]],
    measures: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Return the per-cell sums of two ``measures`` and row counts for one slice's samples, which need not be sorted.

    ``columns`` gives each feature's first bin and every row's bin relative to it. The second measure must be
    non-negative. One complex addition computes all three sums, with the count in the low bits of the imaginary part,
    so samples are chunked to keep both parts within the 53 bits that a double represents exactly.
    """
    columns = list(columns)
    measure_bound = int(np.abs(measures).max()) + 1
    chunk_size = min(max(math.isqrt(2**51 // measure_bound), 1), _MEMBERS_PER_CHUNK)
    shift = chunk_size.bit_length()
    totals = np.zeros((3, (int(nodes.max()) + 1) * num_bins), dtype=np.int64)
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        chunk_rows = rows[chunk]
        offsets = nodes[chunk].astype(np.uint16) * np.uint16(num_bins)
        packed_values = np.empty(len(chunk_rows), dtype=complex)
        cells = np.empty(len(chunk_rows), dtype=np.intp)
        packed_values.real, packed_values.imag = (
            measures[0, chunk],
            measures[1, chunk] * 2.0**shift + 1,
        )
        sums = np.zeros(totals.shape[1], dtype=complex)
        for first_bin, column in columns:
            cells[:] = offsets + take_unchecked(column, chunk_rows)
            np.add.at(sums[first_bin:], cells, packed_values)
        imag_sums = sums.imag.astype(np.int64)
        totals[0] += sums.real.astype(np.int64)
        totals[1] += imag_sums >> shift
        totals[2] += imag_sums & (1 << shift) - 1
    return totals


def merge_tallies(*parts: SparseHistogram) -> SparseHistogram:
    """Sum sparse histograms by cell. Input cells may be unsorted or duplicated."""
    cells, *measures = map(np.concatenate, zip(*parts))
    if cells.dtype != np.uint16:
        unique_cells, indices = np.unique(cells, return_inverse=True)
        return unique_cells, *(
            narrowed(_exact_sums(indices, measure, len(unique_cells)))
            for measure in measures
        )
    indices = cells.astype(np.intp)
    sums = [
        _exact_sums(indices, measure, indices.max(initial=0) + 1)
        for measure in measures
    ]
    occupied = np.flatnonzero(sums[-1] > 0)
    return occupied.astype(np.uint16), *(
        narrowed(total.take(occupied)) for total in sums
    )


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that holds them."""
    return numbers.astype(np.min_scalar_type(-int(np.abs(numbers).max(initial=0)) - 1))


def _exact_sums(indices: np.ndarray, measure: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, dtype=np.int64)
    np.add.at(sums, indices, measure.astype(np.int64))
    return sums
