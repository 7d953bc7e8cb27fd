"""Helpers for operators that process Arrow batches of text on executors."""

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BoundedCache(dict):
    """Memoization cache that computes values on first lookup and is fully cleared at ``capacity`` entries."""

    def __init__(self, compute: Callable, capacity: int = 1 << 19):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self.capacity:
            self.clear()
        result = self[key] = self.compute(key)
        return result


def release_memory() -> None:
    """Return unused memory to the operating system.

    The Arrow and C allocators each retain freed pages, and neither can reuse the other's. Python workers are reused
    across tasks, so a worker would otherwise hold the sum of both peaks through all later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield batches, releasing unused memory before each one and after the last."""
    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values. Values must be non-negative."""
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive slices. A slice may exceed ``target_size`` by less than its last item's size."""
    return find_equal_runs(sizes_to_offsets(sizes)[:-1] // target_size)


def iter_text_chunks(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``target_bytes`` bytes, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for start, stop in slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes):
        yield texts[start:stop]
