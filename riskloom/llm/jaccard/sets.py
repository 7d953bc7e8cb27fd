"""Batched integer sets and text shingling."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.batches import sizes_to_offsets, ranges

_MAX_DENSE_CELLS = 1 << 22


@dataclass(frozen=True)
class Sets:
    """Integer sets stored contiguously in CSR layout: set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, arrays: Sequence[np.ndarray]) -> "Sets":
        return cls(
            np.concatenate([np.empty(0, np.int64), *arrays]),
            sizes_to_offsets([len(array) for array in arrays]),
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Sets":
        return cls(
            pc.list_flatten(lists).to_numpy(),
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.values[ranges(self.offsets[indices], sizes)], sizes_to_offsets(sizes)
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash per set. Equal sets have equal hashes provided their values are sorted."""
        return [
            xxhash.xxh3_128_digest(self.values[start:stop])
            for start, stop in pairwise(self.offsets.tolist())
        ]

    def overlaps(self, other: "Sets") -> np.ndarray:
        """Return pairwise intersection sizes by multiplying incidence matrices over the values common to both sides."""
        values, codes = np.unique(
            np.concatenate([self.values, other.values]), return_inverse=True
        )
        side_codes = np.split(codes, [len(self.values)])
        is_shared = np.logical_and(
            *(np.bincount(side, minlength=len(values)) for side in side_codes)
        )
        columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
        entries = [
            (len(sets), sets.owners, columns[side])
            for sets, side in zip((self, other), side_codes)
        ]
        num_shared = int(is_shared.sum())
        step = _MAX_DENSE_CELLS // max(len(self), len(other), 1) + 1
        counts = np.zeros((len(self), len(other)), np.int64)
        for start in range(0, num_shared, step):
            left, right = (
                _incidence_matrix(*side, start, min(start + step, num_shared))
                for side in entries
            )
            counts += (left @ right.T).astype(np.int64)
        return counts


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields the empty set.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]
    word_counts = np.bincount(
        tokens.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )

    # Zero-pad each text so that shingles never cross into the next one and short texts still fill a shingle.
    starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = word_hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingles = (shingles + padded[shift : shift + len(shingles)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        shingles ^= shingles >> np.uint64(29)
    stops = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return Sets.of(
        [
            _sorted_distinct(shingles[start:stop].view(np.int64))
            for start, stop in zip(starts, stops)
        ]
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _incidence_matrix(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, stop: int
) -> np.ndarray:
    matrix = np.zeros((num_rows, stop - start), np.float32)
    in_range = (columns >= start) & (columns < stop)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix
