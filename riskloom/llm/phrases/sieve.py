"""Hash-based pruning of candidates for frequent phrases (Park, Chen and Yu, 1995).

Occurrences are counted by 32-bit hash key. A key's count is an upper bound on the count of any phrase that hashes to
it, so phrases with infrequent keys can be pruned. Frequent keys are stored in a size-bounded Bloom filter. Hash
collisions and filter saturation can both cause false positives, but never false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.batches import find_equal_runs, sizes_to_offsets
from riskloom.llm.word_arrays import mix64
from riskloom.runtime import collect_bounded, get_shuffle_partitions

PARTIAL_COUNTS_SCHEMA = "slice int, origin int, keys binary, counts binary"
FILTER_BYTES = 16 << 20

_KEY_BATCH_SIZE = 1 << 22


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter in which each key sets three bits of one word. Each key slice has its own range of words."""

    words: np.ndarray
    starts: np.ndarray
    shift: int

    def may_hold(self, hashes: np.ndarray, origin: int = 0) -> np.ndarray:
        """Return whether the key of each phrase hash may have been inserted with the given ``origin`` partition."""
        keys = hashes >> np.uint64(32)
        slice_ids = (keys >> np.uint64(self.shift)).view(np.int64)
        masks = _bloom_bit_masks(keys, np.uint64(origin))
        return (
            self.words[
                self.starts[slice_ids]
                + (keys.view(np.int64) & (np.diff(self.starts) - 1)[slice_ids])
            ]
            & masks
            == masks
        )


class FrequentKeys(NamedTuple):
    """Bloom filters of all frequent keys (``heavy``) and of the top keys with their first partition (``nominees``)."""

    heavy: BloomFilter
    nominees: BloomFilter


@dataclass(frozen=True)
class FrequentKeyCounter:
    """Finds keys occurring at least ``min_count`` times, aggregating in slices given by their top ``slice_bits`` bits."""

    min_count: int
    max_nominees: int
    slice_bits: int

    @classmethod
    def for_cluster(
        cls, spark: SparkSession, min_count: int, max_nominees: int
    ) -> Self:
        return cls(
            min_count,
            max_nominees,
            min(max(get_shuffle_partitions(spark).bit_length() + 1, 9), 16),
        )

    def tally(
        self, hash_batches: Iterable[np.ndarray], partition_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partition's key counts as ``PARTIAL_COUNTS_SCHEMA`` rows.

        Hashes are pre-aggregated in buffers of millions, so even a hot key is emitted only once per buffer.
        """
        buffered = []
        for hashes in hash_batches:
            buffered.append((hashes >> np.uint64(32)).astype(np.uint32))
            if sum(map(len, buffered)) >= _KEY_BATCH_SIZE:
                yield self._pack(buffered, partition_id)
                buffered = []
        if buffered:
            yield self._pack(buffered, partition_id)

    def sift(self, partial_counts_df: DataFrame) -> FrequentKeys:
        """Sum the partial counts and build the Bloom filters per slice, collecting only the filter segments."""
        num_slices = 1 << self.slice_bits
        max_slice_words = max(FILTER_BYTES // 8 // num_slices, 1)
        max_slice_candidates = math.ceil(self.max_nominees / num_slices)

        def build_segment(keys: np.ndarray, origins: np.ndarray) -> bytes:
            words = np.zeros(
                min(1 << (len(keys) // 2).bit_length(), max_slice_words),
                dtype=np.uint64,
            )
            np.bitwise_or.at(
                words,
                keys & (len(words) - 1),
                _bloom_bit_masks(keys.astype(np.uint64), origins.astype(np.uint64)),
            )
            return words.tobytes()

        def build_slice_filters(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys, counts, origins = self._add_up(batches)
            frequent = np.flatnonzero(counts >= self.min_count)
            most_frequent = frequent[
                np.argsort(-counts[frequent], kind="stable")[:max_slice_candidates]
            ]
            segments = build_segment(keys[frequent], np.zeros(1)), build_segment(
                keys[most_frequent], origins[most_frequent]
            )
            yield pa.record_batch(
                [[key[0]], *([segment] for segment in segments)],
                ["slice", *FrequentKeys._fields],
            )

        segments_df = partial_counts_df.groupBy("slice").applyInArrow(
            build_slice_filters, "slice int, heavy binary, nominees binary"
        )
        rows_by_slice = {
            row["slice"]: row
            for row in collect_bounded(segments_df, num_slices, "slices")
        }

        def concat_segments(name: str) -> BloomFilter:
            segments = [
                np.frombuffer(
                    rows_by_slice[n][name] if n in rows_by_slice else bytes(8),
                    dtype=np.uint64,
                )
                for n in range(num_slices)
            ]
            return BloomFilter(
                np.concatenate(segments),
                sizes_to_offsets(list(map(len, segments))),
                32 - self.slice_bits,
            )

        return FrequentKeys(*map(concat_segments, FrequentKeys._fields))

    def _pack(self, key_batches: list[np.ndarray], partition_id: int) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(key_batches), return_counts=True)
        counts = np.minimum(counts, self.min_count).astype(self._count_type())
        slice_ids = (keys >> (32 - self.slice_bits)).astype(np.int32)
        runs = [slice(*run) for run in find_equal_runs(slice_ids)]
        packed = (
            pa.array([values[run].tobytes() for run in runs], pa.binary())
            for values in (keys, counts)
        )
        columns = [
            slice_ids[[run.start for run in runs]],
            np.full(len(runs), partition_id, dtype=np.int32),
            *packed,
        ]
        return pa.record_batch(columns, ["slice", "origin", "keys", "counts"])

    def _add_up(
        self, batches: Iterator[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one slice's distinct keys, their summed counts and the lowest partition id in which each occurs."""
        keys = np.empty(0, np.uint32)
        counts = np.empty(0, np.int64)
        origins = np.empty(0, np.int32)
        for batch in batches:
            new_keys, new_counts = (
                b"".join(batch[name].to_pylist()) for name in ("keys", "counts")
            )
            new_origins = (
                batch["origin"]
                .to_numpy()
                .repeat(pc.binary_length(batch["keys"]).to_numpy() // 4)
            )
            order = np.argsort(
                keys := np.append(keys, np.frombuffer(new_keys, np.uint32)),
                kind="stable",
            )
            group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            counts = np.add.reduceat(
                np.append(counts, np.frombuffer(new_counts, self._count_type()))[order],
                group_starts,
            )
            keys = keys[order[group_starts]]
            origins = np.minimum.reduceat(
                np.append(origins, new_origins)[order], group_starts
            )
        return keys, counts, origins

    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)


def _bloom_bit_masks(keys: np.ndarray, origins: np.ndarray) -> np.ndarray:
    hashes = mix64(origins << np.uint64(32) | keys)
    one = np.uint64(1)
    return (
        one << (hashes >> np.uint64(58))
        | one << (hashes >> np.uint64(52) & 63)
        | one << (hashes & 63)
    )
