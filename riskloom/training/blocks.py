"""Training rows batched into NumPy blocks, and the per-block state that is updated during a fit.

A fit scans its rows thousands of times, so this is the one place where the library holds rows in an RDD. Blocks go
from Spark's cache to NumPy without repeated query planning or conversion, and state such as margins can be zipped
with them without a shuffle. DataFrames would need a join to pair the two.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.conventions import ID_COLUMN
from riskloom.models.predictors import arrow_to_matrix
from riskloom.models.scoring import INPUTS_COLUMN
from riskloom.sources.files import scratch_checkpoint

_PACKED_SCHEMA = "packed binary"


class Block(NamedTuple):
    """A few thousand rows as arrays. RDDs store blocks as plain tuples, which deserialize without this class."""

    key: np.ndarray
    x: np.ndarray
    label: np.ndarray
    part: np.ndarray
    draw: np.ndarray

    def trains(self, held_out: int | np.ndarray) -> np.ndarray:
        """Return a mask of the training rows outside the ``held_out`` part."""
        return (self.part >= 0) & (self.part != held_out)

    def chance(self, fraction: float, salt: int) -> np.ndarray:
        """Return a mask that samples ``fraction`` of the rows, deterministically by key.

        ``salt`` is a random 64-bit integer that identifies the sample.
        """
        return (self.draw * np.uint64(salt | 1)) >> np.uint64(32) < np.uint64(
            fraction * 2**32
        )


class BlockState:
    """One updatable value per block, cached and checkpointed separately so that the blocks are never rewritten."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self._spark, self._blocks = spark, blocks
        self._cached: list[RDD] = []
        self._saved = ExitStack()
        self.pairs: RDD = blocks.map(lambda block: (block, None))

    def update(self, update_fn: Callable[[Block, Any], Any]) -> None:
        """Replace each value (initially ``None``) with ``update_fn(block, value)``.

        The update is lazy and runs on the next scan of ``pairs``.
        """
        values = cache_blocks(
            self.pairs.map(lambda pair: update_fn(Block(*pair[0]), pair[1]))
        )
        self._release(but=1)
        self._cached.append(values)
        self.pairs = self._blocks.zip(values)

    def save(self, select_fn: Callable[[Any], Any] = lambda value: value) -> None:
        """Replace each value with ``select_fn(value)`` and checkpoint the result, dropping the previous checkpoint."""
        stack = ExitStack()
        values = stack.enter_context(
            scratch_checkpoint(
                self._spark, _serialize_unbatched(self._cached[-1].map(select_fn))
            )
        )
        self.pairs = self._blocks.zip(values)
        self.close()
        self._saved = stack

    def close(self) -> None:
        self._release()
        self._saved.close()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def _release(self, but: int = 0) -> None:
        while len(self._cached) > but:
            self._cached.pop(0).unpersist()


def to_blocks(rows: DataFrame, width: int) -> RDD:
    """Convert rows with ``width`` features to an RDD with one block per Arrow batch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, label, part, draws = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
            )
            block = (
                key,
                arrow_to_matrix(batch.column(0), width),
                label,
                part,
                draws.view(np.uint64),
            )
            yield pa.record_batch({"packed": [pickle.dumps(block, protocol=5)]})

    packed_df = rows.select(
        INPUTS_COLUMN, ID_COLUMN, "label", "part", "draw"
    ).mapInArrow(pack_batches, _PACKED_SCHEMA)
    return packed_df.rdd.map(lambda row: pickle.loads(row.packed))


def to_frame(spark: SparkSession, batches: RDD, schema: StructType) -> DataFrame:
    """Convert an RDD of Arrow batches to a DataFrame."""

    def unpack(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pickle.loads(payload.as_buffer())
            for batch in packed
            for payload in batch.column(0)
        )

    return spark.createDataFrame(
        batches.map(lambda batch: (pickle.dumps(batch),)), _PACKED_SCHEMA
    ).mapInArrow(unpack, schema)


def cache_blocks(rdd: RDD) -> RDD:
    """Cache an RDD of blocks or per-block values, serialized so that it can be zipped efficiently."""
    return _serialize_unbatched(rdd).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def rebalance_to_cores(blocks: RDD) -> RDD:
    """Repartition blocks evenly, in a deterministic order, if there are more partitions than cores.

    A scan then yields one partial aggregate per core, regardless of table size.
    """
    num_cores = blocks.context.defaultParallelism
    if blocks.getNumPartitions() <= num_cores:
        return blocks
    keyed_rdd = blocks.mapPartitionsWithIndex(
        lambda partition_id, items: (
            ((partition_id, i), b) for i, b in enumerate(items)
        )
    )
    return keyed_rdd.repartitionAndSortWithinPartitions(num_cores, sum).values()


@contextmanager
def stored(spark: SparkSession, blocks: RDD) -> Iterator[RDD]:
    """Cache and checkpoint the blocks for the duration of the ``with`` statement."""
    cached_rdd = cache_blocks(blocks)
    try:
        with scratch_checkpoint(spark, cached_rdd):
            yield cached_rdd
    finally:
        cached_rdd.unpersist()


def _serialize_unbatched(rdd: RDD) -> RDD:
    """Reserialize with a batch size of 1. Otherwise ``zip`` makes an extra Python pass to align both sides' batches."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
