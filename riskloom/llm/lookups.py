"""Join wide rows to a lookup table that matches only some of them, without shuffling the rest.

A table too large to broadcast is summarised in a size-bounded blocked Bloom filter (Putze, Sanders and Singler, 2007).
Rows that miss the filter have no match and skip the shuffle. The rest go through a shuffle join, so a false positive
only adds shuffle cost and the result is exact. The implementation uses DataFrame functions only.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom.llm.frames import MaterializedTable, unique_column_name
from riskloom.runtime import BROADCAST_BYTES, checkpoint

_WORDS_PER_BLOCK = 32
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK
_MAX_BLOCKS = BROADCAST_BYTES // (8 * _WORDS_PER_BLOCK + 64)
_NUM_PROBES = 3
# Target and minimum bits per key, giving false positive rates of about 1% and 50% respectively.
_WANTED_BITS, _LEAST_BITS = 16, 2


@dataclass(frozen=True)
class LookupTable:
    """A materialised ``table`` and the name of its join ``key``. As in any join, null keys never match."""

    table: MaterializedTable
    key: str

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` column has a match, without a shuffle. May include false positives."""
        if self.table.fits_broadcast:
            return rows.join(
                self.table.join_side.select(self.key), self.key, "left_semi"
            )
        return self._split(rows)[0] if self._is_filtered else rows

    def join(self, rows: DataFrame, value: Column, how: str = "inner") -> DataFrame:
        """Run an ``inner``, ``left`` or ``left_anti`` join of each row's ``value`` to the key, then drop the key.

        ``rows`` must not share any column names with the table. ``value`` is evaluated before any shuffle, so text
        that is only needed for hashing is not shuffled.
        """
        if how not in ("inner", "left", "left_anti"):
            raise ValueError(f"unknown kind of join: {how}")
        keyed_df = rows.withColumn(self.key, value)
        hits_df, misses_df = (
            self._split(keyed_df) if self._is_filtered else (keyed_df, None)
        )
        joined_df = hits_df.join(self.table.join_side, self.key, how).drop(self.key)
        if misses_df is None or how == "inner":
            return joined_df
        null_cols = (
            lit(None).cast(field.dataType)
            for field in joined_df.schema.fields[len(rows.columns) :]
        )
        return joined_df.union(misses_df.drop(self.key).select("*", *null_cols))

    @property
    def _is_filtered(self) -> bool:
        """Whether to use the Bloom filter. Broadcastable tables do not need it, and too many keys would saturate it."""
        return (
            not self.table.fits_broadcast
            and _LEAST_BITS * self.table.count <= _MAX_BLOCKS * _BITS_PER_BLOCK
        )

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into Bloom filter hits and misses."""
        if (
            len(
                {
                    side.schema[self.key].dataType.simpleString()
                    for side in (rows, self.table.rows)
                }
            )
            > 1
        ):
            raise TypeError(
                "the keys must be of one type, or equal ones would hash apart"
            )
        block_col = unique_column_name(rows, "filter_block")
        words_col = unique_column_name(rows, "filter_words")
        block, word, mask = self._place()
        probed_df = rows.join(
            broadcast(self._filter.toDF(block_col, words_col)),
            block == col(block_col),
            "left",
        )
        is_hit = col(words_col)[word].bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.filter(is_hit).drop(block_col, words_col), probed_df.filter(
            ~is_hit
        ).drop(block_col, words_col)

    @cached_property
    def _filter(self) -> DataFrame:
        """The Bloom filter as one ``(block, words)`` row per non-empty block, with at most ``_MAX_BLOCKS`` rows."""
        block, word, mask = self._place()
        bits_df = self.table.rows.groupBy(block.alias("block"), word.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        words = (
            F.max(when(col("word") == index, col("bits")))
            for index in range(_WORDS_PER_BLOCK)
        )
        return checkpoint(bits_df.groupBy("block").agg(array(*words).alias("words")))

    def _place(self) -> tuple[Column, Column, Column]:
        """Return a key's block index, word index and bit mask, each derived from different bits of one hash."""
        num_blocks = min(
            max(math.ceil(_WANTED_BITS * self.table.count / _BITS_PER_BLOCK), 1),
            _MAX_BLOCKS,
        )

        def hash_to_bucket(shift: int, num_buckets: int) -> Column:
            return (
                shiftrightunsigned(xxhash64(self.key), shift + 1) % num_buckets
            ).cast("int")

        bits = (
            call_function(
                "shiftleft", lit(1).cast("long"), hash_to_bucket(6 * probe, 64)
            )
            for probe in range(_NUM_PROBES)
        )
        return (
            hash_to_bucket(32, num_blocks),
            hash_to_bucket(24, _WORDS_PER_BLOCK),
            reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
        )
