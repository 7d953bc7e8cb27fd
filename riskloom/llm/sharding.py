"""Hilbert curve sharding, so that a filter on any of several columns can skip most files.

Each column is quantised by rank, the grid cells are indexed along the curve, and the rows are split in that order into
equal-sized shards. Rows that are close on the curve are close in every column, so each shard has a small bounding box.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.functions.columns import named
from riskloom.llm.batches import sizes_to_offsets
from riskloom.operators.ordering import rank_within_group
from riskloom.runtime import (
    checkpoint,
    collect_bounded,
    map_concurrently,
    get_shuffle_partitions,
)

_SORT_KEY = ["curve_index", "content"]
_MIN_RUN_BYTES = 1 << 20
_MAX_RUN_BYTES = 64 << 20
# Run boundaries are sent to every task, so past this limit the runs grow in size rather than in number.
_MAX_RUNS = 200_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, which has one row per dimension (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_bits)
            axis ^= swap_bits
    index = parity = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            index = index << 1 | parity
    return index


def assign_shards(
    df: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (position in the shard). The last two are 0-based and contiguous.

    Shard sizes differ by at most one row. Nulls sort first in each dimension. Rows in the same cell are ordered by a
    hash of all their columns, so a skewed cell is spread across tasks and shards; exact duplicates go to the same
    task and get distinct slots. Existing columns with the three new names are replaced, and empty input gives an
    empty result. Full rows are shuffled only once, but ``df`` is read once per dimension and twice more, so
    materialize it first if it is expensive to compute or non-deterministic.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 12:
        raise ValueError(
            "need at least one shard and dimension, at most 12 bits for each and 63 in all"
        )

    @arrow_udf("bigint")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([cell.to_numpy() for cell in cells]), bits)
        )

    cells = map_concurrently(
        df.sparkSession, lambda dimension: _grid_cell(df, dimension, bits), dimensions
    )
    row_struct = struct(*map(named, df.drop("curve_index", "shard", "slot").columns))
    indexed_df = df.select(
        row_struct.alias("row"), curve_index(*cells).alias("curve_index")
    )
    ranked_df = _partition_by_curve_index(
        indexed_df.withColumn("content", xxhash64(to_json("row")))
    )
    shard = expr(f"(position - 1) * {num_shards:d} div group_size").cast("int")
    slot = expr(
        f"position - 1 - (shard * group_size + {num_shards - 1:d}) div {num_shards:d}"
    )
    return ranked_df.withColumn("shard", shard).select(
        "row.*", "curve_index", "shard", slot.alias("slot")
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and each dimension's ``low`` and ``high`` value per ``shard``, for pruning on read."""
    bounds = [
        struct(F.min(named(name)).alias("low"), F.max(named(name)).alias("high")).alias(
            name
        )
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def write_shards(
    df: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
) -> DataFrame:
    """Write the shards as partitions of a new Parquet folder and return their bounds.

    Several tasks may write to one shard. Each file covers a contiguous range of the curve, so readers can also prune
    by Parquet's min/max statistics.
    """
    sharded_df = assign_shards(df, dimensions, num_shards, bits)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )
    return compute_shard_bounds(
        read_shards(df.sparkSession, folder, df.schema), dimensions
    )


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_shards` using ``schema`` plus ``curve_index``, ``shard`` and ``slot``."""
    shard_schema = StructType.fromDDL("curve_index bigint, shard int, slot bigint")
    data_fields = [
        field for field in schema if field.name.lower() not in shard_schema.names
    ]
    return spark.read.schema(StructType([*data_fields, *shard_schema])).parquet(folder)


def _partition_by_curve_index(indexed_df: DataFrame) -> DataFrame:
    """Range-partition the rows along the curve and add a 1-based ``position`` and ``group_size``.

    Each partition holds one run, a contiguous range of the curve. Runs have roughly equal sizes in bytes. Their
    boundaries and row counts are computed from the sort keys alone, so each run's offset is known in advance.
    """
    row_sizes_df = indexed_df.select(
        *_SORT_KEY, octet_length(to_json("row")).alias("bytes")
    )
    key_stats_df = checkpoint(
        row_sizes_df.groupBy(*_SORT_KEY).agg(
            count("*").alias("n"), F.sum("bytes").alias("bytes")
        )
    )
    bytes_per_partition = col("group_size") / get_shuffle_partitions(
        indexed_df.sparkSession
    )
    run_bytes = least(
        greatest(bytes_per_partition, lit(_MIN_RUN_BYTES)), lit(_MAX_RUN_BYTES)
    )
    run_bytes = greatest(run_bytes, col("group_size") / _MAX_RUNS)
    ranked_df = rank_within_group(
        key_stats_df, [], [col(name) for name in _SORT_KEY], weight=col("bytes")
    )
    by_run = ranked_df.groupBy(floor((col("position") - col("bytes")) / run_bytes))
    run_starts_df = by_run.agg(
        F.min(struct(*_SORT_KEY)).alias("lowest"), F.sum("n").alias("n")
    ).select("lowest.*", "n")
    runs = sorted(
        tuple(run.values())
        for run in collect_bounded(run_starts_df, _MAX_RUNS + 1, "runs of the curve")
    )
    boundaries = np.array(
        [run[:-1] for run in runs[1:]], [(name, np.int64) for name in _SORT_KEY]
    )
    offsets = sizes_to_offsets([run[-1] for run in runs])

    @arrow_udf("run int, rows_before bigint")
    def locate(*sort_key: pa.Array) -> pa.Array:
        run_ids = np.searchsorted(
            boundaries,
            np.rec.fromarrays([part.to_numpy() for part in sort_key], boundaries.dtype),
            side="right",
        )
        return pa.record_batch(
            {"run": run_ids.astype(np.int32), "rows_before": offsets[run_ids]}
        ).to_struct_array()

    assigned_df = indexed_df.withColumn("place", locate(*_SORT_KEY)).select(
        *indexed_df.columns, "place.*"
    )
    position = col("rows_before") + row_number().over(
        Window.partitionBy("run").orderBy(*_SORT_KEY)
    )
    rank_columns = {
        "position": position,
        "group_size": lit(int(offsets[-1])).cast("long"),
    }
    return assigned_df.repartitionById(len(boundaries) + 1, "run").withColumns(
        rank_columns
    )


def _grid_cell(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to a grid cell by scaling its midrank. Only the cell bounds are collected to the driver."""
    value_counts_df = df.groupBy(named(dimension).alias("value")).count()
    ranked_df = rank_within_group(
        value_counts_df, [], [col("value")], weight=col("count")
    ).filter(col("value").isNotNull())
    cell = floor((col("position") - col("count") / 2) / col("group_size") * (1 << bits))
    cell_minimums = sorted(
        ranked_df.groupBy(cell.alias("cell"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    bounds = lit([row.lowest for row in cell_minimums]).cast(
        f"array<{df.schema[dimension].dataType.simpleString()}>"
    )
    bucket_index = size(F.filter(bounds, lambda bound: bound <= named(dimension)))
    return lit([0, *(row.cell for row in cell_minimums)])[bucket_index]
