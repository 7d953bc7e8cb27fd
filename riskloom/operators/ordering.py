"""Running totals, ranks and top-k within groups that may be too large for one task.

A plain window shuffles an entire group to one task. These operators range-partition the rows by sort key, sort each
range independently, and pass only one row per range through a window over the whole group.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    dense_rank,
    desc,
    first,
    lit,
    row_number,
    spark_partition_id,
)

from riskloom.conventions import SEED
from riskloom.functions.columns import quoted
from riskloom.runtime import (
    checkpoint,
    collect_bounded,
    get_shuffle_partitions,
    union_all,
)

_RANGE_COLUMN = "_range"
_OFFSET_ROW_COLUMN = "_opening"

# The target range size is a quarter of the average rows per shuffle partition, clamped to these bounds.
_MIN_RANGE_ROWS = 20_000
_MAX_RANGE_ROWS = 5_000_000
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 20
_TASK_ROWS = 500_000


def compute_range_boundaries(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> list[float]:
    """Return boundaries that split a numeric column into similar-sized ranges; empty if each group fits in one range."""
    total, largest_group = (
        rows.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    return sample_range_boundaries(
        rows,
        column,
        total,
        estimate_num_ranges(rows.sparkSession, total or 0, largest_group or 0),
    )


def estimate_num_ranges(spark: SparkSession, total: int, largest_group: int) -> int:
    """Estimate how many ranges to split ``total`` rows into so that no single group overloads a task."""
    rows_per_range = min(
        max(total / get_shuffle_partitions(spark) / 4, _MIN_RANGE_ROWS), _MAX_RANGE_ROWS
    )
    return (
        1
        if largest_group <= rows_per_range
        else min(math.ceil(total / rows_per_range), _MAX_RANGES)
    )


def estimate_num_partitions(spark: SparkSession, total: int) -> int | None:
    """Estimate the partition count that bounds per-task memory for ``total`` rows; ``None`` for small inputs."""
    return (
        max(math.ceil(total / _TASK_ROWS), spark.sparkContext.defaultParallelism)
        if total > 2 * _TASK_ROWS
        else None
    )


def aggregate_by_value(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    aggregates: Sequence[Column],
    cuts: Sequence[float],
    num_partitions: int | None,
) -> DataFrame:
    """Aggregate by group and ``value``, repartitioning first if ``num_partitions`` is set to bound scan task memory.

    Hot keys that could overload a task appear in ``cuts``; these and nulls are still pre-aggregated before the shuffle.
    """
    if not num_partitions:
        return rows.groupBy(*by, value).agg(*aggregates)
    is_hot_key = col(value).isNull() | col(value).isin(list(cuts))
    subsets = rows.filter(is_hot_key), rows.filter(~is_hot_key).repartition(
        num_partitions, *by, value
    )
    return union_all(subset.groupBy(*by, value).agg(*aggregates) for subset in subsets)


def sample_range_boundaries(
    rows: DataFrame, column: str, total: int, num_ranges: int
) -> list[float]:
    """Estimate boundaries from a bounded sample of about ``total`` input rows, so clustered values also split evenly."""
    if num_ranges < 2:
        return []
    sample_size = _SAMPLES_PER_RANGE * num_ranges + 1000
    sample = collect_bounded(
        rows.select(column).sample(min(sample_size / total, 1.0), SEED),
        2 * sample_size,
        "sampled values",
    )
    values = sorted(row[column] + 0.0 for row in sample if math.isfinite(row[column]))
    return sorted(
        {values[i * len(values) // num_ranges] for i in range(1, num_ranges) if values}
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    measures: Sequence[str],
    cuts: Sequence[float],
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<measure>_running`` and ``<measure>_total`` within each group, ordered by ``value``.

    ``rows`` must have one row per group and value. ``cuts`` (from :func:`compute_range_boundaries`) and
    ``num_partitions`` (from :func:`estimate_num_partitions`) only affect partitioning, not the result.
    """
    order = desc(value) if descending else asc(value)
    if not cuts:
        rows = rows.repartition(num_partitions, *by) if num_partitions and by else rows
        group_window = Window.partitionBy(*by).orderBy(order)
        frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
        windows = {
            suffix: group_window.rowsBetween(Window.unboundedPreceding, end)
            for suffix, end in frame_ends.items()
        }
        return rows.withColumns(
            {
                f"{m}_{suffix}": F.sum(m).over(window)
                for suffix, window in windows.items()
                for m in measures
            }
        )
    ranged_df = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol=value, outputCol=_RANGE_COLUMN
    ).transform(rows)
    ranged_df = ranged_df.withColumn(
        _RANGE_COLUMN, col(_RANGE_COLUMN).cast("int") * (-1 if descending else 1)
    )
    return _cumulative_sum_by_range(ranged_df, by, [order], measures, num_partitions)


def rank_within_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weight: Column | int = 1,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. ``order`` must not produce ties.

    Each row counts as ``weight`` rows, so its position is the cumulative weight up to and including that row.
    """
    ranged_df = rows.repartitionByRange(*by, *order).withColumns(
        {_RANGE_COLUMN: spark_partition_id(), "_row": lit(weight)}
    )
    # Range boundaries are resampled on every evaluation, so checkpoint before the data is read twice.
    ranked_df = _cumulative_sum_by_range(checkpoint(ranged_df), by, order, ["_row"])
    return ranked_df.drop("_row").withColumnsRenamed(
        {"_row_running": "position", "_row_total": "group_size"}
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    limit: int,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``position``, deduplicated on ``identity`` if given.

    Each input partition is reduced to its local top rows before the shuffle, and those are reduced again in batches
    of partitions, so the final task for a group ranks only a few candidates regardless of the group's size.
    """
    num_batches = math.isqrt(get_shuffle_partitions(rows.sparkSession)) + 1
    batch_window = Window.partitionBy(*by, _RANGE_COLUMN).orderBy(*order)
    candidates = (
        rows.withColumn(
            _RANGE_COLUMN,
            spark_partition_id() if identity else spark_partition_id() % num_batches,
        )
        .withColumn("position", dense_rank().over(batch_window))
        .filter(col("position") <= limit)
        .drop(_RANGE_COLUMN, "position")
    )
    if identity:
        return top_n_per_group(
            candidates.dropDuplicates(list(identity)), by, order, limit
        )
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("position", position).filter(col("position") <= limit)


def _cumulative_sum_by_range(
    ranged_df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    measures: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute cumulative sums per range, seeded by an offset row holding the sums of all preceding ranges."""
    range_window = Window.partitionBy(*by).orderBy(_RANGE_COLUMN)
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = (
        ranged_df.groupBy(*by, _RANGE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            _RANGE_COLUMN,
            lit(True).alias(_OFFSET_ROW_COLUMN),
            *(F.sum(name).over(all_ranges).alias(f"{name}_total") for name in measures),
            *(F.sum(name).over(preceding_ranges).alias(name) for name in measures),
        )
    )
    running_window = (
        Window.partitionBy(_RANGE_COLUMN, *by)
        .orderBy(desc(_OFFSET_ROW_COLUMN), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_running": F.sum(name).over(running_window) for name in measures
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in measures
    }
    combined_df = ranged_df.withColumn(_OFFSET_ROW_COLUMN, lit(False)).unionByName(
        offset_rows, allowMissingColumns=True
    )
    return (
        (
            combined_df.repartition(num_partitions, _RANGE_COLUMN, *by)
            if num_partitions
            else combined_df
        )
        .withColumns(running_sums | totals)
        .filter(~col(_OFFSET_ROW_COLUMN))
        .select(
            *map(quoted, ranged_df.drop(_RANGE_COLUMN).columns), *running_sums, *totals
        )
    )
