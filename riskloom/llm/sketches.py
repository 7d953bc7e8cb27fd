"""Mergeable quantile sketches stored as DataFrames of counts in logarithmically spaced buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Quantile estimates have a relative error of at most
``RELATIVE_ERROR``. Sketches merge by summing counts, so they do not depend on row order or partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    lag,
    length,
    lit,
    log,
    when,
)

from riskloom.llm.frames import group_key, join_side

RELATIVE_ERROR = 0.005
ZERO_THRESHOLD = 1e-6
PARENT_POINTS = 32
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Sketch a non-negative column, returning ``group_columns``, ``bucket`` and ``count``.

    Values up to ``ZERO_THRESHOLD`` are treated as zero.
    """
    bucket = ceil(
        log(greatest(col(value_column) / ZERO_THRESHOLD, lit(1.0))) / math.log(_GAMMA)
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_columns, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group, equivalent to sketching all of the group's rows at once."""
    return sketches.groupBy(*group_columns, "bucket").agg(F.sum("count").alias("count"))


def blend_with_parents(
    sketches: DataFrame,
    group_columns: Sequence[str],
    parent_sketches: DataFrame,
    parent_columns: Sequence[str],
    weight: float,
) -> DataFrame:
    """Smooth each sketch with its parent's, matched on ``parent_columns`` and scaled to a total count of ``weight``.

    The parent acts as a prior: it dominates small groups and has little effect on large ones. It is summarised as a
    fixed number of evenly spaced quantiles, so each group gains at most that many rows.
    """
    cumulative_points = floor(col("reached") * PARENT_POINTS + 0.5)
    points = cumulative_points - lag(cumulative_points, 1, 0).over(
        Window.partitionBy(*parent_columns).orderBy("bucket")
    )
    parent_points_df = _with_cumulative_fraction(
        parent_sketches, parent_columns
    ).select(
        group_key(parent_columns).alias("parent"), "bucket", points.alias("points")
    )
    lookup_df = join_side(
        parent_points_df.filter(col("points") > 0), length("parent") + 16
    )
    groups_df = (
        sketches.select(*group_columns)
        .distinct()
        .withColumn("parent", group_key(parent_columns))
    )
    pseudo_count = (col("points") * (weight / PARENT_POINTS)).alias("count")
    prior_df = groups_df.join(lookup_df, "parent").select(
        *group_columns, "bucket", pseudo_count
    )
    return merge(sketches.select(*prior_df.columns).union(prior_df), group_columns)


def estimate_quantiles(
    sketches: DataFrame,
    group_columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``group_columns``, the total ``count`` and one quantile column per entry in ``probabilities``.

    Each sketch has at most a few thousand rows.
    """
    quantile_columns = (
        _bucket_midpoint(_quantile_bucket(probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        _with_cumulative_fraction(sketches, group_columns)
        .groupBy(*group_columns)
        .agg(F.sum("count").alias("count"), *quantile_columns)
    )


def _with_cumulative_fraction(
    sketches: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_columns)
    return sketches.withColumn(
        "reached",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )


def _quantile_bucket(probability: float) -> Column:
    return F.min(when(col("reached") >= probability, col("bucket")))


def _bucket_midpoint(bucket: Column) -> Column:
    return when(bucket == 0, 0.0).otherwise(
        2 * ZERO_THRESHOLD * F.pow(lit(_GAMMA), bucket) / (1 + _GAMMA)
    )
