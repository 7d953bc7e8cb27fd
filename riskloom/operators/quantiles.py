"""Exact and approximate quantiles of numeric features, and quartile bin statistics."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from riskloom.conventions import SEED
from riskloom.functions.columns import constant_array, quoted
from riskloom.operators.ordering import compute_range_boundaries, with_running_totals
from riskloom.runtime import cached, collect_bounded, limit_partitions

QUARTILES = (0.25, 0.5, 0.75)
PILOT_ROWS = 100_000


def compute_exact_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    pilot_rows: int = PILOT_ROWS,
) -> dict[str, list[float]]:
    """Compute each feature's exact quantiles with linear interpolation. An empty table gives empty lists.

    Unlike Spark's ``percentile``, this never collects all of a feature's values in one task. For large tables, a pilot
    sample first brackets each quantile. Values outside the brackets only need counting, so they are aggregated before
    the shuffle. If a quantile lies outside the brackets, this falls back to ranking all values.
    """
    values, neighbours = _unpivot_features(rows, features), None
    if (row_count := rows.count()) > 4 * pilot_rows:
        brackets = _brackets(
            rows.sample(pilot_rows / row_count, SEED),
            features,
            probabilities,
            3 / math.sqrt(pilot_rows),
        )
        neighbours = _find_quantile_neighbours(
            _collapse_outside_brackets(values, brackets), len(features), probabilities
        )
        if not all(
            any(low <= row["value"] <= high for low, high in brackets[row["index"]])
            for row in neighbours
        ):
            neighbours = None
    if neighbours is None:
        neighbours = _find_quantile_neighbours(values, len(features), probabilities)

    by_feature = defaultdict(list)
    for row in sorted(neighbours, key=lambda row: row["value"]):
        by_feature[features[row["index"]]].append(row)
    return {
        name: [
            _interpolate(by_feature[name], p) for p in probabilities if by_feature[name]
        ]
        for name in features
    }


def compute_quartile_edges(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return each feature's distinct quartiles in ascending order."""
    return {
        name: sorted(set(values))
        for name, values in compute_exact_quantiles(rows, features).items()
    }


def compute_bin_statistics(
    rows: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute bounds, row count, share, mean and population standard deviation for each feature's non-empty bins.

    A value's bin index is the number of edges strictly below it. The outer bins end at the feature's min and max.
    """
    features = list(edges)
    feature_edges = constant_array(edges.values(), "array<double>")[col("index")]
    max_edges = max(map(len, edges.values()))
    above_edge_flags = (
        when(get(feature_edges, i) < col("value"), 1).otherwise(0)
        for i in range(max_edges)
    )
    bins = (
        _unpivot_features(rows, features)
        .groupBy("index", sum(above_edge_flags, lit(0)).alias("bin"))
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
        )
    )
    is_constant = col("least") == col("greatest")
    return bins.select(
        constant_array(features, "string")[col("index")].alias("feature"),
        "bin",
        coalesce(get(feature_edges, col("bin") - 1), "least").alias("lower_bound"),
        coalesce(get(feature_edges, col("bin")), "greatest").alias("upper_bound"),
        "row_count",
        (col("row_count") / F.sum("row_count").over(Window.partitionBy("index"))).alias(
            "share"
        ),
        when(is_constant, col("least")).otherwise(col("mean")).alias("mean"),
        when(is_constant, 0.0).otherwise(col("std")).alias("std"),
    )


def sketch_quartiles(
    rows: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each feature's exact count, min and max, and approximate quartiles within relative ``rank_error``."""
    # Reserve half of the error budget for the error that merging sketches can introduce.
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES), math.ceil(2 / rank_error)
    )
    return (
        _unpivot_features(limit_partitions(rows), features)
        .groupBy("index")
        .agg(
            count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            *(
                approx_quartiles[i].alias(f"q{round(100 * p)}")
                for i, p in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
        .select(constant_array(features, "string")[col("index")].alias("feature"), "*")
        .drop("index")
    )


def _unpivot_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot features into ``(index, value)`` rows, dropping missing values."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in features)
    return rows.selectExpr(
        f"posexplode(array({values_sql})) AS (index, value)"
    ).dropna()


def _brackets(
    pilot_sample: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[float],
    margin: float,
) -> list[list[tuple]]:
    """Return each feature's ``(low, high)`` bounds around the pilot sample's quantiles, in ascending order."""
    bound_probabilities = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]
    bounds_df = (
        _unpivot_features(pilot_sample, features)
        .groupBy("index")
        .agg(percentile_approx("value", bound_probabilities, 1000).alias("ends"))
    )
    bounds_by_index = {
        row["index"]: row["ends"]
        for row in collect_bounded(bounds_df, len(features), "features")
    }
    return [
        list(batched(bounds_by_index.get(index, [0.0] * len(bound_probabilities)), 2))
        for index in range(len(features))
    ]


def _collapse_outside_brackets(
    values: DataFrame, brackets: list[list[tuple]]
) -> DataFrame:
    """Replace the values in each gap outside the brackets with one placeholder from that gap, preserving ranks."""
    placeholders = [
        [
            math.nextafter(bounds[0][0], -math.inf),
            *(math.nextafter(high, math.inf) for _, high in bounds),
        ]
        for bounds in brackets
    ]

    search_steps = [1 << bit for bit in reversed(range(len(brackets[0]).bit_length()))]
    stride = 2 * search_steps[0]
    value = col("value")
    position = col("place")

    def pad_and_flatten(lists: Iterable[list[float]]) -> Column:
        """Flatten per-feature lists into one array, padding each to ``stride`` with its last element."""
        return constant_array(
            (x for items in lists for x in items + items[-1:] * (stride - len(items))),
            "double",
        )

    # Binary search for the last bracket starting at or below the value keeps generated code small enough to compile.
    lower_bounds = pad_and_flatten(
        [bounds[0][0], *(low for low, _ in bounds)] for bounds in brackets
    )
    indexed_df = values.withColumn("place", col("index") * stride)
    for step in search_steps:
        indexed_df = indexed_df.withColumn(
            "place",
            when(value >= lower_bounds[position + step], position + step).otherwise(
                position
            ),
        )
    placeholder = pad_and_flatten(placeholders)[position]
    return indexed_df.select(
        "index",
        when(position % stride == 0, placeholder)
        .otherwise(least(value, placeholder))
        .alias("value"),
    )


def _find_quantile_neighbours(
    values: DataFrame, features: int, probabilities: Sequence[float]
) -> list[dict]:
    """Collect the distinct values on either side of each quantile's position, with their running and total counts."""
    with cached(
        values.groupBy("index", "value").agg(count("*").alias("rows"))
    ) as counts:
        ranked_df = with_running_totals(
            counts,
            ["index"],
            "value",
            ["rows"],
            compute_range_boundaries(counts, "value", ["index"]),
        )
        first_rank = col("rows_running") - col("rows")
        last_rank = col("rows_running") - 1
        positions = [(col("rows_total") - 1) * p for p in probabilities]
        is_neighbour = reduce(
            or_,
            (
                (first_rank <= ceil(position)) & (last_rank >= floor(position))
                for position in positions
            ),
        )
        return collect_bounded(
            ranked_df.filter(is_neighbour),
            2 * len(probabilities) * features,
            "values next to a quantile",
        )


def _interpolate(neighbours: Sequence[dict], probability: float) -> float:
    position = (neighbours[0]["rows_total"] - 1) * probability
    lower, upper = (
        next(row["value"] for row in neighbours if row["rows_running"] > index)
        for index in (math.floor(position), math.ceil(position))
    )
    return lower + (upper - lower) * (position - math.floor(position))
