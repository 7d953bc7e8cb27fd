"""Profiling and encoding of categorical columns."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    xxhash64,
)

from riskloom.functions.columns import constant_array, named, quoted
from riskloom.functions.features import ordinal_encode
from riskloom.operators.ordering import rank_within_group, top_n_per_group
from riskloom.runtime import collect_bounded, limit_partitions, create_small_df

MAX_CATEGORIES = 30

# Bucket for the rare values of a high-cardinality column. A literal "OTHER" in the data goes into the same bucket.
OTHER_CATEGORY = "OTHER"

# Sketch sizes: the error is at most 0.02% of the row count for frequencies, and about 0.8% for distinct counts.
_MAX_TRACKED_VALUES = 10_000
_DISTINCT_SKETCH_BITS = 14


@dataclass(frozen=True)
class CategoryEncoding:
    """Ordinal encoding of a categorical column: a value's index in ``levels``, or ``len(levels)`` for any other value.

    A low-cardinality (``narrow``) column lists all its values in code-point order. A high-cardinality column lists its
    most frequent values by descending count, with ``None`` marking an unused slot.
    """

    column: str
    levels: tuple[str | None, ...]
    narrow: bool

    def code(self) -> Column:
        """Return the integer code of the column's value."""
        return ordinal_encode(named(self.column), self.levels)

    def indicator_names(self) -> list[str]:
        """Return the feature name of each element of :meth:`indicators`."""
        return [f"{self.column}_{level}" for level in self.levels]

    def indicators(self) -> Column:
        """Return a one-hot array with one element per level. Unseen values are encoded as all zeros."""
        size = len(self.levels)
        # Slice ``size`` elements from a zero-padded constant array so that its single 1 lands at the value's code.
        return F.slice(
            constant_array([0] * size + [1] + [0] * size, "double"),
            size + 1 - self.code(),
            size,
        )


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot string columns into non-null ``(column_name, value)`` rows, so that one scan covers all columns."""
    if not columns:
        return create_small_df(df.sparkSession, [], "column_name string, value string")
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    return unpivoted_df.filter(col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``frequency`` of each ``(column_name, value)`` pair."""
    return (
        unpivot_values(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("frequency"))
    )


def get_most_frequent_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, dict[str, int]]:
    """Return each column's ``limit`` most frequent values and their counts, by descending count and then by value."""
    top_values_df = top_n_per_group(
        value_counts(df, columns), ["column_name"], _order_by_frequency_desc(), limit
    )
    counts_by_column = defaultdict(dict)
    for row in sorted(
        collect_bounded(top_values_df, limit * len(columns), "common values"),
        key=lambda row: row["position"],
    ):
        counts_by_column[row["column_name"]][row["value"]] = row["frequency"]
    return {name: counts_by_column[name] for name in columns}


def profile_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return each value's frequency and rank, with its column's distinct count and low-cardinality flag."""
    ranked_df = rank_within_group(
        value_counts(df, columns), ["column_name"], _order_by_frequency_desc()
    )
    cardinality = col("group_size")
    return ranked_df.select(
        "column_name",
        "value",
        "frequency",
        "position",
        cardinality.alias("distinct_values"),
        (cardinality <= max_categories).alias("is_narrow"),
    )


def sketch_categories(
    df: DataFrame, columns: Sequence[str], top_k: int = MAX_CATEGORIES - 1
) -> DataFrame:
    """Estimate each column's distinct count and most frequent values, shuffling only fixed-size sketches."""
    estimates_df = (
        unpivot_values(limit_partitions(df), columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64("value"), _DISTINCT_SKETCH_BITS)
            ).alias("distinct"),
            expr(
                f"approx_top_k(value, {top_k}, {max(top_k, _MAX_TRACKED_VALUES)})"
            ).alias("top"),
        )
        .select(
            "column_name",
            "row_count",
            col("distinct").alias("distinct_estimate"),
            col("top.item").alias("top_values"),
            col("top.count").alias("top_counts"),
        )
    )
    profiles_by_column = {
        profile["column_name"]: profile
        for profile in collect_bounded(estimates_df, len(columns), "text columns")
    }
    empty_profile = {
        "row_count": 0,
        "distinct_estimate": 0,
        "top_values": [],
        "top_counts": [],
    }
    profiles = [
        profiles_by_column.get(name, {"column_name": name, **empty_profile})
        for name in columns
    ]
    # The sketch can evict every value of a column with no heavy hitters, so fall back to exact counts for those.
    incomplete_profiles = {
        p["column_name"]: p
        for p in profiles
        if len(p["top_values"]) < min(top_k, p["distinct_estimate"])
    }
    if incomplete_profiles:
        for name, counts in get_most_frequent_values(
            df, list(incomplete_profiles), top_k
        ).items():
            incomplete_profiles[name].update(
                top_values=list(counts), top_counts=list(counts.values())
            )
    return create_small_df(df.sparkSession, profiles, estimates_df.schema)


def fit_encodings(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> list[CategoryEncoding]:
    """Fit an encoding for each column in one scan.

    Columns with more than ``max_categories`` distinct values are treated as high-cardinality.
    """
    if max_categories < 1:
        raise ValueError("max_categories must be at least 1")
    encodings = []
    for name, counts in get_most_frequent_values(
        df, columns, max_categories + 1
    ).items():
        if len(counts) <= max_categories:
            encodings.append(CategoryEncoding(name, tuple(sorted(counts)), narrow=True))
        else:
            levels = (
                None if value == OTHER_CATEGORY else value
                for value in list(counts)[: max_categories - 1]
            )
            encodings.append(CategoryEncoding(name, tuple(levels), narrow=False))
    return encodings


def encode_categories(
    df: DataFrame, encodings: Sequence[CategoryEncoding]
) -> DataFrame:
    """Replace each column in ``encodings`` with its integer code, keeping its name and position."""
    return df.withColumns({encoding.column: encoding.code() for encoding in encodings})


def build_onehot_arrays(encodings: Sequence[CategoryEncoding]) -> list[Column]:
    """Build the concatenated one-hot ``indicators`` array and the ``active_names`` of its nonzero elements."""
    active_names = (
        get(constant_array(encoding.indicator_names(), "string"), encoding.code())
        for encoding in encodings
    )
    return [
        concat(
            constant_array([], "double"),
            *(encoding.indicators() for encoding in encodings),
        ).alias("indicators"),
        array_compact(array(*active_names).cast("array<string>")).alias("active_names"),
    ]


def unpivot_encoded_values(
    df: DataFrame, encodings: Sequence[CategoryEncoding], key_column: str
) -> DataFrame:
    """Return one ``(key_column, column_name, value, code)`` row per encoded value, for auditing an encoding."""
    entries = array(
        *(
            struct(lit(e.column).alias("c"), named(e.column).alias("v"), e.code())
            for e in encodings
        )
    )
    typed_entries = entries.cast(
        "array<struct<column_name: string, value: string, code: int>>"
    )
    return df.select(key_column, inline(typed_entries))


def _order_by_frequency_desc() -> list[Column]:
    return [desc("frequency"), asc("value")]
