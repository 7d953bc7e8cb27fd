"""Class imbalance statistics and class weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from riskloom.conventions import LABEL_COLUMN, SPLITS
from riskloom.runtime import create_small_df


def class_count_aggregates(label_column: str = LABEL_COLUMN) -> list[Column]:
    """Return aggregates for ``row_count``, ``positives``, ``negatives`` and ``class_ratio`` (negatives / positives)."""
    positives = count_if(col(label_column) == 1)
    negatives = count_if(col(label_column) == 0)
    return [
        count(label_column).alias("row_count"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(negatives, positives).alias("class_ratio"),
    ]


def with_class_weights(df: DataFrame, label_column: str = LABEL_COLUMN) -> DataFrame:
    """Add two weight columns, each of which gives both classes the same total weight.

    ``balanced_weight`` has a mean of 1. ``ratio_weight`` is 1 for repaid loans and the class ratio for defaults.
    """
    counts = df.agg(*class_count_aggregates(label_column)).first()
    is_default = col(label_column) == 1
    class_size = when(is_default, counts.positives).otherwise(counts.negatives)
    return df.withColumns(
        {
            "balanced_weight": try_divide(lit(counts.row_count), class_size * 2.0),
            "ratio_weight": when(is_default, counts.class_ratio).otherwise(1.0),
        }
    )


def count_classes_by_split(
    df: DataFrame, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Return class counts per split, including empty splits, with the overall totals as split ``all``."""
    placeholders_df = create_small_df(
        df.sparkSession, [{"split": name} for name in SPLITS], "split string"
    )
    labels_df = df.select("split", label_column).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    return (
        labels_df.rollup("split")
        .agg(*class_count_aggregates(label_column))
        .fillna({"split": "all"})
    )
