from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.operators import sampling
from tests.support import column, physical_plan, records


def labelled(spark, size: int, positives: int):
    return spark.range(size).selectExpr(
        "id AS sk_id_curr", f"int(id < {positives}) AS target"
    )


def collect_by_key(df, col_name: str) -> dict:
    return {row["sk_id_curr"]: row[col_name] for row in records(df)}


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (5, 2), (15, 4), (25, 8)])
def test_sample_size_rounds_half_to_even(spark, size, expected):
    assert sampling.sample_fraction(labelled(spark, size, 0), 0.3).count() == expected


@pytest.mark.parametrize("share", [None, 0, 1, 1.5])
def test_missing_or_out_of_range_fraction_keeps_all_rows(spark, share):
    assert sampling.sample_fraction(labelled(spark, 7, 1), share).count() == 7


@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_split_sizes_sum_to_class_totals(negatives, positives):
    sizes = sampling.compute_split_sizes(negatives, positives)
    assert tuple(map(sum, zip(*sizes.values()))) == (negatives, positives)
    assert min(map(min, sizes.values())) >= 0
    assert sum(sizes["test"]) == -(-(negatives + positives) // 5)


@pytest.mark.parametrize(
    ("size", "positives", "expected"),
    [
        (100, 10, {"train": (54, 6), "validation": (18, 2), "test": (18, 2)}),
        (101, 0, {"train": (60, 0), "validation": (20, 0), "test": (21, 0)}),
        (2, 1, {"train": (0, 0), "validation": (1, 0), "test": (0, 1)}),
    ],
)
def test_stratified_split_has_exact_class_counts(spark, size, positives, expected):
    rows = records(sampling.stratified_split(labelled(spark, size, positives)))
    counts = Counter((row["split"], row["target"]) for row in rows)
    assert {
        split: (counts[split, 0], counts[split, 1]) for split in expected
    } == expected


def test_stratified_split_is_independent_of_partitioning_and_avoids_shuffle(spark):
    df = labelled(spark, 3000, 250)
    split_df = sampling.stratified_split(df)
    assert "Exchange" not in physical_plan(split_df)
    assert collect_by_key(split_df, "split") == collect_by_key(
        sampling.stratified_split(df.repartition(5)), "split"
    )
    assert collect_by_key(split_df, "split") != collect_by_key(
        sampling.stratified_split(df, seed=1), "split"
    )


def test_folds_are_unchanged_by_extra_histogram_refinement_passes(spark, monkeypatch):
    df = labelled(spark, 3000, 250)
    expected = collect_by_key(sampling.assign_stratified_folds(df), "fold")
    monkeypatch.setattr(sampling, "_HISTOGRAM_BITS", 3)
    monkeypatch.setattr(sampling, "_HISTOGRAM_SIZE", 8)
    assert collect_by_key(sampling.assign_stratified_folds(df), "fold") == expected


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        sampling.stratified_split(
            labelled(spark, 10, 3).withColumn("target", col("target") + 1)
        )


def test_bernoulli_sample_membership_is_stable_as_table_grows(spark):
    small_flags, large_flags = (
        collect_by_key(
            sampling.flag_bernoulli_sample(labelled(spark, n, 0), 0.3), "in_sample"
        )
        for n in (200, 900)
    )
    assert small_flags.items() <= large_flags.items()
