import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, count, desc, row_number, when

from riskloom.operators import quantiles
from riskloom.operators.ordering import (
    compute_range_boundaries,
    rank_within_group,
    with_running_totals,
    top_n_per_group,
)
from riskloom.plans import explanation
from riskloom.plans.common_sql import (
    DERIVED_FEATURES,
    NUMERIC_FEATURES,
    derive_features_sql,
)
from tests.support import assert_same_rows, make_df, physical_plan, records, run_sql


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cuts", [[], [-50.0], [-3.0, 0.0, 0.5, 4.0]])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts, descending):
    data = [
        (group, value / 2, value % 4)
        for group in ("a", None)
        for value in range(-10, 11)
    ]
    result_df = with_running_totals(
        make_df(spark, "g string, v double, n bigint", data),
        ["g"],
        "v",
        ["n"],
        cuts,
        descending,
    )
    sign = -1 if descending else 1
    expected = [
        {"g": g, "v": v, "n": n}
        | {
            "n_running": sum(
                other_n
                for other_g, other_v, other_n in data
                if other_g == g and sign * other_v <= sign * v
            )
        }
        | {"n_total": sum(other_n for other_g, _, other_n in data if other_g == g)}
        for g, v, n in data
    ]
    assert_same_rows(records(result_df), expected)


def test_hot_key_with_narrow_value_range_is_partitioned_evenly(spark):
    is_hot = col("id") % 3 == 0
    df = spark.range(600_000).select(
        when(is_hot, -1).otherwise(col("id") % 1000).alias("g"),
        when(is_hot, 0.5 + col("id") * 1e-15).otherwise(col("id") / 600_000).alias("v"),
    )
    hot_values = 0.5 + np.arange(0, 600_000, 3) * 1e-15
    assert (
        np.bincount(
            np.searchsorted(compute_range_boundaries(df, "v", ["g"]), hot_values)
        ).max()
        < 40_000
    )
    assert compute_range_boundaries(df.filter("g >= 0"), "v", ["g"]) == []


def test_ranks_across_range_partitions_match_window_row_number(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "if(id % 3 = 0, null, id % 5) AS g", "id % 2 AS n", "string(id) AS name"
    )
    order_by = [desc("n"), asc("name")]
    window = Window.partitionBy("g")
    position = row_number().over(window.orderBy(*order_by))
    group_size = count("*").over(window)
    expected_df = df.withColumns({"position": position, "group_size": group_size})
    assert_same_rows(
        records(rank_within_group(df, ["g"], order_by)), records(expected_df)
    )


def test_top_n_deduplicates_and_applies_limit_before_shuffle(spark):
    df = spark.range(900, numPartitions=6).selectExpr(
        "id % 2 AS g", "least(id, 600 + id % 2) AS item"
    )
    top_df = top_n_per_group(df, ["g"], [desc("item")], 2, identity=["item"])
    assert (
        "Partial"
        in physical_plan(top_df).rsplit("WindowGroupLimit", 1)[1].splitlines()[0]
    )
    assert sorted(tuple(row.values()) for row in records(top_df)) == [
        (0, 598, 2),
        (0, 600, 1),
        (1, 599, 2),
        (1, 601, 1),
    ]


@pytest.fixture(scope="module")
def measurements() -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.gauss(0, 1), rng.choice([-999, -999, rng.random()]), 7, n % 2)
        for n in range(2002)
    ]


@pytest.mark.parametrize("route", ["direct", "bracketed", "misled"])
def test_exact_quantiles_match_numpy(spark, measurements, route, monkeypatch):
    if route == "misled":
        monkeypatch.setattr(quantiles, "_brackets", lambda *_: [[(5.0, 6.0)] * 3] * 4)
    df = make_df(spark, "a double, b double, c int, d int", measurements)
    actual = quantiles.compute_exact_quantiles(
        df, df.columns, pilot_rows=10_000 if route == "direct" else 500
    )
    assert np.array(list(actual.values())) == pytest.approx(
        np.quantile(measurements, [0.25, 0.5, 0.75], axis=0).T
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, medium_dir):
    feature_rows = run_sql(
        medium_dir, f"SELECT * FROM {derive_features_sql('application_train')}"
    )
    estimates = records(explanation.feature_quartiles_approx(spark, medium_dir))
    assert sorted(estimate["feature"] for estimate in estimates) == sorted(
        NUMERIC_FEATURES + DERIVED_FEATURES
    )
    for estimate in estimates:
        values = np.array([row[estimate["feature"]] for row in feature_rows])
        assert (
            estimate["row_count"],
            estimate["min_value"],
            estimate["max_value"],
        ) == (5000, values.min(), values.max())
        for name, probability in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert (
                np.sum(values < estimate[name])
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                np.sum(values <= estimate[name])
                >= (probability - 0.001) * len(values) - 1
            )
