import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col

from riskloom.functions.features import years_employed
from riskloom.operators import cleaning
from riskloom.operators.encoding import (
    encode_categories,
    fit_encodings,
    sketch_categories,
)
from riskloom.operators.preparation import Preprocessor
from riskloom.operators.stages import FeaturePreparer
from riskloom.plans import preparation as jobs
from riskloom.plans.common_sql import FEATURES, TEXT
from tests.support import column, make_df, physical_plan, records, stored

NAN = float("nan")


def test_years_are_truncated_and_imputed_days_yield_two_years(spark):
    days = [(-10949, -36864), (-10950, -36865), (None, 365243)]
    features_df = cleaning.fill_and_derive_features(
        make_df(spark, "days_birth bigint, days_employed bigint", days)
    )
    assert column(features_df, "age") == [29, 30, 2]
    assert column(features_df, "years_employed") == [100, -999, -1000]


def test_explicit_unemployed_sentinel_is_treated_as_missing(spark):
    df = make_df(spark, "days bigint", [(365243,), (-730,)])
    assert column(
        df.select(years_employed(col("days"), 365243).alias("years")), "years"
    ) == [-999, 2]


def test_ratios_use_imputed_values_and_return_sentinel_for_zero_denominator(spark):
    df = make_df(
        spark,
        "AMT_ANNUITY double, AMT_INCOME_TOTAL double",
        [(NAN, 100000.0), (1000.0, 0.0)],
    )
    features_df = cleaning.fill_and_derive_features(df)
    assert features_df.columns == [
        "AMT_ANNUITY",
        "AMT_INCOME_TOTAL",
        "annuity_income_ratio",
    ]
    assert column(features_df, "annuity_income_ratio") == [-0.00999, -999]


def test_fill_missing_selects_columns_by_type_and_preserves_fractional_fill_value(
    spark,
):
    schema = "`a.b` int, money decimal(9, 2), note string, flag boolean"
    df = make_df(spark, schema, [(None, None, None, None), (1, Decimal(2), "", True)])
    assert records(cleaning.fill_missing(df, -0.5)) == [
        {"a.b": -0.5, "money": Decimal("-0.5"), "note": "UNK", "flag": None},
        {"a.b": 1.0, "money": Decimal(2), "note": "", "flag": True},
    ]


@pytest.mark.parametrize(
    ("values", "max_categories", "codes"),
    [
        (["b", "a", "UNK"], 3, [2, 1, 0]),
        (["x", "x", "x", "y", "y", "z", "w"], 3, [0, 0, 0, 1, 1, 2, 2]),
        (["OTHER", "OTHER", "OTHER", "y", "y", "z", "w"], 3, [2, 2, 2, 1, 1, 2, 2]),
        (["d", "c", "b", "a"], 3, [2, 2, 1, 0]),
    ],
)
def test_encodes_low_cardinality_by_sort_order_and_high_cardinality_by_frequency(
    spark, values, max_categories, codes
):
    df = make_df(spark, "kind string", zip(values))
    assert (
        column(
            encode_categories(df, fit_encodings(df, ["kind"], max_categories)), "kind"
        )
        == codes
    )


def test_one_hot_columns_are_named_by_value_and_ignore_unseen_categories(
    spark, tmp_path
):
    schema = "sk_id_curr bigint, kind string, size int"
    fitted = Preprocessor.fit(
        make_df(spark, schema, [(1, "a.b", 1), (2, "`", None)]), method="onehot"
    )
    fitted.save(spark, str(tmp_path / "saved.json"))
    loaded = Preprocessor.load(spark, str(tmp_path / "saved.json"))
    assert loaded == fitted
    assert loaded.feature_names == ["size", "kind_`", "kind_a.b"]
    assert records(
        loaded.transform(make_df(spark, schema, [(3, "a.b", None), (4, "z", 7)]))
    ) == [
        {"sk_id_curr": 3, "size": -999.0, "kind_`": 0.0, "kind_a.b": 1.0},
        {"sk_id_curr": 4, "size": 7.0, "kind_`": 0.0, "kind_a.b": 0.0},
    ]


def test_feature_preparer_round_trips_in_saved_ml_pipeline(spark, tmp_path):
    df = make_df(
        spark,
        "sk_id_curr bigint, target int, kind string",
        [(1, 0, "a"), (2, 1, None), (3, 0, "b")],
    )
    stages = [
        FeaturePreparer(method="onehot"),
        DecisionTreeClassifier(labelCol="target"),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "saved"))
    scored_df = PipelineModel.load(str(tmp_path / "saved")).transform(df)
    assert column(scored_df.select("prediction"), "prediction") == [0, 1, 0]
    assert scored_df.first().features.toArray().tolist() == [0, 1, 0]


def test_rejects_unknown_encoding_method(spark):
    with pytest.raises(ValueError, match="unknown encoding method"):
        Preprocessor.fit(make_df(spark, "kind string", []), method="hash")


def test_prepare_dataset_avoids_shuffle_and_saves_feature_order(
    spark, small_dir, tmp_path
):
    plan = physical_plan(jobs.prepare_dataset(spark, small_dir, tmp_path))
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        json.loads((tmp_path / "preparation.json").read_text())["feature_names"]
        == FEATURES
    )


def test_prepare_dataset_samples_exact_fraction(spark, small_dir):
    assert jobs.prepare_dataset(spark, small_dir, sample_share=0.3).count() == 150


def test_category_sketches_are_within_error_bounds(spark, medium_dir):
    applications = stored(f"{medium_dir}/application_train.parquet")
    profiles = records(jobs.frequent_categories_approx(spark, medium_dir))
    assert sorted(profile["column_name"] for profile in profiles) == sorted(TEXT)
    for profile in profiles:
        values = (row[profile["column_name"]] for row in applications)
        exact_counts = Counter("UNK" if value is None else value for value in values)
        assert profile["row_count"] == len(applications)
        assert profile["distinct_estimate"] == pytest.approx(
            len(exact_counts), rel=0.05, abs=1
        )
        assert profile["top_counts"] == pytest.approx(
            [count for _, count in exact_counts.most_common(29)], abs=5
        )
        assert profile["top_counts"] == pytest.approx(
            [exact_counts[value] for value in profile["top_values"]], abs=5
        )


@pytest.mark.parametrize("size", [12_290, 40_000])
def test_sketch_returns_full_top_k_when_all_values_are_unique(spark, size):
    df = spark.range(0, size, numPartitions=1).select(col("id").cast("string"))
    [profile] = records(sketch_categories(df, ["id"]))
    assert len(set(profile["top_values"])) == 29
    assert max(profile["top_counts"]) <= 1 + 0.001 * size
