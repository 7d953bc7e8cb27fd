"""Tests for serving, explaining and tuning Spark ML models and estimators."""

import json
import math
import shutil
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Observation
from pyspark.sql.functions import count, greatest

from riskloom.explain.attributions import (
    compute_attributions,
    compute_feature_importance,
)
from riskloom.models.external import EXTERNAL_FAMILY, ExternalPredictor
from riskloom.models.lookup import find_model
from riskloom.models.model import Model
from riskloom.models.predictors import LinearPredictor
from riskloom.models.scoring import with_inputs, with_scores
from riskloom.sources.tables import read_table
from riskloom.training.validation import train
from tests.support import column, make_df, records

FEW_INPUTS = {
    "ext_score_2": None,
    "age": None,
    "late_payments": None,
    "owns_car": ["N", "Y"],
}


class ProductModel(Transformer):
    """A non-persistable model whose only output is a non-additive function of three features."""

    def _transform(self, df):
        x = vector_to_array("features")
        return df.withColumn("prediction", x[0] * x[1] + greatest(x[1], x[2]))


def collect_model_inputs(
    spark, data_dir: str, table: str, model: Model
) -> dict[int, list[float]]:
    return dict(
        with_inputs(read_table(spark, data_dir, table), model, ["sk_id_curr"]).collect()
    )


def naive_bayes_terms(spark, data_dir: str):
    """Return the latest logistic model, the prior log-odds, and a function computing per-feature log-odds terms."""
    model = find_model(read_table(spark, data_dir, "model_registry"), "logistic")
    arrow_table = with_inputs(
        read_table(spark, data_dir, "application_train"), model, ["target"]
    ).toArrow()
    x = np.array(arrow_table["inputs"].to_pylist())
    label = arrow_table["target"].to_numpy()
    non_constant = np.ptp(x, axis=0) > 0

    def log_density(values: np.ndarray, class_samples: np.ndarray) -> np.ndarray:
        variance = np.where(
            non_constant, class_samples.var(axis=0) + 1e-9 * x.var(axis=0), 1
        )
        return (
            -non_constant.astype(float)
            * (np.log(variance) + (values - class_samples.mean(axis=0)) ** 2 / variance)
            / 2
        )

    prior = math.log(label.mean() / (1 - label.mean()))
    return (
        model,
        prior,
        lambda values: log_density(values, x[label == 1])
        - log_density(values, x[label == 0]),
    )


def brute_force_shapley(
    score_fn, instance: np.ndarray, background: np.ndarray
) -> list[float]:
    def value_fn(coalition: tuple) -> float:
        return score_fn(
            np.where(np.isin(np.arange(len(instance)), coalition), instance, background)
        ).mean()

    return [
        sum(
            (value_fn((*coalition, feature)) - value_fn(coalition))
            / len(instance)
            / math.comb(len(instance) - 1, size)
            for size in range(len(instance))
            for coalition in combinations(set(range(len(instance))) - {feature}, size)
        )
        for feature in range(len(instance))
    ]


@pytest.fixture(scope="module")
def regression(spark, small_dir):
    """Return an MLlib logistic regression fitted on a few features and the equivalent native model."""
    encoding_model = Model(
        "logistic", tuple(FEW_INPUTS), {"owns_car": ["N", "Y"]}, None, None
    )
    train_df = with_inputs(
        read_table(spark, small_dir, "application_train"), encoding_model, ["target"]
    )
    estimator = LogisticRegression(
        featuresCol="x", labelCol="target", probabilityCol="chances"
    )
    mllib_model = estimator.fit(train_df.withColumn("x", array_to_vector("inputs")))
    native_predictor = LinearPredictor(
        mllib_model.coefficients.toArray(), mllib_model.intercept
    )
    return mllib_model, Model(
        "logistic",
        encoding_model.features,
        encoding_model.levels,
        native_predictor,
        np.array(column(train_df.limit(9), "inputs")),
    )


def test_custom_transformer_gets_exact_shap_values_without_a_key_column(spark):
    background = np.random.default_rng(0).normal(size=(6, 3))
    model = Model(
        EXTERNAL_FAMILY,
        ("a", "b", "c"),
        {},
        ExternalPredictor.of(ProductModel()),
        background,
    )
    instances = [(1.0, 2.0, 3.0), (1.0, 2.0, 3.0), (-4.0, 0.5, None)]
    schema = "a double, b double, c double, features string, prediction string"
    df = make_df(spark, schema, [(*instance, "mine", "too") for instance in instances])

    def score(x: np.ndarray) -> np.ndarray:
        return x[:, 0] * x[:, 1] + x[:, 1:].max(axis=1)

    attributions = records(compute_attributions(df, model, ["features", "prediction"]))
    assert [(row["features"], row["prediction"]) for row in attributions] == [
        ("mine", "too")
    ] * 3
    for row in attributions:
        assert row["phis"] == pytest.approx(
            brute_force_shapley(score, np.array(row["inputs"]), background)
        )
        assert row["base_value"] == pytest.approx(score(background).mean())
    importances = column(
        compute_feature_importance(df, [model]).orderBy("feature"), "importance"
    )
    assert importances == pytest.approx(
        np.abs([row["phis"] for row in attributions]).mean(axis=0)
    )
    assert compute_attributions(df.limit(0), model).isEmpty()


def test_newly_fitted_model_scores_in_a_session_with_observed_metrics(
    spark, regression
):
    mllib_model, native_model = regression
    spark.range(1).observe(Observation(), count("*")).collect()
    df = make_df(
        spark,
        "inputs array<double>",
        [(instance,) for instance in native_model.background.tolist()],
    )
    scores = column(
        ExternalPredictor.of(mllib_model).add_score(
            df.repartition(1), "inputs", "score"
        ),
        "score",
    )
    assert (
        sorted(scores)
        == pytest.approx(sorted(native_model.predictor.score(native_model.background)))
        and mllib_model.hasSummary
    )
