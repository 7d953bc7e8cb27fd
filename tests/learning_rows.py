"""A small synthetic training set for the model training tests."""

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from riskloom.models.predictors import sigmoid
from riskloom.operators.preparation import Preprocessor
from riskloom.training.dataset import TEST, VALIDATION, TrainingSet
from tests.support import make_df


def make_training_set(
    spark, distort_test_rows: bool = False, one_class: bool = False
) -> TrainingSet:
    """Build 1200 rows whose risk is high when ``a`` and ``b`` have the same sign.

    Risk also increases slightly with ``amount``, a large-magnitude feature.
    """
    rng = np.random.default_rng(0)
    a, b, amount = rng.normal(size=(3, 1200))
    label = (rng.random(1200) < sigmoid(4 * a * b + 0.7 * amount - 2)) & (not one_class)
    part = np.resize([0, 0, 0, VALIDATION, TEST], 1200)
    if distort_test_rows:
        a = np.where(part == TEST, 1e6, a)
        label = np.where(part == TEST, ~label, label)
    b_with_nans = np.where(rng.random(1200) < 0.3, np.nan, b)
    columns = (
        np.arange(1200),
        label.astype(int),
        part,
        a,
        b,
        1e7 + 1e6 * amount,
        b_with_nans,
        np.full(1200, 0.1),
    )
    schema = "sk_id_curr bigint, target int, part int, a double, b double, amount double, gappy double, flat double"
    df = make_df(spark, schema, zip(*(values.tolist() for values in columns)))
    return TrainingSet(df, Preprocessor.fit(df.drop("part")))


def collect_arrays(data: TrainingSet, part: int = 0) -> tuple[np.ndarray, np.ndarray]:
    table = data.rows.filter(col("part") == part).toArrow()
    return np.array(table["inputs"].to_pylist()), table["label"].to_numpy()


def evict_cached_blocks(spark: SparkSession) -> None:
    """Unpersist all cached RDDs to simulate the loss of every executor."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
