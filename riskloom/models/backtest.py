"""Evaluate saved models on labelled applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from riskloom.conventions import LABEL_COLUMN
from riskloom.functions.decisions import DEFAULT_COSTS, MisclassificationCosts
from riskloom.models.model import Model
from riskloom.models.scoring import (
    predict_with_each_model,
    staged_margins,
    with_inputs_per_model,
)
from riskloom.operators.metrics import (
    auc_aggregate,
    average_precision_aggregate,
    confusion_aggregates,
    build_score_table,
)
from riskloom.operators.packed_auc import compute_aucs
from riskloom.runtime import cached, collect_bounded, create_small_df

_MIN_ROUNDS_PER_BLOCK = 16


def compare_models(
    df: DataFrame,
    models: Sequence[Model],
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Return each model's AUC, average precision and confusion matrix at its threshold, ranked by ascending cost."""
    group_cols = ["model_id", "threshold"]
    predictions = predict_with_each_model(df, models, [LABEL_COLUMN]).select(
        *group_cols, col(LABEL_COLUMN).alias("label"), "score"
    )
    with cached(predictions) as scored:
        metrics = (
            build_score_table(scored, group_cols)
            .groupBy("model_id")
            .agg(
                auc_aggregate().alias("auc"),
                average_precision_aggregate().alias("pr_auc"),
                *confusion_aggregates(col("threshold")),
            )
            .withColumn("cost", costs.total())
        )
        results = collect_bounded(metrics, len(models), "models")

    metadata = {
        model.model_id: {"model_name": model.name, "model_version": model.version}
        for model in models
    }
    results.sort(key=lambda result: (result["cost"], result["model_id"]))
    return create_small_df(
        df.sparkSession,
        (
            result | metadata[result["model_id"]] | {"position": rank}
            for rank, result in enumerate(results, start=1)
        ),
        "model_id bigint, model_name string, model_version string, auc double, pr_auc double, "
        "tp bigint, fp bigint, tn bigint, fn bigint, cost double, position int",
    )


def compute_aucs_with_early_stopping(
    df: DataFrame, models: Sequence[Model], patience: int
) -> DataFrame:
    """Compute boosted models' AUC curves in blocks of rounds until each stops, then :func:`apply_early_stopping`."""
    n_rows, active_models, curves, best_rounds = df.count(), models, [], {}
    rounds = range(1, max(patience, _MIN_ROUNDS_PER_BLOCK) + 2)
    while active_models := [
        model for model in active_models if rounds.start <= len(model.predictor.trees)
    ]:
        points = _compute_auc_by_round(df, n_rows, active_models, rounds)
        curves += [point for point in points if point["auc"] is not None]
        for point in sorted(
            curves, key=lambda point: (point["auc"], -point["boost_round"])
        ):
            best_rounds[point["model_id"]] = point["boost_round"]
        active_models = [
            m
            for m in active_models
            if m.model_id in best_rounds
            and best_rounds[m.model_id] + patience >= rounds.stop
        ]
        rounds = range(rounds.stop, rounds.stop + len(rounds))
    return apply_early_stopping(
        create_small_df(
            df.sparkSession, curves, "model_id bigint, boost_round int, auc double"
        ),
        patience,
    )


def _compute_auc_by_round(
    df: DataFrame, n_rows: int, models: Sequence[Model], rounds: range
) -> list[dict]:
    """Compute the exact ``auc`` over ``n_rows`` rows after each 1-based ``boost_round`` in ``rounds``."""
    model_rounds = [
        (m.model_id, boost_round)
        for m in models
        for boost_round in rounds
        if boost_round <= len(m.predictor.trees)
    ]
    inputs = with_inputs_per_model(df, models, [LABEL_COLUMN])
    aucs = compute_aucs(
        inputs, n_rows, staged_margins(models, rounds), len(model_rounds)
    )
    return [
        {"model_id": model_id, "boost_round": boost_round, "auc": auc}
        for (model_id, boost_round), auc in zip(model_rounds, aucs)
    ]


def apply_early_stopping(aucs: DataFrame, patience: int) -> DataFrame:
    """Truncate each model's curve after ``patience`` rounds without improvement and flag the best remaining round."""
    model_window = Window.partitionBy("model_id")
    cumulative_window = model_window.orderBy("boost_round").rowsBetween(
        Window.unboundedPreceding, 0
    )
    boost_round = col("boost_round")
    return (
        aucs.filter(col("auc").isNotNull())
        .withColumn(
            "best",
            max_by(boost_round, struct("auc", -boost_round)).over(cumulative_window),
        )
        .withColumn(
            "stop",
            F.min(when(boost_round - col("best") >= patience, boost_round)).over(
                model_window
            ),
        )
        .filter(col("stop").isNull() | (boost_round <= col("stop")))
        .select(
            "model_id",
            boost_round,
            "auc",
            (boost_round == F.max("best").over(model_window)).alias("is_best"),
        )
    )
