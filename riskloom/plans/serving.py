"""Jobs for managing the model registry and for scoring and backtesting with registered models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.conventions import (
    BOOSTED_FAMILIES,
    MODEL_FAMILIES,
    ID_COLUMN,
    LABEL_COLUMN,
)
from riskloom.functions.decisions import (
    DEFAULT_COSTS,
    MisclassificationCosts,
    apply_threshold,
    class_probabilities,
    predict_class,
)
from riskloom.models import backtest
from riskloom.models.lookup import load_latest_models, load_models
from riskloom.models.model import Model
from riskloom.models.scoring import decide, predict_with_each_model, with_scores
from riskloom.models.serving import DeploymentRouter
from riskloom.operators.registry import (
    failed_deployments,
    failed_promotions,
    get_family_column,
    resolve_deployments,
)
from riskloom.operators.thresholds import review_thresholds
from riskloom.runtime import checkpoint, create_small_df, spread
from riskloom.sources.model_store import ModelStore
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table
from riskloom.sources.tracking import record_call
from riskloom.training.dataset import TrainingSet
from riskloom.training.families import get_family
from riskloom.training.validation import choose_threshold, fit_family

logger = logging.getLogger(__name__)

PRODUCTION_MODEL = "risk_model"

_SCORES_SCHEMA = f"{ID_COLUMN} bigint, model_name string, model_version string, score double, prediction int"


def predict_scores(
    spark: SparkSession, data_dir: str, families: Sequence[str] = MODEL_FAMILIES
) -> DataFrame:
    """Return class probabilities and the predicted class for new applications, using each family's latest model."""
    models = load_latest_models(read_table(spark, data_dir, "model_registry"), families)
    score = col("score")
    return predict_with_each_model(
        read_table(spark, data_dir, "application_test"), models, [ID_COLUMN]
    ).select(
        ID_COLUMN,
        "model_name",
        "model_version",
        score,
        class_probabilities(score)[0].alias("probability_repaid"),
        predict_class(score).alias("predicted_class"),
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployment: str = "cash_prod",
    table: str = "application_test",
    store_dir: str | None = None,
) -> DataFrame:
    """Score a table of applications with a deployment's model and threshold, write the predictions and log the call.

    The deployment is resolved from the model store at ``store_dir`` if given, otherwise from the tables in
    ``data_dir``. If it cannot be served, return an empty DataFrame without writing scores or a call log record.
    """
    router = (
        ModelStore(spark, store_dir).router()
        if store_dir
        else load_router(spark, data_dir)
    )
    model = router.model_of(deployment)
    if model is None:
        logger.warning(
            "deployment %s is unknown, inactive, or its version is not registered",
            deployment,
        )
        return create_small_df(spark, [], _SCORES_SCHEMA)
    output = Output(spark, output_dir)
    predictions_df = decide(read_table(spark, data_dir, table), model, [ID_COLUMN])
    scores_df = output.table(
        "scores",
        predictions_df.select(
            ID_COLUMN, "model_name", "model_version", "score", "prediction"
        ),
    )
    record_call(output, deployment, model.family, scores_df.count(), {"table": table})
    return scores_df


def register_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "logistic",
    name: str = PRODUCTION_MODEL,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Train, register and deploy a model, then score new applications with the copy loaded from the model store.

    The model is registered with its category encoding and threshold. ``score_before_saving`` comes from the in-memory
    model, to verify that the save/load round trip is lossless.
    """
    output = Output(spark, output_dir)
    costs = MisclassificationCosts(fn_cost, fp_cost)
    with TrainingSet.split(read_table(spark, data_dir, "application_train")) as dataset:
        fitted_model = dataset.model(
            family, fit_family(dataset, get_family(family)).predictor
        )
    fitted_model = replace(
        fitted_model,
        threshold=choose_threshold(dataset, fitted_model.predictor, costs)["threshold"],
    )
    deployment, deployed_model = register_and_deploy(
        output, fitted_model, name, build_production_metadata(dataset, costs)
    )

    models_by_column = {"score": deployed_model, "score_before_saving": fitted_model}
    predictions_df = with_scores(
        read_table(spark, data_dir, "application_test"), models_by_column, [ID_COLUMN]
    ).select(
        ID_COLUMN,
        lit(deployment).alias("deployment"),
        *models_by_column,
        lit(deployed_model.threshold).alias("threshold"),
        apply_threshold(col("score"), deployed_model.threshold).alias("prediction"),
    )
    scores_df = output.table("scores", predictions_df)
    record_call(
        output, deployment, family, scores_df.count(), {"table": "application_test"}
    )
    return scores_df


def promote_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge promotion requests into a stored copy of the registry, and report those that match no model version."""
    output = Output(spark, output_dir)
    actions_df = read_table(spark, data_dir, "registry_actions")
    store = ModelStore(spark, output.path("models"))
    store.adopt(read_table(spark, data_dir, "model_registry"))
    promotion_counts_df = store.apply_promotions(actions_df).select(
        "model_id", "promotions"
    )
    output.table("failed_promotions", failed_promotions(store.index(), actions_df))
    registry_df = store.index().select(
        "model_id", "model_name", "model_version", "stage", "promoted_at"
    )
    return registry_df.join(promotion_counts_df, "model_id")


def deploy_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert deployment requests into a stored copy, report failures, and resolve each deployment to its model."""
    output = Output(spark, output_dir)
    actions_df = read_table(spark, data_dir, "registry_actions")
    store = ModelStore(spark, output.path("models"))
    store.adopt(
        read_table(spark, data_dir, "model_registry"),
        read_table(spark, data_dir, "deployments"),
    )
    output.table("failed_deployments", failed_deployments(store.index(), actions_df))
    return resolve_deployments(store.apply_deployments(actions_df), store.index())


def unserved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct scoring requests that no deployment can serve, with the reason for each."""
    return (
        load_router(spark, data_dir)
        .unserved(read_table(spark, data_dir, "scoring_requests"))
        .distinct()
    )


def evaluate_registered_models(
    spark: SparkSession,
    data_dir: str,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Backtest every registered version on the labelled applications, and rank them by cost at their thresholds."""
    models = load_models(read_table(spark, data_dir, "model_registry"))
    applications_df = spread(
        read_table(spark, data_dir, "application_train"), ID_COLUMN
    )
    return backtest.compare_models(
        applications_df, models, MisclassificationCosts(fn_cost, fp_cost)
    )


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 50) -> DataFrame:
    """Compute each registered boosted model's per-round AUC on the labelled applications, with early stopping."""
    registry_df = read_table(spark, data_dir, "model_registry")
    models = load_models(
        registry_df.filter(get_family_column(registry_df).isin(*BOOSTED_FAMILIES))
    )
    applications_df = spread(
        read_table(spark, data_dir, "application_train"), ID_COLUMN
    )
    return backtest.compute_aucs_with_early_stopping(applications_df, models, patience)


def retune_deployed_thresholds(
    spark: SparkSession,
    data_dir: str,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Compare each deployment's saved threshold with the minimum-cost threshold on its labelled requests."""
    labelled_df = read_table(spark, data_dir, "scoring_requests").filter(
        col(LABEL_COLUMN).isin(0, 1)
    )
    predictions_df = load_router(spark, data_dir).decide(
        labelled_df, ["request_id", "deployment", LABEL_COLUMN]
    )
    scored_df = predictions_df.select(
        "request_id",
        "deployment",
        col(LABEL_COLUMN).alias("label"),
        "score",
        col("threshold").alias("saved_threshold"),
    )
    deduplicated_df = checkpoint(scored_df.distinct().drop("request_id"))
    comparison_df = review_thresholds(
        deduplicated_df, ["deployment"], MisclassificationCosts(fn_cost, fp_cost)
    )
    return comparison_df.withColumnRenamed("cases", "labelled_requests")


def load_router(spark: SparkSession, data_dir: str) -> DeploymentRouter:
    """Build a router from the ``deployments`` and ``model_registry`` tables in ``data_dir``."""
    return DeploymentRouter(
        read_table(spark, data_dir, "deployments"),
        read_table(spark, data_dir, "model_registry"),
    )


def build_production_metadata(
    dataset: TrainingSet, costs: MisclassificationCosts
) -> dict:
    """Build the training metadata for a registered model: split sizes, feature count and cost weights."""
    return {
        "training_samples": dataset.sizes["train"],
        "validation_samples": dataset.sizes["validation"],
        "test_samples": dataset.sizes["test"],
        "features": len(dataset.features),
        "cost_fn_weight": float(costs.fn),
        "cost_fp_weight": float(costs.fp),
    }


def register_and_deploy(
    output: Output, model: Model, name: str, metadata: Mapping
) -> tuple[str, Model]:
    """Register a model and deploy it as ``<name>_prod``. Return the deployment name and the reloaded model."""
    store = ModelStore(output.spark, output.path("models"))
    deployment = f"{name}_prod"
    registered_model = store.register(model, name, metadata)
    loaded_model = ModelStore(output.spark, output.path("models")).load(
        name, registered_model.version
    )
    store.deploy(name, loaded_model.version, deployment)
    return deployment, loaded_model
