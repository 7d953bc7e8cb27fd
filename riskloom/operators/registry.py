"""Resolve model version labels and apply promotion and deployment actions to the registry tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from riskloom.conventions import LATEST

ACTIVE = "active"
CANDIDATE_STAGE = "candidate"
DEFAULT_STAGE = "production"
FAILED_STATUS = "failed"

_VERSION_KEYS = ["model_name", "model_version"]


def get_family_column(registry: DataFrame) -> Column:
    """Return the model family column, falling back to ``model_name`` if the registry has no ``family`` column."""
    return col("family" if "family" in registry.columns else "model_name")


def filter_released_versions(registry: DataFrame) -> DataFrame:
    """Return the versions that ``latest`` can resolve to, excluding candidates that are not in production."""
    if "status" not in registry.columns:
        return registry
    return registry.filter(
        ~col("status").eqNullSafe(CANDIDATE_STAGE) | (col("stage") == DEFAULT_STAGE)
    )


def get_latest_versions(registry: DataFrame) -> DataFrame:
    """Return each model's most recently registered released version, breaking ties by lowest ``model_id``."""
    recency_window = Window.partitionBy("model_name").orderBy(
        desc("registered_at"), "model_id"
    )
    return (
        filter_released_versions(registry)
        .withColumn("age", row_number().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )


def version_labels(registry: DataFrame) -> DataFrame:
    """Return a lookup table from ``(model_name, model_version)`` to ``model_id``, including the ``latest`` alias."""
    explicit_versions = registry.filter(col("model_version") != LATEST).select(
        *_VERSION_KEYS, "model_id"
    )
    return explicit_versions.unionByName(
        get_latest_versions(registry).select(
            "model_name", lit(LATEST).alias("model_version"), "model_id"
        )
    )


def resolve_deployments(deployments: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``model_id`` that each deployment points to, or null if that version is not registered."""
    return deployments.join(version_labels(registry), _VERSION_KEYS, "left").select(
        *deployments.columns, "model_id"
    )


def apply_promotions(registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Update each version to its most recently requested stage and add a ``promotions`` count."""
    stage_update = struct(
        coalesce("stage", lit(DEFAULT_STAGE)).alias("stage"), "acted_at"
    )
    promotion_summary = (
        _filter_by_action_type(actions, "promote")
        .groupBy(*_VERSION_KEYS)
        .agg(
            max_by(stage_update, _action_sort_key()).alias("last"),
            count_distinct("action_id").alias("promotions"),
        )
    )
    updates = {
        "stage": coalesce("last.stage", "stage"),
        "promoted_at": coalesce("last.acted_at", "promoted_at"),
        "promotions": coalesce("promotions", lit(0)),
    }
    return (
        registry.join(promotion_summary, _VERSION_KEYS, "left")
        .withColumns(updates)
        .select(*registry.columns, "promotions")
    )


def failed_promotions(registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the promotion actions that reference an unregistered version."""
    return _find_unmatched_actions(_filter_by_action_type(actions, "promote"), registry)


def apply_deployments(
    deployments: DataFrame, registry: DataFrame, actions: DataFrame
) -> DataFrame:
    """Upsert each deployment from its latest action that references a registered version."""
    deployment_update = struct(
        *_VERSION_KEYS,
        lit(ACTIVE).alias("status"),
        col("acted_at").alias("deployed_at")
    )
    upserts = (
        _get_deploy_actions(actions)
        .join(version_labels(registry), _VERSION_KEYS, "left_semi")
        .groupBy("deployment")
        .agg(max_by(deployment_update, _action_sort_key()).alias("last"))
        .select("deployment", "last.*")
    )
    return deployments.join(upserts, "deployment", "left_anti").unionByName(upserts)


def failed_deployments(registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the deployment actions that reference an unregistered version, with defaults filled in."""
    return _find_unmatched_actions(
        _get_deploy_actions(actions), version_labels(registry)
    )


def build_initial_history(deployments: DataFrame) -> DataFrame:
    """Convert deployments to initial history records, with no source action and an unbounded start time."""
    null_action_cols = lit(None).cast("bigint").alias("action_id"), lit(None).cast(
        "timestamp_ntz"
    ).alias("acted_at")
    return deployments.select("deployment", *_VERSION_KEYS, "status", *null_action_cols)


def actions_to_history(registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Convert deployment actions to deduplicated history records. Unregistered versions get ``FAILED_STATUS``."""
    resolved_actions = (
        _get_deploy_actions(actions)
        .distinct()
        .join(version_labels(registry), _VERSION_KEYS, "left")
    )
    status = when(col("model_id").isNull(), FAILED_STATUS).otherwise(ACTIVE)
    return resolved_actions.select(
        "deployment", *_VERSION_KEYS, status.alias("status"), "action_id", "acted_at"
    )


def is_failed_action() -> Column:
    """Return a predicate matching history records for actions that failed and so had no effect."""
    return col("action_id").isNotNull() & (col("status") == FAILED_STATUS)


def build_deployment_periods(history: DataFrame) -> DataFrame:
    """Drop failed actions and build validity intervals from ``acted_at`` to ``replaced_at``. Null means unbounded."""
    history_window = Window.partitionBy("deployment").orderBy(_action_sort_key())
    return history.filter(~is_failed_action()).withColumn(
        "replaced_at", lead("acted_at").over(history_window)
    )


def _filter_by_action_type(actions: DataFrame, action_type: str) -> DataFrame:
    return actions.filter(col("action_type") == action_type)


def _get_deploy_actions(actions: DataFrame) -> DataFrame:
    return _filter_by_action_type(actions, "deploy").withColumns(
        {
            "model_version": coalesce("model_version", lit(LATEST)),
            "deployment": coalesce(
                "deployment", concat("model_name", lit("_deployment"))
            ),
        }
    )


def _find_unmatched_actions(actions: DataFrame, versions: DataFrame) -> DataFrame:
    return (
        actions.distinct()
        .join(versions, _VERSION_KEYS, "left_anti")
        .select(*actions.columns)
    )


def _action_sort_key() -> Column:
    return struct("acted_at", "action_id")
