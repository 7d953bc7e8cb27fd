"""Routing scoring requests to models by deployment name."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom.models.lookup import load_models
from riskloom.models.model import Model
from riskloom.models.scoring import predict_routed
from riskloom.operators.registry import (
    ACTIVE,
    build_deployment_periods,
    get_family_column,
    resolve_deployments,
)
from riskloom.runtime import broadcast_if_small

_UNKNOWN_DEPLOYMENT = "unknown_deployment"


class DeploymentRouter:
    """Routes batch and streaming requests using a snapshot of the deployments taken at construction.

    A deployment is served if it exists, is active, and points to a registered version. Names must match exactly.
    """

    def __init__(self, deployments: DataFrame, registry_df: DataFrame):
        self._registry = registry_df
        self._routes = broadcast_if_small(_routes(deployments, registry_df))
        self._open_routes = self._routes.filter(col("reason").isNull()).drop("reason")

    @cached_property
    def models(self) -> list[Model]:
        """The models that serve at least one deployment."""
        return self._models_behind(self._open_routes)

    def model_of(self, deployment: str) -> Model | None:
        """Return the model for a deployment, or ``None`` if the deployment is not served."""
        return next(
            iter(
                self._models_behind(
                    self._open_routes.filter(col("deployment") == deployment)
                )
            ),
            None,
        )

    def served(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests that can be served, with their assigned ``model_id`` and ``family``."""
        return requests_df.join(self._open_routes, "deployment")

    def unserved(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests that cannot be served, with the ``reason``."""
        request_columns = ["request_id", "call_id", "deployment", "called_at"]
        return (
            requests_df.select(*request_columns)
            .join(self._routes, "deployment", "left")
            .filter(col("reason").isNotNull() | col("model_id").isNull())
            .select(
                *request_columns,
                coalesce("reason", lit(_UNKNOWN_DEPLOYMENT)).alias("reason")
            )
        )

    def decide(self, requests_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score the served requests, returning ``keep_columns`` with model metadata, ``score`` and ``prediction``."""
        return predict_routed(self.served(requests_df), self.models, keep_columns)

    def _models_behind(self, routes_df: DataFrame) -> list[Model]:
        return load_models(
            self._registry.join(routes_df.select("model_id"), "model_id", "left_semi")
        )


def build_route_history(history_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Build each deployment's model assignments and their validity intervals from the deployment history."""
    return _routes(
        build_deployment_periods(history_df),
        registry_df,
        "action_id",
        "acted_at",
        "replaced_at",
    )


def route_by_event_time(requests_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Add ``action_id`` and ``model_id`` to each request by a point-in-time join to :func:`build_route_history`.

    The join uses event time (``called_at``), not arrival time. Requests that could not be served at that time get a
    ``reason``.
    """
    called_at = col("called_at")
    valid_from = col("acted_at")
    valid_to = col("replaced_at")
    is_in_effect = (valid_from.isNull() | (valid_from <= called_at)) & (
        valid_to.isNull() | (called_at < valid_to)
    )
    periods_df = broadcast_if_small(
        routes_df.drop("family").withColumnRenamed("deployment", "_name")
    )
    routed_df = requests_df.join(
        periods_df, (col("deployment") == col("_name")) & is_in_effect, "left"
    )
    reason = when(col("_name").isNull(), _UNKNOWN_DEPLOYMENT).otherwise(col("reason"))
    return routed_df.withColumn("reason", reason).drop(
        "_name", "acted_at", "replaced_at"
    )


def _routes(
    deployments: DataFrame, registry_df: DataFrame, *keep_columns: str
) -> DataFrame:
    """Resolve each deployment to its model and family, with a ``reason`` if it cannot serve requests."""
    families_df = registry_df.select(
        "model_id", get_family_column(registry_df).alias("family")
    )
    reason = when(col("status") != ACTIVE, "inactive").when(
        col("model_id").isNull(), "model_not_found"
    )
    resolved_df = resolve_deployments(deployments, registry_df).join(
        families_df, "model_id", "left"
    )
    return resolved_df.select(
        "deployment", "model_id", "family", reason.alias("reason"), *keep_columns
    )
