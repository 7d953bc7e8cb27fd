"""File-based storage for models, their registry index and their deployments.

``definitions`` holds one immutable row per model. ``index`` and ``deployments`` are small versioned tables, so a
promotion never rewrites a model and all previous snapshots remain readable. ``deployment_log`` records every deployment
request, and ``artifacts`` holds the files of external models. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_if, lit
from pyspark.sql.types import StructType

from riskloom.conventions import LATEST, utc_now
from riskloom.models.external import ExternalPredictor
from riskloom.models.lookup import ModelNotFound, find_model
from riskloom.models.model import DEFINITION_SCHEMA, Model
from riskloom.models.serving import DeploymentRouter
from riskloom.operators import registry as changes
from riskloom.runtime import create_small_df
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.versioned import VersionedTable

_INDEX_SCHEMA = (
    "model_id bigint, model_name string, model_version string, family string, registered_at timestamp_ntz, "
    "status string, stage string, promoted_at timestamp_ntz, metadata string"
)
_DEFINITIONS_SCHEMA = f"model_id bigint, {DEFINITION_SCHEMA}"


class ModelStore:
    """A model registry that persists all state in ``folder``, so a new instance can resume from the same folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._definitions = VersionedTable(
            spark, f"{folder}/definitions", _DEFINITIONS_SCHEMA
        )
        self._index = VersionedTable(spark, f"{folder}/index")
        self._deployments = VersionedTable(spark, f"{folder}/deployments")
        self._log = VersionedTable(spark, f"{folder}/deployment_log")

    def index(self) -> DataFrame:
        """Return one row per model version, with its name, label, family, timestamps, status, stage and metadata."""
        return self._current(self._index, _INDEX_SCHEMA)

    def deployments(self) -> DataFrame:
        """Return the current deployments, one row per deployment name."""
        return self._current(self._deployments, SCHEMAS["deployments"])

    def deployment_history(self) -> DataFrame:
        """Return the initial deployments and every subsequent action with its ``status``, including failures."""
        return (
            self._log.appended().distinct()
            if self._log.versions()
            else changes.build_initial_history(self.deployments())
        )

    def registry(self) -> DataFrame:
        """Return the index joined with the model definitions."""
        if not self._definitions.versions():
            return self.index().join(
                create_small_df(self.spark, [], _DEFINITIONS_SCHEMA), "model_id"
            )
        # A registration that fails before updating the index leaves an orphaned definition whose ID is later reused.
        definitions_df = self._definitions.upserted(["model_id"])
        # Artifact paths are stored relative to the store root so that the store can be moved.
        resolved_external = col("external").withField(
            "path", concat(lit(f"{self.folder}/"), "external.path")
        )
        return self.index().join(
            definitions_df.withColumn("external", resolved_external), "model_id"
        )

    def router(self) -> DeploymentRouter:
        """Build a router from the current snapshot of the store."""
        return DeploymentRouter(self.deployments(), self.registry())

    def adopt(
        self, registry_df: DataFrame, deployments_df: DataFrame | None = None
    ) -> None:
        """Initialize the store from existing tables. Tables already in the store are left unchanged."""
        if not self._index.versions():
            self._definitions.write(
                registry_df.to(StructType.fromDDL(_DEFINITIONS_SCHEMA))
            )
            index_df = registry_df.withColumns(
                {
                    "family": changes.get_family_column(registry_df),
                    "status": lit(changes.ACTIVE),
                }
            )
            self._index.write(index_df.to(StructType.fromDDL(_INDEX_SCHEMA)))
        if deployments_df is not None and not self._deployments.versions():
            self._deployments.write(deployments_df)

    def register(
        self,
        model: Model,
        name: str | None = None,
        metadata: Mapping | None = None,
        version: str | None = None,
    ) -> Model:
        """Register a new version. ``name`` defaults to the model family and ``version`` to a timestamp-based label."""
        return self.register_all(
            [replace(model, name=name, version=version)], [metadata or {}]
        )[0]

    def register_candidate(self, model: Model, name: str, metadata: Mapping) -> Model:
        """Register a candidate version, which ``latest`` lookups skip until it is promoted to production."""
        return self.register_all(
            [replace(model, name=name, version=None)],
            [metadata],
            changes.CANDIDATE_STAGE,
        )[0]

    def register_all(
        self,
        models: Sequence[Model],
        metadata: Sequence[Mapping],
        status: str = changes.ACTIVE,
    ) -> list[Model]:
        """Register several models in one batch, using each model's ``name`` and ``version`` if set."""
        now, index_df = utc_now(), self.index()
        model_keys = [
            (model.name or model.family, model.version or f"v_{now:%Y%m%d_%H%M%S_%f}")
            for model in models
        ]
        is_conflict = array("model_name", "model_version").isin(
            [lit(list(key)) for key in model_keys]
        )
        max_id, conflict_count = index_df.agg(
            F.max("model_id"), count_if(is_conflict)
        ).first()
        if (
            conflict_count
            or len(set(model_keys)) < len(model_keys)
            or any(version == LATEST for _, version in model_keys)
        ):
            raise ValueError(f"a version label among {model_keys} is already in use")

        registered_models = [
            replace(model, model_id=model_id, name=name, version=version)
            for model_id, (model, (name, version)) in enumerate(
                zip(models, model_keys), start=(max_id or 0) + 1
            )
        ]
        definitions = [self._definition(model) for model in registered_models]
        index_rows = (
            {
                "model_id": model.model_id,
                "model_name": model.name,
                "model_version": model.version,
                "family": model.family,
                "registered_at": now,
                "status": status,
                "metadata": json.dumps(dict(model_metadata)),
            }
            for model, model_metadata in zip(registered_models, metadata, strict=True)
        )
        self._definitions.write(
            create_small_df(self.spark, definitions, _DEFINITIONS_SCHEMA)
        )
        self._index.write(
            index_df.unionByName(
                create_small_df(self.spark, index_rows, _INDEX_SCHEMA)
            ).hint("rebalance")
        )
        return registered_models

    def load(self, name: str, version: str = LATEST) -> Model:
        """Load a registered model, or raise :class:`ModelNotFound`."""
        return find_model(self.registry(), name, version)

    def promote(
        self, name: str, version: str, stage: str = changes.DEFAULT_STAGE
    ) -> None:
        """Promote a model version to ``stage``, or raise :class:`ModelNotFound`."""
        action_df = self._action("promote", name, version, stage=stage)
        _raise_if_unregistered(
            changes.failed_promotions(self.index(), action_df), name, version
        )
        self.apply_promotions(action_df)

    def deploy(
        self, name: str, version: str = LATEST, deployment: str | None = None
    ) -> None:
        """Deploy a model version as ``deployment`` (default ``<name>_deployment``), or raise :class:`ModelNotFound`."""
        action_df = self._action("deploy", name, version, deployment=deployment)
        _raise_if_unregistered(
            changes.failed_deployments(self.index(), action_df), name, version
        )
        self.apply_deployments(action_df)

    def apply_promotions(self, actions_df: DataFrame) -> DataFrame:
        """Merge promotion actions into the index and return the updated index with each version's ``promotions``."""
        updated_index_df = changes.apply_promotions(self.index(), actions_df)
        self._index.write(updated_index_df.drop("promotions"))
        return updated_index_df

    def apply_deployments(self, actions_df: DataFrame) -> DataFrame:
        """Log deployment actions, upsert them into the deployments table and return the updated table."""
        entries_df = changes.actions_to_history(self.index(), actions_df)
        self._log.write(
            entries_df
            if self._log.versions()
            else self.deployment_history().unionByName(entries_df)
        )
        self._log.compact(lambda log_df: log_df.drop("version").distinct())
        return self._deployments.write(
            changes.apply_deployments(self.deployments(), self.index(), actions_df)
        )

    def _definition(self, model: Model) -> dict:
        """Build a model's definition row.

        External models are saved here, before any table is updated, so a failed save leaves no registry entry.
        """
        record = model.definition() | {"model_id": model.model_id}
        if isinstance(model.predictor, ExternalPredictor):
            path = f"artifacts/{uuid.uuid4().hex}"
            record["external"] = model.predictor.save(f"{self.folder}/{path}") | {
                "path": path
            }
        return record

    def _current(self, table: VersionedTable, schema: str) -> DataFrame:
        latest_df = table.latest(schema=schema)
        return (
            create_small_df(self.spark, [], schema) if latest_df is None else latest_df
        )

    def _action(
        self, action_type: str, name: str, version: str, **extra_fields: str | None
    ) -> DataFrame:
        action = {
            "action_id": 0,
            "action_type": action_type,
            "model_name": name,
            "model_version": version,
        }
        return create_small_df(
            self.spark,
            [action | extra_fields | {"acted_at": utc_now()}],
            SCHEMAS["registry_actions"],
        )


def _raise_if_unregistered(failures_df: DataFrame, name: str, version: str) -> None:
    if not failures_df.isEmpty():
        raise ModelNotFound(f"version {version} of model {name} is not registered")
