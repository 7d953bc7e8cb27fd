"""Loading models from a registry table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from riskloom.conventions import LATEST
from riskloom.models.model import Model
from riskloom.operators.registry import get_latest_versions, filter_released_versions

# Loaded models are sent to every executor, so cap their count and total size per job.
MAX_MODELS = 1000
MAX_MODEL_BYTES = 512 << 20


class ModelNotFound(LookupError):
    """Raised when the registry has no model with the requested name and version."""


def load_models(registry_df: DataFrame) -> list[Model]:
    """Load all models in a registry table, sorted by ascending ID."""
    table = registry_df.limit(MAX_MODELS + 1).toArrow()
    if table.num_rows > MAX_MODELS or table.get_total_buffer_size() > MAX_MODEL_BYTES:
        raise ValueError(
            "too many or too large models for one job; filter the registry and run it in parts"
        )
    return sorted(
        map(Model.from_record, table.to_pylist()), key=lambda model: model.model_id
    )


def load_latest_models(registry_df: DataFrame, names: Sequence[str]) -> list[Model]:
    """Load the latest version of each named model, in the order of ``names``."""
    latest_df = get_latest_versions(registry_df.filter(col("model_name").isin(*names)))
    models_by_name = {model.name: model for model in load_models(latest_df)}
    if missing_names := [name for name in names if name not in models_by_name]:
        raise ModelNotFound(f"no saved model is named {', '.join(missing_names)}")
    return [models_by_name[name] for name in names]


def find_model(registry_df: DataFrame, name: str, version: str = LATEST) -> Model:
    """Load a model by name and version, defaulting to the latest released version."""
    versions_df = registry_df.filter(col("model_name") == name)
    versions_df = (
        filter_released_versions(versions_df)
        if version == LATEST
        else versions_df.filter(col("model_version") == version)
    )
    models = load_models(
        versions_df.orderBy(desc("registered_at"), "model_id").limit(1)
    )
    if not models:
        raise ModelNotFound(f"version {version} of model {name} is not registered")
    return models[0]
