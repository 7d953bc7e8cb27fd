"""Wrap any Spark ML ``Estimator`` as a model family that can be trained, cross-validated and tuned like the built-ins.

Each fit receives its training rows as ``features`` (a vector), ``label`` and ``weight``. The weights balance the
classes in those rows; an estimator only uses them if its ``weightCol`` is set accordingly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, make_dataclass
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.conventions import SEED
from riskloom.models.external import ExternalPredictor
from riskloom.models.scoring import INPUTS_COLUMN
from riskloom.runtime import map_concurrently
from riskloom.training.dataset import FitSpec, FitResult, TrainingSet
from riskloom.training.families import ModelFamily
from riskloom.training.spaces import SearchSpace

# Weights quantised to this grid sum exactly, so ties between splits do not depend on aggregation order.
_WEIGHT_GRID = 2.0**-20


def estimator_family(
    estimator: Estimator, space: SearchSpace | None = None, name: str | None = None
) -> ModelFamily:
    """Build a model family from an estimator whose models output class probabilities or a single score.

    Parameters keep the estimator's names; pipeline stage parameters are named ``stage<index>_<name>``. They default
    to the estimator's values, except that an unset seed is fixed for reproducibility.
    """
    param_lookup = _params_by_name(estimator)
    defaults = {
        key: _serializable_default(stage, param)
        for key, (stage, param) in param_lookup.items()
    }

    def fit_all(data: TrainingSet, fits: Sequence[FitSpec]) -> list[FitResult]:
        def fit_one(fit: FitSpec) -> FitResult:
            param_map = {
                param_lookup[key][1]: value
                for key, value in asdict(fit.params).items()
                if value is not None
            }
            return FitResult(
                ExternalPredictor.of(
                    estimator.copy(param_map).fit(
                        _build_training_df(data, fit.held_out)
                    )
                )
            )

        return map_concurrently(data.spark, fit_one, fits)

    params = make_dataclass("EstimatorParams", list(defaults), frozen=True)(**defaults)
    class_names = (
        type(stage).__name__ for stage in _stages_by_prefix(estimator).values()
    )
    return ModelFamily(name or "_".join(class_names), fit_all, params, space or {})


def param_map_to_settings(
    estimator: Estimator, param_map: Mapping[Param | str, Any]
) -> dict[str, Any]:
    """Re-key a ``ParamMap``, e.g. from ``ParamGridBuilder``, by the parameter names of :func:`estimator_family`."""
    names = {
        key: name
        for name, (_, param) in _params_by_name(estimator).items()
        for key in (name, param)
    }
    if unknown := [str(key) for key in param_map if key not in names]:
        raise ValueError(f"the learner has no parameter {', '.join(unknown)}")
    return {names[key]: value for key, value in param_map.items()}


def _stages_by_prefix(estimator: Params, prefix: str = "") -> dict[str, Params]:
    """Return the estimator, or a pipeline's recursively flattened stages, keyed by parameter name prefix."""
    if not isinstance(estimator, Pipeline):
        return {prefix: estimator}
    nested = (
        _stages_by_prefix(stage, f"{prefix}stage{index}_")
        for index, stage in enumerate(estimator.getStages())
    )
    return {
        stage_prefix: stage
        for stages in nested
        for stage_prefix, stage in stages.items()
    }


def _params_by_name(estimator: Estimator) -> dict[str, tuple[Params, Param]]:
    stages = _stages_by_prefix(estimator)
    return {
        prefix + param.name: (stage, param)
        for prefix, stage in stages.items()
        for param in stage.params
    }


def _serializable_default(stage: Params, param: Param) -> Any:
    """Return a parameter's value if it is JSON-serializable, else ``None`` so the estimator's own value applies."""
    if param.name == "seed" and not stage.isSet(param):
        return SEED
    value = stage.getOrDefault(param) if stage.isDefined(param) else None
    return value if isinstance(value, int | float | str | list) else None


def _build_training_df(data: TrainingSet, held_out: int) -> DataFrame:
    weights = (
        np.rint(data.profile(held_out).balanced_weights() / _WEIGHT_GRID) * _WEIGHT_GRID
    )
    return data.train.filter(col("part") != held_out).select(
        array_to_vector(col(INPUTS_COLUMN)).alias("features"),
        col("label").cast("double"),
        lit(weights.tolist())[col("label")].alias("weight"),
    )
