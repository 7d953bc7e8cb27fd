"""Externally trained models: any fitted Spark ML ``Transformer``, treated as a black-box scorer."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, struct
from pyspark.sql.types import ArrayType, NumericType

from riskloom.functions.columns import named

EXTERNAL_FAMILY = "external"
EXTERNAL_SCHEMA = "struct<path: string, features_column: string, score_column: string>"

_PASSTHROUGH_COLUMN = "_carried"


@dataclass(frozen=True, eq=False)
class ExternalPredictor:
    """Wrapper for a transformer that reads a feature vector from ``features_column`` and adds ``score_column``.

    The score column holds either a scalar or the probabilities of labels 0 and 1, as a vector or an array. It
    defaults to ``probability`` if the transformer outputs that column, and to ``prediction`` otherwise.
    """

    transformer: Transformer
    features_column: str = "features"
    score_column: str | None = None

    @classmethod
    def of(cls, model: Transformer | Self) -> Self:
        """Wrap a transformer, using the column names configured on it or on its last stage."""
        if isinstance(model, cls):
            return model
        last_stage = model.stages[-1] if isinstance(model, PipelineModel) else model
        score_column = _get_stage_param(
            last_stage, "probabilityCol"
        ) or _get_stage_param(last_stage, "predictionCol")
        return cls(
            _strip_training_summary(model),
            _get_stage_param(model, "featuresCol") or cls.features_column,
            score_column,
        )

    @classmethod
    def load(cls, record: Mapping) -> Self:
        """Load a model from an ``EXTERNAL_SCHEMA`` record."""
        return cls(
            PipelineModel.load(record["path"]).stages[0],
            record["features_column"],
            record["score_column"],
        )

    def save(self, path: str) -> dict:
        """Save the model to a new directory and return the record needed to load it.

        The model is wrapped in a pipeline so that its class is recorded.
        """
        PipelineModel([self.transformer]).save(path)
        return {
            "path": path,
            "features_column": self.features_column,
            "score_column": self.score_column,
        }

    def add_score(
        self, df: DataFrame, inputs_column: str, output_column: str
    ) -> DataFrame:
        """Add the score for an array column. Other columns are packed into a struct to avoid name collisions."""
        features = array_to_vector(col(inputs_column)).alias(self.features_column)
        transformed_df = self.transformer.transform(
            df.select(struct("*").alias(_PASSTHROUGH_COLUMN), features)
        )
        return transformed_df.select(
            f"{_PASSTHROUGH_COLUMN}.*",
            self._score(transformed_df).cast("double").alias(output_column),
        )

    def _score(self, transformed_df: DataFrame) -> Column:
        name = self.score_column or (
            "probability" if "probability" in transformed_df.columns else "prediction"
        )
        data_type = (
            transformed_df.schema[name].dataType
            if name in transformed_df.columns
            else None
        )
        if isinstance(data_type, NumericType):
            return named(name)
        if isinstance(data_type, VectorUDT | ArrayType):
            return element_at(
                (
                    named(name)
                    if isinstance(data_type, ArrayType)
                    else vector_to_array(named(name))
                ),
                -1,
            )
        raise ValueError(
            f"the model must add a score or class probabilities as column {name}"
        )


def _strip_training_summary(model: Transformer) -> Transformer:
    """Return the model without its training summary.

    The summary of a newly fitted MLlib model references the SparkSession, which cannot always be serialized to tasks.
    """
    if type(model) is PipelineModel:
        stages = list(map(_strip_training_summary, model.stages))
        return model if stages == model.stages else PipelineModel(stages)
    if not (isinstance(model, HasTrainingSummary) and model.hasSummary):
        return model
    stripped_model = model.copy()
    stripped_model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return stripped_model


def _get_stage_param(stage: Transformer, name: str) -> str | None:
    return (
        stage.getOrDefault(name)
        if stage.hasParam(name) and stage.isDefined(name)
        else None
    )
