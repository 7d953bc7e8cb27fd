"""Model scoring for batch and streaming DataFrames. Scoring is a projection and requires no shuffle.

Model inputs and linear model scores are computed in the JVM. Tree ensembles and neural networks score whole Arrow
batches at a time, and external models use their own ``transform``.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    exp,
    expr,
    lit,
    posexplode,
    when,
)

from riskloom.functions.columns import constant_array, quoted
from riskloom.functions.decisions import apply_threshold
from riskloom.functions.features import DERIVED_FEATURES, ordinal_encode
from riskloom.models.external import ExternalPredictor
from riskloom.models.model import Model
from riskloom.models.predictors import (
    LinearPredictor,
    Predictor,
    matrix_to_arrow,
    arrow_to_matrix,
)
from riskloom.operators.cleaning import (
    get_string_columns,
    widen_integers,
    fill_and_derive_features,
)
from riskloom.operators.packed_auc import BatchScorer
from riskloom.runtime import union_all

INPUTS_COLUMN = "inputs"

_MODEL_INFO_SCHEMA = "struct<model_id: bigint, model_name: string, model_version: string, family: string, threshold: double>"


def prepare_model_features(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Impute and derive the features the models use, leaving other columns unchanged.

    Raises ``ValueError`` if a required column is missing.
    """
    return fill_and_derive_features(
        df, skip={name.lower() for name in df.columns} - _get_source_columns(df, models)
    )


def get_source_schema(df: DataFrame, model: Model) -> str:
    """The columns of raw applications that a model needs, with whole numbers widened, as a JSON schema."""
    required_columns = _get_source_columns(df, [model])
    return widen_integers(
        df.select(
            *(quoted(name) for name in df.columns if name.lower() in required_columns)
        )
    ).schema.json()


def build_input_array(features_df: DataFrame, model: Model) -> Column:
    """Build the model's input array of doubles from the output of :func:`prepare_model_features`.

    String columns are ordinal-encoded using the model's levels.
    """
    string_columns = {name.lower() for name in get_string_columns(features_df)}
    values = (
        (
            ordinal_encode(col(quoted(name)), model.levels.get(name, ()))
            if name.lower() in string_columns
            else quoted(name)
        )
        for name in model.features
    )
    return array(*values).cast("array<double>")


def with_inputs(
    df: DataFrame, model: Model, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_columns`` from raw applications and add the model's input array as ``inputs``."""
    features_df = prepare_model_features(df, [model])
    return features_df.select(
        *keep_columns, build_input_array(features_df, model).alias(INPUTS_COLUMN)
    )


def with_inputs_per_model(
    df: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`with_inputs`, but add the input array of the model at index ``i`` as ``_inputs<i>``."""
    features_df = prepare_model_features(df, models)
    return features_df.select(
        *keep_columns,
        *(
            build_input_array(features_df, m).alias(f"_inputs{i}")
            for i, m in enumerate(models)
        ),
    )


def linear_margin(
    predictor: LinearPredictor, inputs_column: str = INPUTS_COLUMN
) -> Column:
    """Return a linear model's log-odds for an array column of input values."""
    terms = " + ".join(
        f"{weight!r}D * {inputs_column}[{index}]"
        for index, weight in enumerate(predictor.weights.tolist())
    )
    return expr(f"{float(predictor.intercept)!r}D + ({terms})")


def build_score_column(
    predictor: Predictor, inputs_column: str = INPUTS_COLUMN
) -> Column:
    """Return the probability of default for an array column of input values."""
    if isinstance(predictor, LinearPredictor):
        return 1 / (1 + exp(-linear_margin(predictor, inputs_column)))

    @arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(predictor.score(arrow_to_matrix(values, len(values[0]))))

    return score(inputs_column)


def add_score(
    df: DataFrame,
    predictor: Predictor | ExternalPredictor,
    inputs_column: str = INPUTS_COLUMN,
    output_column: str = "score",
) -> DataFrame:
    """Add a built-in or external predictor's score for an array column of input values."""
    if isinstance(predictor, ExternalPredictor):
        return predictor.add_score(df, inputs_column, output_column)
    return df.withColumn(output_column, build_score_column(predictor, inputs_column))


def score_matrix(
    spark: SparkSession, predictor: Predictor | ExternalPredictor, x: np.ndarray
) -> np.ndarray:
    """Score a small in-memory input matrix, such as a background sample, with a built-in or external predictor."""
    if not isinstance(predictor, ExternalPredictor):
        return predictor.score(x)
    inputs_df = spark.createDataFrame(
        pa.table({"place": np.arange(len(x)), INPUTS_COLUMN: matrix_to_arrow(x)})
    )
    return (
        add_score(inputs_df, predictor)
        .drop(INPUTS_COLUMN)
        .toArrow()
        .sort_by("place")["score"]
        .to_numpy()
    )


def with_scores(
    df: DataFrame, models: Mapping[str, Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` from raw applications and add one score column per model, named by its key."""
    scored_df = with_inputs_per_model(df, list(models.values()), keep_columns)
    builtin_scores = {}
    for index, (name, model) in enumerate(models.items()):
        if isinstance(model.predictor, ExternalPredictor):
            scored_df = add_score(scored_df, model.predictor, f"_inputs{index}", name)
        else:
            builtin_scores[name] = build_score_column(
                model.predictor, f"_inputs{index}"
            )
    return scored_df.withColumns(builtin_scores).select(*keep_columns, *models)


def decide(df: DataFrame, model: Model, keep_columns: Sequence[str]) -> DataFrame:
    """Return ``keep_columns`` with the model's metadata, ``score`` and thresholded ``prediction``."""
    return predict_with_each_model(df, [model], keep_columns)


def predict_with_each_model(
    df: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`decide`, but return one row per input row and model, using a single scan."""
    models_by_column = {f"_score{index}": model for index, model in enumerate(models)}
    scores = array(*models_by_column).cast("array<double>")
    scored_df = with_scores(df, models_by_column, keep_columns).select(
        *keep_columns, posexplode(scores).alias("_model", "score")
    )
    return _with_prediction(scored_df, models, keep_columns)


def predict_routed(
    df: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`decide`, but score each row only with the model matching its ``model_id``, and keep ``inputs``.

    The five built-in model families share one scan. Each external model requires a separate scan.
    """
    if external_models := [
        model for model in models if isinstance(model.predictor, ExternalPredictor)
    ]:
        builtin_df = df.filter(
            ~col("model_id").isin([model.model_id for model in external_models])
        )
        predictions_df = predict_routed(
            builtin_df,
            [model for model in models if model not in external_models],
            keep_columns,
        )
        return union_all(
            [
                predictions_df,
                *(
                    _predict_assigned_rows(df, model, keep_columns)
                    for model in external_models
                ),
            ]
        )
    features_df = prepare_model_features(df, models)
    inputs = when(lit(False), constant_array([], "double"))
    for model in models:
        inputs = inputs.when(
            col("model_id") == model.model_id, build_input_array(features_df, model)
        )
    routed_df = features_df.select(
        *keep_columns,
        get_model_index(models).alias("_model"),
        inputs.alias(INPUTS_COLUMN),
    )
    return _with_prediction(
        routed_df.withColumn("score", _build_routed_score(models)),
        models,
        [*keep_columns, INPUTS_COLUMN],
    )


def get_model_index(models: Sequence[Model]) -> Column:
    """Return the index in ``models`` of the model matching each row's ``model_id``."""
    return (
        array_position(
            constant_array((m.model_id for m in models), "bigint"), col("model_id")
        )
        - 1
    ).cast("int")


def staged_margins(models: Sequence[Model], rounds: range) -> BatchScorer:
    """Build a batch scorer that yields the margins of boosted models after each of the given ``rounds``.

    Results are indexed by model, then by round. Batches must come from :func:`with_inputs_per_model`, with the label
    as the only kept column.
    """
    predictor_specs = [(model.predictor, len(model.features)) for model in models]

    def score_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        stages = (
            islice(
                predictor.staged_margins(arrow_to_matrix(values, num_features)),
                rounds.start - 1,
                rounds.stop - 1,
            )
            for (predictor, num_features), values in zip(
                predictor_specs, batch.columns[1:]
            )
        )
        return (
            (index, margins, labels)
            for index, margins in enumerate(chain.from_iterable(stages))
        )

    return score_batch


def _get_source_columns(df: DataFrame, models: Sequence[Model]) -> set[str]:
    """Return the lowercase names of the columns that the models' features are read or derived from."""
    existing_columns = {name.lower() for name in df.columns}
    required_columns = set()
    for name in {feature.lower() for model in models for feature in model.features}:
        required_columns.update(
            DERIVED_FEATURES[name].sources
            if name in DERIVED_FEATURES and name not in existing_columns
            else [name]
        )
    if missing_columns := sorted(required_columns - existing_columns):
        raise ValueError(
            f"the input lacks columns that the model needs: {', '.join(missing_columns)}"
        )
    return required_columns


def _predict_assigned_rows(
    df: DataFrame, model: Model, keep_columns: Sequence[str]
) -> DataFrame:
    scored_df = add_score(
        with_inputs(df.filter(col("model_id") == model.model_id), model, keep_columns),
        model.predictor,
    )
    return _with_prediction(
        scored_df.withColumn("_model", lit(0)), [model], [*keep_columns, INPUTS_COLUMN]
    )


def _build_routed_score(models: Sequence[Model]) -> Column:
    """Score ``inputs`` with the model at index ``_model``. Only tree ensembles and networks are scored in Python."""
    model_index = col("_model")
    nonlinear_specs = {
        i: (m.predictor, len(m.features))
        for i, m in enumerate(models)
        if not isinstance(m.predictor, LinearPredictor)
    }

    @arrow_udf("double")
    def score(model_indices: pa.Array, values: pa.Array) -> pa.Array:
        assignments = model_indices.to_numpy(zero_copy_only=False)
        scores = np.zeros(len(model_indices))
        for index in nonlinear_specs.keys() & np.unique(assignments).tolist():
            predictor, num_features = nonlinear_specs[index]
            scores[assignments == index] = predictor.score(
                arrow_to_matrix(values.filter(assignments == index), num_features)
            )
        return pa.array(scores)

    linear_scores = (
        when(model_index == i, build_score_column(model.predictor))
        for i, model in enumerate(models)
        if i not in nonlinear_specs
    )
    nonlinear_score = (
        score(model_index, when(model_index.isin(*nonlinear_specs), col(INPUTS_COLUMN)))
        if nonlinear_specs
        else lit(None).cast("double")
    )
    return coalesce(*linear_scores, nonlinear_score)


def _with_prediction(
    scored_df: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    model_info = [
        {
            "model_id": model.model_id,
            "model_name": model.name,
            "model_version": model.version,
            "family": model.family,
            "threshold": model.threshold,
        }
        for model in models
    ]
    enriched_df = scored_df.withColumn(
        "_identity", constant_array(model_info, _MODEL_INFO_SCHEMA)[col("_model")]
    )
    prediction = apply_threshold(col("score"), col("_identity.threshold"))
    return enriched_df.select(
        *keep_columns, "_identity.*", "score", prediction.alias("prediction")
    )
