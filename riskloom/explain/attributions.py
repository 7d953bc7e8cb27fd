"""Per-row Shapley values and the reports built from them.

An attributed row stores its feature values and their Shapley values in two arrays, ``inputs`` and ``phis``, along
with the ``base_value`` they are relative to. Local reports sort within each row, so only global reports shuffle, and
they shuffle only partial aggregates.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from riskloom.explain.coalitions import MAX_SETS, choose_sets, coalition_shapley
from riskloom.explain.perturbation import add_perturbed_shapley
from riskloom.explain.tree_shapley import expected_output, tree_shapley
from riskloom.functions.columns import rounded_sort_key, constant_array
from riskloom.models.external import ExternalPredictor
from riskloom.models.model import Model
from riskloom.models.predictors import (
    TreeEnsemble,
    LinearPredictor,
    matrix_to_arrow,
    arrow_to_matrix,
)
from riskloom.models.scoring import (
    INPUTS_COLUMN,
    add_score,
    get_model_index,
    score_matrix,
    with_inputs,
    with_inputs_per_model,
)
from riskloom.runtime import create_small_df, spread, union_all

NUM_TOP_FEATURES = 10


def compute_attributions(
    df: DataFrame, model: Model, keep_cols: Sequence[str] = (), max_sets: int = MAX_SETS
) -> DataFrame:
    """Compute Shapley values for every row, choosing the algorithm by model type.

    Linear and boosted models are explained in log-odds, all others in score space. Values are approximate only for
    neural networks and external models with many features, which use at most ``max_sets`` feature coalitions.
    """
    attributed_df, columns = _build_attribution_columns(
        with_inputs(df, model, keep_cols), model, INPUTS_COLUMN, max_sets
    )
    return attributed_df.withColumns(columns).select(
        *keep_cols, INPUTS_COLUMN, *columns
    )


def compute_attributions_per_model(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str] = (),
    max_sets: int = MAX_SETS,
) -> DataFrame:
    """Compute and explode attributions for several models in one scan, tagged with ``model_name`` and ``family``."""
    attributed_df = with_inputs_per_model(df, models, keep_cols)
    phi_columns = {}
    model_structs = []
    for index, model in enumerate(models):
        attributed_df, columns = _build_attribution_columns(
            attributed_df, model, f"_inputs{index}", max_sets
        )
        phi_columns[f"_phis{index}"] = columns["phis"]
        model_structs.append(
            struct(
                lit(model.name).cast("string").alias("model_name"),
                lit(model.family).alias("family"),
                _zip_attributions(model, f"_inputs{index}", f"_phis{index}").alias(
                    "entries"
                ),
                columns["base_value"].alias("base_value"),
            )
        )
    per_model_df = attributed_df.withColumns(phi_columns).select(
        *keep_cols, inline(array(*model_structs))
    )
    return per_model_df.select(
        *keep_cols, "model_name", "family", inline("entries"), "base_value"
    )


def compute_routed_attributions(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    max_sets: int = MAX_SETS,
) -> DataFrame:
    """Compute each row's ``score`` and exploded attributions using the model identified by its ``model_id``.

    The input is scanned once per model, so ``df`` should be stored partitioned by ``model_id``.
    """

    def explain_model_rows(model: Model) -> DataFrame:
        attributed_df = compute_attributions(
            spread(df.filter(col("model_id") == model.model_id)),
            model,
            keep_cols,
            max_sets,
        )
        return explode_attributions(
            add_score(attributed_df, model.predictor), model, [*keep_cols, "score"]
        )

    placeholders = {
        "score": 0.0,
        "feature": "",
        "value": 0.0,
        "phi": 0.0,
        "base_value": 0.0,
    }
    empty_df = df.select(
        *keep_cols, *(lit(value).alias(name) for name, value in placeholders.items())
    ).limit(0)
    return union_all([empty_df, *map(explain_model_rows, models)])


def compute_linear_attributions(
    df: DataFrame,
    model: Model,
    keep_cols: Sequence[str] = (),
    background_df: DataFrame | None = None,
) -> DataFrame:
    """Compute linear attributions relative to the mean of ``background_df``, or of the saved background if omitted."""
    means = (
        model.background.mean(axis=0)
        if background_df is None
        else compute_feature_means(background_df, model)
    )
    return with_inputs(df, model, keep_cols).withColumns(
        _linear_attribution_columns(model, INPUTS_COLUMN, means)
    )


def compute_model_agnostic_attributions(
    df: DataFrame, model: Model, keep_cols: Sequence[str] = (), max_sets: int = MAX_SETS
) -> DataFrame:
    """Compute attributions of any model's score, filling masked features from its saved background."""
    if isinstance(model.predictor, ExternalPredictor):
        return compute_attributions(df, model, keep_cols, max_sets)
    return with_inputs(df, model, keep_cols).withColumns(
        _model_agnostic_attribution_columns(model, INPUTS_COLUMN, max_sets)
    )


def compute_feature_means(df: DataFrame, model: Model) -> np.ndarray:
    """Return the mean of each model feature over ``df``."""
    avg_exprs = (
        f"avg({INPUTS_COLUMN}[{index}])" for index in range(len(model.features))
    )
    means = with_inputs(df, model).selectExpr(*avg_exprs).first()
    if means[0] is None:
        raise ValueError("the background table has no rows")
    return np.array(means)


def explode_attributions(
    attributed_df: DataFrame, model: Model, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one ``(feature, value, phi, base_value)`` row per input row and feature."""
    return attributed_df.select(
        *keep_cols,
        inline(_zip_attributions(model, INPUTS_COLUMN, "phis")),
        "base_value",
    )


def get_top_attributions(
    attributed_df: DataFrame,
    model: Model,
    keep_cols: Sequence[str],
    limit: int = NUM_TOP_FEATURES,
) -> DataFrame:
    """Like :func:`explode_attributions`, but return only each row's top features, with their rank in ``position``."""
    return explode_with_position(
        attributed_df,
        rank_attributions(_feature_names(model), limit),
        [*keep_cols, "base_value"],
    ).select(*keep_cols, "position", "feature", "value", "phi", "base_value")


def build_waterfall(
    attributed_df: DataFrame, model: Model, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each row's waterfall steps from the base value to the model output, largest absolute phi first."""

    def add_step(acc: Column, entry: Column) -> Column:
        start = coalesce(try_element_at(acc, lit(-1))["end_value"], "base_value")
        step = struct(
            *(entry[name].alias(name) for name in ("feature", "value", "phi")),
            start.alias("start_value"),
            (start + entry["phi"]).alias("end_value"),
        )
        return concat(acc, array(step))

    step_type = "struct<feature: string, value: double, phi: double, start_value: double, end_value: double>"
    steps = aggregate(
        rank_attributions(_feature_names(model), len(model.features)),
        constant_array([], step_type),
        add_step,
    )
    return explode_with_position(attributed_df, steps, keep_cols).withColumnRenamed(
        "position", "step"
    )


def rank_attributions(feature_names: Column, limit: int = NUM_TOP_FEATURES) -> Column:
    """Return a row's top ``(feature, value, phi)`` entries by descending absolute phi, breaking ties by name."""
    entries = arrays_zip(
        transform("phis", lambda phi: -rounded_sort_key(F.abs(phi))).alias("lightness"),
        feature_names.alias("feature"),
        col(INPUTS_COLUMN).alias("value"),
        col("phis").alias("phi"),
    )
    return F.slice(sort_array(entries), 1, limit)


def get_top_linear_attributions(
    decisions_df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    limit: int = NUM_TOP_FEATURES,
) -> DataFrame:
    """Return each row's top attributions using the linear model identified by its ``model_id``."""
    model_index = get_model_index(models)
    terms = constant_array(
        (_linear_terms(m, m.background.mean(axis=0)) for m in models),
        "array<array<double>>",
    )
    feature_names = constant_array(
        (model.features for model in models), "array<string>"
    )
    return explode_with_position(
        decisions_df.withColumn("phis", _linear_shap_values(terms[model_index])),
        rank_attributions(feature_names[model_index], limit),
        keep_cols,
    )


def compute_feature_importance(
    df: DataFrame, models: Sequence[Model], max_sets: int = MAX_SETS
) -> DataFrame:
    """Compute ``importance`` (mean absolute Shapley value) and ``row_count`` per ``family`` and ``feature``."""
    attributed_df = compute_attributions_per_model(df, models, max_sets=max_sets)
    feature_rows = (
        {"family": model.family, "feature": name}
        for model in models
        for name in model.features
    )
    all_features_df = create_small_df(
        df.sparkSession, feature_rows, "family string, feature string, phi double"
    )
    return (
        all_features_df.union(attributed_df.select(*all_features_df.columns))
        .groupBy("family", "feature")
        .agg(
            count("phi").alias("row_count"),
            coalesce(avg(F.abs("phi")), lit(0.0)).alias("importance"),
        )
    )


def compute_routed_feature_importance(
    df: DataFrame, models: Sequence[Model], group_col: str
) -> DataFrame:
    """Compute the mean absolute Shapley value per group and ``feature``, routing rows to models by ``model_id``."""
    return (
        compute_routed_attributions(df, models, [group_col])
        .groupBy(group_col, "feature")
        .agg(count("*").alias("row_count"), avg(F.abs("phi")).alias("importance"))
    )


def pivot_by_family(importance_df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Pivot to one row per feature and one column per family, with 0 where a family does not use the feature."""
    return (
        importance_df.groupBy("feature")
        .pivot("family", list(families))
        .sum("importance")
        .fillna(0.0)
    )


def explode_with_position(
    df: DataFrame, entries: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into rows with ``keep_cols``, a 1-based ``position`` and the struct fields."""
    exploded_df = df.select(*keep_cols, posexplode(entries).alias("index", "entry"))
    return exploded_df.select(
        *keep_cols, (col("index") + 1).alias("position"), "entry.*"
    )


def _build_attribution_columns(
    df: DataFrame, model: Model, inputs_col: str, max_sets: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame and the ``phis`` and ``base_value`` expressions to add to it for ``inputs_col``.

    ``df`` is returned unchanged except for external models, whose Shapley values are not a row-level expression.
    """
    predictor = model.predictor
    background = model.background
    if isinstance(predictor, LinearPredictor):
        return df, _linear_attribution_columns(
            model, inputs_col, background.mean(axis=0)
        )
    if isinstance(predictor, TreeEnsemble):
        return df, _batched_attribution_columns(
            partial(tree_shapley, predictor),
            expected_output(predictor),
            model,
            inputs_col,
        )
    if isinstance(predictor, ExternalPredictor):
        base_value = float(score_matrix(df.sparkSession, predictor, background).mean())
        phis_col = f"{inputs_col}_phis"
        design = choose_sets(len(model.features), max_sets)
        attributed_df = add_perturbed_shapley(
            df, inputs_col, phis_col, predictor, background, design
        )
        return attributed_df, {"phis": col(phis_col), "base_value": lit(base_value)}
    return df, _model_agnostic_attribution_columns(model, inputs_col, max_sets)


def _linear_attribution_columns(
    model: Model, inputs_col: str, means: np.ndarray
) -> dict[str, Column]:
    phis = _linear_shap_values(
        constant_array(_linear_terms(model, means), "array<double>"), inputs_col
    )
    return {
        "phis": phis,
        "base_value": lit(float(model.predictor.margin(means[None])[0])),
    }


def _model_agnostic_attribution_columns(
    model: Model, inputs_col: str, max_sets: int
) -> dict[str, Column]:
    shapley_fn = partial(
        coalition_shapley,
        model.predictor,
        model.background,
        choose_sets(len(model.features), max_sets),
    )
    return _batched_attribution_columns(
        shapley_fn,
        float(model.predictor.score(model.background).mean()),
        model,
        inputs_col,
    )


def _batched_attribution_columns(
    shapley_fn: Callable[[np.ndarray], np.ndarray],
    base_value: float,
    model: Model,
    inputs_col: str,
) -> dict[str, Column]:
    num_features = len(model.features)

    @arrow_udf("array<double>")
    def phis(values: pa.Array) -> pa.Array:
        return matrix_to_arrow(shapley_fn(arrow_to_matrix(values, num_features)))

    return {"phis": phis(inputs_col), "base_value": lit(base_value)}


def _zip_attributions(model: Model, inputs_col: str, phis_col: str) -> Column:
    return arrays_zip(
        _feature_names(model).alias("feature"),
        col(inputs_col).alias("value"),
        col(phis_col).alias("phi"),
    )


def _linear_terms(model: Model, means: np.ndarray) -> list[list[float]]:
    return np.column_stack([model.predictor.weights, means]).tolist()


def _linear_shap_values(terms: Column, inputs_col: str = INPUTS_COLUMN) -> Column:
    return zip_with(inputs_col, terms, lambda value, term: term[0] * (value - term[1]))


def _feature_names(model: Model) -> Column:
    return constant_array(model.features, "string")
