"""Explainability jobs for registered or newly trained models. Registered models default to their latest version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.conventions import (
    MODEL_FAMILIES,
    ID_COLUMN,
    LABEL_COLUMN,
    LATEST,
    TREE_FAMILIES,
)
from riskloom.explain import attributions
from riskloom.explain.coalitions import MAX_SETS
from riskloom.explain.decisions import explain_decisions
from riskloom.explain.importance import gain_importance, largest_first, rank_features
from riskloom.explain.surrogate import (
    NEIGHBOURS,
    TOP_RULES,
    category_levels,
    draw_neighbourhood,
    name_categories,
    surrogate_rules,
)
from riskloom.models.lookup import find_model, load_latest_models
from riskloom.models.model import Model
from riskloom.models.scoring import build_score_column, with_inputs
from riskloom.operators.cleaning import get_numeric_columns, fill_and_derive_features
from riskloom.operators.preparation import Preprocessor
from riskloom.operators.quantiles import (
    compute_bin_statistics,
    compute_quartile_edges,
    sketch_quartiles,
)
from riskloom.operators.sampling import sample_rows
from riskloom.plans.serving import load_router
from riskloom.plans.training import train_families
from riskloom.runtime import checkpoint, spread
from riskloom.sources.output import Output
from riskloom.sources.tables import FORM_COLUMNS, read_table
from riskloom.training.dataset import TrainingSet

MAX_LOGGED_FEATURES = 20


def model_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the features of every registered tree model by split gain and write each ranking as CSV."""
    ranked_df = gain_importance(read_table(spark, data_dir, "model_registry"))
    Output(spark, output_dir).table(
        "feature_importance", largest_first(ranked_df), "csv", partition_by=["model_id"]
    )
    return ranked_df


def shap_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic SHAP values in log-odds for new applications, using the training mean as the baseline."""
    model = _load_latest_model(spark, data_dir, "logistic")
    test_df, train_df = (
        read_table(spark, data_dir, name)
        for name in ("application_test", "application_train")
    )
    return attributions.explode_attributions(
        attributions.compute_linear_attributions(test_df, model, [ID_COLUMN], train_df),
        model,
        [ID_COLUMN],
    )


def shap_tree(
    spark: SparkSession, data_dir: str, families: Sequence[str] = TREE_FAMILIES
) -> DataFrame:
    """Compute exact SHAP values for new applications using the random forest and gradient-boosted models."""
    models = load_latest_models(read_table(spark, data_dir, "model_registry"), families)
    return attributions.compute_attributions_per_model(
        _read_new_applications(spark, data_dir), models, [ID_COLUMN]
    ).drop("family")


def shap_permutation(
    spark: SparkSession, data_dir: str, family: str = "mlp", max_sets: int = MAX_SETS
) -> DataFrame:
    """Compute model-agnostic SHAP values for each new application's score, using the MLP by default."""
    model = _load_latest_model(spark, data_dir, family)
    attributions_df = attributions.compute_model_agnostic_attributions(
        _read_new_applications(spark, data_dir), model, [ID_COLUMN], max_sets
    )
    exploded_df = attributions.explode_attributions(
        attributions_df.withColumn("score", build_score_column(model.predictor)),
        model,
        [ID_COLUMN, "score"],
    )
    return exploded_df.select(
        ID_COLUMN, "feature", "value", "phi", "base_value", "score"
    )


def shap_local(
    spark: SparkSession,
    data_dir: str,
    family: str = "boost_weighted",
    top: int = attributions.NUM_TOP_FEATURES,
) -> DataFrame:
    """Return the top features by absolute SHAP value for each new application."""
    model = _load_latest_model(spark, data_dir, family)
    attributions_df = attributions.compute_attributions(
        _read_new_applications(spark, data_dir), model, [ID_COLUMN]
    )
    return attributions.get_top_attributions(attributions_df, model, [ID_COLUMN], top)


def shap_waterfall(
    spark: SparkSession, data_dir: str, family: str = "logistic"
) -> DataFrame:
    """Build the SHAP waterfall from the base value to the model output for each new application."""
    model = _load_latest_model(spark, data_dir, family)
    attributions_df = attributions.compute_attributions(
        _read_new_applications(spark, data_dir), model, [ID_COLUMN]
    )
    return attributions.build_waterfall(attributions_df, model, [ID_COLUMN])


def shap_global_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "boost_leaf",
) -> DataFrame:
    """Rank a model's features by mean absolute SHAP value over all labelled applications and log the top features."""
    applications_df = spread(
        read_table(spark, data_dir, "application_train"), ID_COLUMN
    )
    ranked_df = _rank_and_log_features(
        applications_df,
        [_load_latest_model(spark, data_dir, family)],
        Output(spark, output_dir),
    )
    return ranked_df.select("feature", "importance", "position")


def shap_global_sampled(
    spark: SparkSession, data_dir: str, family: str = "forest", sample_size: int = 1000
) -> DataFrame:
    """Estimate a model's mean absolute SHAP values from a random sample of the labelled applications."""
    sample_df = spread(
        sample_rows(read_table(spark, data_dir, "application_train"), sample_size),
        ID_COLUMN,
    )
    importance_df = attributions.compute_feature_importance(
        sample_df, [_load_latest_model(spark, data_dir, family)]
    )
    return importance_df.select(
        "feature", col("row_count").alias("sample_rows"), "importance"
    )


def shap_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean absolute SHAP value on new applications across the five model families."""
    models = load_latest_models(
        read_table(spark, data_dir, "model_registry"), MODEL_FAMILIES
    )
    importance_df = attributions.compute_feature_importance(
        _read_new_applications(spark, data_dir), models
    )
    return attributions.pivot_by_family(importance_df, MODEL_FAMILIES)


def shap_by_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = attributions.NUM_TOP_FEATURES,
) -> DataFrame:
    """Return each deployment's most important features across all the requests it served."""
    served_df, models = _load_served_requests(
        spark, data_dir, Output(spark, output_dir)
    )
    importance_df = attributions.compute_routed_feature_importance(
        served_df, models, "deployment"
    )
    return rank_features(importance_df, ["deployment"]).filter(col("position") <= top)


def explain_served_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_sets: int = MAX_SETS,
) -> DataFrame:
    """Compute SHAP values for each distinct served request using its serving model, so decisions can be audited.

    Values are in log-odds for linear and boosted models, and in score units for random forests and MLPs. The result
    overwrites the ``attributions`` output table.
    """
    output = Output(spark, output_dir)
    served_df, models = _load_served_requests(spark, data_dir, output)
    attributions_df = attributions.compute_routed_attributions(
        served_df, models, ["request_id", "deployment", "model_id"], max_sets
    )
    columns = (
        "request_id",
        "feature",
        "deployment",
        "model_id",
        "score",
        "value",
        "phi",
        "base_value",
    )
    return output.table("attributions", attributions_df.select(*columns))


def explain_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, Mapping] | None = None,
    max_sets: int = MAX_SETS,
) -> DataFrame:
    """Train the five model families and compare their SHAP feature importance over the full training split.

    SHAP values for the MLP are estimated from ``max_sets`` feature coalitions per row; the others are exact.
    """
    with TrainingSet.split(read_table(spark, data_dir, "application_train")) as dataset:
        models = [result.model for result in train_families(dataset, settings)]
    return explain_families(dataset, models, Output(spark, output_dir), max_sets)


def lime_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each preprocessed feature by its exact quartiles and compute the per-bin statistics used by LIME."""
    applications_df = read_table(spark, data_dir, "application_train")
    preprocessor = Preprocessor.fit(applications_df)
    prepared_df = preprocessor.transform(spread(applications_df, ID_COLUMN))
    return compute_bin_statistics(
        prepared_df, compute_quartile_edges(prepared_df, preprocessor.feature_names)
    )


def feature_quartiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of every numeric feature in one scan, for tables too large to sort."""
    features_df = fill_and_derive_features(
        spread(read_table(spark, data_dir, "application_train"), ID_COLUMN)
    )
    return sketch_quartiles(
        features_df,
        get_numeric_columns(features_df, skip=(ID_COLUMN, LABEL_COLUMN)),
        rank_error,
    )


def lime_local(
    spark: SparkSession,
    data_dir: str,
    family: str = "logistic",
    neighbours: int = NEIGHBOURS,
    top: int = TOP_RULES,
    text_as_categories: bool = False,
) -> DataFrame:
    """Explain each new application with LIME, fitting a linear surrogate to the model's scores on perturbed samples.

    With ``text_as_categories``, rules on string features refer to a single category instead of a range of codes.
    """
    model = _load_latest_model(spark, data_dir, family)
    train_df = read_table(spark, data_dir, "application_train")
    neighbourhood = draw_neighbourhood(model, train_df, neighbours, text_as_categories)
    inputs_df = with_inputs(_read_new_applications(spark, data_dir), model, [ID_COLUMN])
    return attributions.explode_with_position(
        inputs_df, surrogate_rules(neighbourhood, top), [ID_COLUMN]
    ).drop("value")


def lime_categorical(
    spark: SparkSession,
    data_dir: str,
    family: str = "boost_leaf",
    version: str = LATEST,
    categories: Sequence[str] | None = None,
    top: int = TOP_RULES,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Explain each new application with LIME rules that include its category values, such as occupation or region.

    ``categories`` lists the string features that get one bin per value (all by default). Rules on these features have
    a ``category``, which is null for values outside the model's vocabulary. Other rules have quartile bin edges.
    """
    model = find_model(read_table(spark, data_dir, "model_registry"), family, version)
    train_df = read_table(spark, data_dir, "application_train")
    levels = category_levels(
        model, train_df, True if categories is None else categories
    )
    rules = surrogate_rules(
        draw_neighbourhood(model, train_df, neighbours, list(levels)), top
    )
    exploded_df = attributions.explode_with_position(
        with_inputs(_read_new_applications(spark, data_dir), model, [ID_COLUMN]),
        rules,
        [ID_COLUMN],
    )
    columns = (
        "position",
        "feature",
        "value",
        "category",
        "lower_edge",
        "upper_edge",
        "weight",
    )
    return name_categories(exploded_df, levels).select(ID_COLUMN, *columns)


def explain_decision(
    spark: SparkSession,
    data_dir: str,
    family: str = "logistic",
    use_attributions: bool = True,
    use_rules: bool = True,
    text_as_categories: bool = False,
) -> DataFrame:
    """Return one record per new application with its score, top SHAP attributions and LIME rules."""
    model = _load_latest_model(spark, data_dir, family)
    neighbourhood = None
    if use_rules:
        train_df = read_table(spark, data_dir, "application_train")
        neighbourhood = draw_neighbourhood(
            model, train_df, text_as_categories=text_as_categories
        )
    return explain_decisions(
        _read_new_applications(spark, data_dir),
        model,
        [ID_COLUMN],
        use_attributions,
        neighbourhood,
    )


def explain_families(
    dataset: TrainingSet,
    models: Sequence[Model],
    output: Output,
    max_sets: int = MAX_SETS,
) -> DataFrame:
    """Compare the models' feature importance on the training split. Write the comparison, top features and bins."""
    train_df = spread(dataset.table().filter(col("split") == "train"), ID_COLUMN)
    ranked_df = _rank_and_log_features(train_df, models, output, max_sets)
    output.table(
        "feature_bins",
        compute_bin_statistics(
            train_df, compute_quartile_edges(train_df, dataset.features)
        ),
    )
    return output.table(
        "attribution_comparison",
        attributions.pivot_by_family(ranked_df, [m.family for m in models]),
    )


def _rank_and_log_features(
    df: DataFrame, models: Sequence[Model], output: Output, max_sets: int = MAX_SETS
) -> DataFrame:
    ranked_df = checkpoint(
        rank_features(
            attributions.compute_feature_importance(df, models, max_sets), ["family"]
        )
    )
    output.table(
        "top_features", ranked_df.filter(col("position") <= MAX_LOGGED_FEATURES)
    )
    return ranked_df


def _load_served_requests(
    spark: SparkSession, data_dir: str, output: Output
) -> tuple[DataFrame, list[Model]]:
    """Return distinct served requests and their models. Partitioning by model lets each scan only its own requests."""
    router = load_router(spark, data_dir)
    requests_df = read_table(spark, data_dir, "scoring_requests").select(
        "request_id", "deployment", *FORM_COLUMNS
    )
    return (
        output.table(
            "served", router.served(requests_df).distinct(), partition_by=["model_id"]
        ),
        router.models,
    )


def _load_latest_model(spark: SparkSession, data_dir: str, family: str) -> Model:
    return find_model(read_table(spark, data_dir, "model_registry"), family)


def _read_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "application_test"), ID_COLUMN)
