"""Build one record per application with the model's decision and its explanation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform

from riskloom.explain.attributions import compute_attributions, rank_attributions
from riskloom.explain.surrogate import Neighbourhood, rule_text, surrogate_rules
from riskloom.functions.columns import constant_array
from riskloom.functions.decisions import predict_class
from riskloom.models.model import Model
from riskloom.models.scoring import add_score, with_inputs

_EXPLANATION_TYPES = {
    "base_value": "double",
    "top_features": "array<string>",
    "top_phis": "array<double>",
    "surrogate_rules": "array<string>",
    "surrogate_weights": "array<double>",
}


def explain_decisions(
    df: DataFrame,
    model: Model,
    keep_cols: Sequence[str],
    with_attributions: bool = True,
    neighbourhood: Neighbourhood | None = None,
) -> DataFrame:
    """Return each row's score, predicted class, top attributions and, given a neighbourhood, local surrogate rules.

    Columns for disabled explanations are null. Everything is computed on the same row, so no join is needed.
    """
    columns = {}
    explained_df = (
        compute_attributions(df, model, keep_cols)
        if with_attributions
        else with_inputs(df, model, keep_cols)
    )
    if with_attributions:
        explained_df = explained_df.withColumn(
            "top", rank_attributions(constant_array(model.features, "string"))
        )
        columns |= {
            "base_value": col("base_value"),
            "top_features": col("top.feature"),
            "top_phis": col("top.phi"),
        }
    if neighbourhood is not None:
        explained_df = explained_df.withColumn("rules", surrogate_rules(neighbourhood))
        columns |= {
            "surrogate_rules": transform("rules", rule_text),
            "surrogate_weights": col("rules.weight"),
        }
    return add_score(explained_df, model.predictor).select(
        *keep_cols,
        lit(model.version).cast("string").alias("model_version"),
        "score",
        predict_class(col("score")).alias("predicted_class"),
        *(
            columns.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in _EXPLANATION_TYPES.items()
        ),
    )
