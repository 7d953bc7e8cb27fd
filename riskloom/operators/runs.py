"""Queries over tracked experiment runs. Runs that were exported more than once are deduplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    min_by,
    row_number,
    struct,
)

from riskloom.functions.run_entries import metric, format_params
from riskloom.operators.ordering import rank_within_group

MODEL_KEYS = ("experiment_id", "model_name")


def filter_finished_runs(runs: DataFrame, run_kind: str) -> DataFrame:
    """Return the finished runs of the given kind that have a non-null ``model_name``."""
    return runs.filter(
        (col("run_kind") == run_kind)
        & (col("status") == "FINISHED")
        & col("model_name").isNotNull()
    )


def get_latest_training_results(
    runs: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Return the given metrics from the latest finished training run per experiment and model. Supports streaming."""
    run_struct = struct(
        "start_time", "run_id", *(metric(name).alias(name) for name in metric_names)
    )
    latest_runs = (
        filter_finished_runs(runs, "training")
        .groupBy(*MODEL_KEYS)
        .agg(F.max(run_struct).alias("run"))
    )
    return latest_runs.select(
        *MODEL_KEYS,
        *(
            col("run")[name].alias(name)
            for name in ("run_id", "start_time", *metric_names)
        ),
    )


def build_leaderboard(
    runs: DataFrame, metric_name: str = "auc", ascending: bool = False
) -> DataFrame:
    """Rank each experiment's models by a metric from their latest training run, excluding models where it is null."""
    metric_value = col("metric_value")
    rank_window = Window.partitionBy("experiment_id").orderBy(
        metric_value.asc() if ascending else metric_value.desc(), "model_name"
    )
    return (
        get_latest_training_results(runs, [metric_name])
        .withColumnRenamed(metric_name, "metric_value")
        .filter(metric_value.isNotNull())
        .select(
            *MODEL_KEYS,
            metric_value,
            "run_id",
            row_number().over(rank_window).alias("position"),
        )
    )


def search_runs(
    runs: DataFrame,
    fields: Mapping[str, Column],
    condition: Column | str = "true",
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Return the runs matching ``condition``, with their rank by ``order_by`` within the experiment as ``position``.

    ``fields`` maps output column names to parameter and metric expressions. ``condition`` and ``order_by`` can reference
    those names as well as the columns of ``runs``. Ties are broken in favor of the most recent run.
    """
    matching_runs = (
        runs.withColumns(dict(fields))
        .filter(condition)
        .drop("params", "metrics")
        .distinct()
    )
    ranked_runs = rank_within_group(
        matching_runs, ["experiment_id"], [*order_by, desc("start_time"), asc("run_id")]
    )
    return ranked_runs.select("run_id", *MODEL_KEYS, "start_time", *fields, "position")


def get_best_trials(runs: DataFrame) -> DataFrame:
    """Return the scored trial count and best trial (highest ``cv_auc``, then earliest) per experiment and family."""
    trials = (
        filter_finished_runs(runs, "trial")
        .withColumn("cv_auc", metric("cv_auc"))
        .filter(col("cv_auc").isNotNull())
    )
    sort_key = struct(-col("cv_auc"), "start_time", "run_id")
    # Aggregate separately to keep the large params column out of the shuffle that deduplicates runs.
    best_trials = trials.groupBy(*MODEL_KEYS).agg(
        min_by(struct("run_id", "cv_auc", "params"), sort_key).alias("best")
    )
    trial_counts = trials.groupBy(*MODEL_KEYS).agg(
        count_distinct("run_id").alias("n_trials")
    )
    return trial_counts.join(best_trials, list(MODEL_KEYS)).select(
        *MODEL_KEYS,
        "n_trials",
        "best.run_id",
        col("best.cv_auc").alias("best_cv_auc"),
        format_params(col("best.params")).alias("best_params"),
    )
