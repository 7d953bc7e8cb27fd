"""Backfill-style jobs that replay a stored table through a streaming query and return the query's output table.

The table is replayed in about ``batches`` micro-batches, and a rerun on the same output processes only new data. To run
on live data instead, pass any streaming DataFrame to the functions in :mod:`riskloom.streaming`.

``horizon`` is a watermark delay such as ``"30 days"`` that bounds the deduplication state. Later rows are dropped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.registry import is_failed_action
from riskloom.plans.serving import load_router
from riskloom.sources.model_store import ModelStore
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table
from riskloom.streaming import calls, experiments, requests
from riskloom.streaming.jobs import StreamJob
from riskloom.streaming.replay import replay

DEFAULT_NUM_BATCHES = 3


def stream_score_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    horizon: str | None = None,
) -> DataFrame:
    """Route each incoming request to its deployment's model, write the prediction once, and log each call."""
    query_fn = partial(
        requests.score_and_log, router=load_router(spark, data_dir), horizon=horizon
    )
    return _replay_table(
        spark, data_dir, output_dir, batches, "scoring_requests", query_fn
    )


def stream_redeploy_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    horizon: str | None = None,
    actions: DataFrame | None = None,
) -> DataFrame:
    """Score each incoming request with the model deployed as of its call time, even if the request arrives late.

    Deploy actions in ``actions`` (default: the ``registry_actions`` table) are applied to the output's ``models``
    store, and those that match no registered version are written to ``failed_deployments``. Other deployments made to
    that store while the stream is running also take effect.
    """
    output = Output(spark, output_dir)
    store = ModelStore(spark, output.path("models"))
    store.adopt(
        read_table(spark, data_dir, "model_registry"),
        read_table(spark, data_dir, "deployments"),
    )
    store.apply_deployments(
        read_table(spark, data_dir, "registry_actions") if actions is None else actions
    )
    query_fn = partial(requests.score_as_deployed, store=store, horizon=horizon)
    scores_df = _replay_table(
        spark, data_dir, output.folder, batches, "scoring_requests", query_fn
    )
    output.table(
        "failed_deployments",
        store.deployment_history().filter(is_failed_action()).drop("status"),
    )
    return scores_df


def stream_decision_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    horizon: str | None = None,
) -> DataFrame:
    """Track each deployment's declines, misclassifications and business cost as requests are scored."""
    query_fn = partial(
        requests.track_decision_quality,
        router=load_router(spark, data_dir),
        horizon=horizon,
    )
    return _replay_table(
        spark, data_dir, output_dir, batches, "scoring_requests", query_fn
    )


def stream_decline_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    horizon: str | None = None,
) -> DataFrame:
    """Report the top contributing features for each incoming request that a deployed logistic model declines."""
    query_fn = partial(
        requests.explain_refusals, router=load_router(spark, data_dir), horizon=horizon
    )
    return _replay_table(
        spark, data_dir, output_dir, batches, "scoring_requests", query_fn
    )


def stream_monitoring_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each deployment's rolling statistics over its most recent calls as log records arrive."""
    return _replay_table(
        spark, data_dir, output_dir, batches, "call_log", calls.track_statistics
    )


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    horizon: str | None = None,
) -> DataFrame:
    """Count calls and scored rows per deployment and day, including late-arriving log records."""
    query_fn = partial(calls.track_daily_traffic, horizon=horizon)
    return _replay_table(spark, data_dir, output_dir, batches, "call_log", query_fn)


def stream_tracked_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain the latest training result per experiment and model as runs arrive."""
    return _replay_table(
        spark,
        data_dir,
        output_dir,
        batches,
        "experiment_runs",
        experiments.track_models,
    )


def stream_optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each model family's minimum-cost threshold as labelled scores arrive."""
    return _replay_table(
        spark,
        data_dir,
        output_dir,
        batches,
        "holdout_scores",
        experiments.track_thresholds,
    )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    batches: int,
    table: str,
    query_fn: Callable[..., StreamJob],
) -> DataFrame:
    output_path = Output(spark, output_dir).folder
    return replay(
        spark,
        data_dir,
        table,
        output_path,
        partial(query_fn, folder=output_path),
        batches,
    )
