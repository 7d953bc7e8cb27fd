"""Streaming queries over scoring requests. Queries that take a router use its fixed snapshot of the deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.explain.attributions import get_top_linear_attributions
from riskloom.functions.decisions import DEFAULT_COSTS, MisclassificationCosts
from riskloom.models.lookup import MAX_MODELS, load_models
from riskloom.models.model import Model
from riskloom.models.scoring import predict_routed
from riskloom.models.serving import (
    DeploymentRouter,
    route_by_event_time,
    build_route_history,
)
from riskloom.operators.monitoring import (
    decision_quality,
    finalize_call_records,
    merge_call_summaries,
    summarize_calls,
)
from riskloom.runtime import cached, collect_bounded, run_concurrently
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tables import FEATURE_COUNT
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    foreach_batch_writer,
    upsert_changes,
)

_REQUEST_COLUMNS = ("request_id", "call_id", "deployment", "called_at")
_DECISION_COLUMNS = (
    *_REQUEST_COLUMNS,
    ID_COLUMN,
    "model_name",
    "model_version",
    "score",
    "prediction",
)
_CALL_LOG_COLUMNS = ("family", "metadata", LABEL_COLUMN)
_ROUTING_COLUMNS = ("action_id", "model_id")


class _ServingTables:
    """A stream's ``scores``, ``unserved`` and ``call_log`` output tables, with one version per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        table_names = "scores", "unserved", "call_log"
        self.scores, self.unserved, self.log = (
            VersionedTable(spark, f"{folder}/{name}") for name in table_names
        )

    def write(
        self, decisions_df: DataFrame, requests: DataFrame, batch_id: int
    ) -> None:
        """Write a batch's decisions, call summaries and unserved requests (those with a non-null ``reason``)."""
        served_df = self.scores.write(decisions_df, batch_id)
        unserved_df = requests.filter(col("reason").isNotNull()).select(
            *_REQUEST_COLUMNS, "reason"
        )

        def write_call_log() -> None:
            self.log.write(summarize_calls(served_df), batch_id)
            self.log.compact(merge_call_summaries)

        run_concurrently(
            self.log.spark,
            lambda: self.unserved.write(unserved_df, batch_id),
            write_call_log,
        )


def score_and_log(
    requests: DataFrame,
    router: DeploymentRouter,
    folder: str,
    horizon: str | None = None,
) -> StreamJob:
    """Score requests, writing one result per request to ``scores`` or ``unserved``, and served calls to ``call_log``.

    Requests are scored before deduplication so that only narrow rows are shuffled. Each micro-batch logs a partial
    summary per call without reading earlier batches; compaction and :func:`read_call_log` merge the summaries.
    """
    tables = _ServingTables(requests.sparkSession, folder)
    decisions_df = router.decide(
        requests, [*_REQUEST_COLUMNS, ID_COLUMN, "metadata", LABEL_COLUMN]
    ).select(*_DECISION_COLUMNS, *_CALL_LOG_COLUMNS)
    responses_df = decisions_df.unionByName(
        router.unserved(requests), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            tables.write(
                batch_df.filter(col("reason").isNull()).drop("reason"),
                batch_df,
                batch_id,
            )

    writer = foreach_batch_writer(
        deduplicate_stream(responses_df, "request_id", horizon), folder, write_batch
    )
    return StreamJob(
        writer, lambda: tables.scores.appended().select(*_DECISION_COLUMNS)
    )


def score_as_deployed(
    requests: DataFrame, store: ModelStore, folder: str, horizon: str | None = None
) -> StreamJob:
    """Like :func:`score_and_log`, but score each request with the model that was deployed at its event time.

    Each micro-batch reloads the deployment history, so registrations and redeployments need no restart. Before scoring,
    it writes a snapshot of its routes to ``routes``, versioned by batch ID. A retried batch reuses that snapshot, so
    it produces the same rows even if deployments have since changed.
    """
    tables = _ServingTables(store.spark, folder)
    routes_table = VersionedTable(store.spark, f"{folder}/routes")
    model_cache: dict[int, Model] = {}

    def get_or_create_routes(batch_id: int) -> DataFrame:
        if batch_id in routes_table.versions():
            return routes_table.latest(before=batch_id + 1)
        return routes_table.write(
            build_route_history(store.deployment_history(), store.index()), batch_id
        )

    def get_batch_models(served_df: DataFrame) -> list[Model]:
        """Return the batch's models. Versions are immutable, so those cached by the previous batch are reused."""
        model_id_rows = collect_bounded(
            served_df.select("model_id").distinct(), MAX_MODELS, "models"
        )
        required_ids = {row["model_id"] for row in model_id_rows}
        for unused_id in model_cache.keys() - required_ids:
            del model_cache[unused_id]
        if missing_ids := required_ids - model_cache.keys():
            model_cache.update(
                {
                    m.model_id: m
                    for m in load_models(
                        store.registry().filter(col("model_id").isin(missing_ids))
                    )
                }
            )
        return [model_cache[model_id] for model_id in sorted(required_ids)]

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            route_by_event_time(batch_df, get_or_create_routes(batch_id))
        ) as routed_df:
            served_df = routed_df.filter(col("reason").isNull())
            decisions_df = predict_routed(
                served_df,
                get_batch_models(served_df),
                [*_REQUEST_COLUMNS, ID_COLUMN, "metadata", LABEL_COLUMN, "action_id"],
            )
            tables.write(
                decisions_df.select(
                    *_DECISION_COLUMNS, *_CALL_LOG_COLUMNS, *_ROUTING_COLUMNS
                ),
                routed_df,
                batch_id,
            )

    writer = foreach_batch_writer(
        deduplicate_stream(requests, "request_id", horizon), folder, score_batch
    )
    return StreamJob(
        writer,
        lambda: tables.scores.appended().select(
            *_REQUEST_COLUMNS, *_ROUTING_COLUMNS, "score", "prediction"
        ),
    )


def read_call_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the call log written by :func:`score_and_log`, merged to one record per call."""
    return finalize_call_records(
        merge_call_summaries(VersionedTable(spark, f"{folder}/call_log").appended()),
        FEATURE_COUNT,
    )


def track_decision_quality(
    requests: DataFrame,
    router: DeploymentRouter,
    folder: str,
    costs: MisclassificationCosts = DEFAULT_COSTS,
    horizon: str | None = None,
) -> StreamJob:
    """Upsert each deployment's declines, errors and misclassification cost into ``decision_quality``."""
    passthrough_cols = [*_REQUEST_COLUMNS, LABEL_COLUMN]
    decisions_df = router.decide(requests, passthrough_cols).select(
        *passthrough_cols, "score", "prediction"
    )
    quality_df = decision_quality(
        deduplicate_stream(decisions_df, "request_id", horizon), costs
    )
    return upsert_changes(quality_df, folder, "decision_quality", ["deployment"])


def explain_refusals(
    requests: DataFrame,
    router: DeploymentRouter,
    folder: str,
    horizon: str | None = None,
) -> StreamJob:
    """Append the top feature attributions for each request declined by a logistic model to ``decline_reasons``."""
    models = [model for model in router.models if model.family == "logistic"]
    decisions_df = predict_routed(
        router.served(requests).filter(col("family") == "logistic"),
        models,
        _REQUEST_COLUMNS,
    )
    declined_df = deduplicate_stream(
        decisions_df.filter(col("prediction") == 1), "request_id", horizon
    )
    reasons_df = get_top_linear_attributions(
        declined_df, models, ["request_id", "deployment", "score"]
    ).select("request_id", "position", "deployment", "score", "feature", "phi")
    path = f"{folder}/decline_reasons"
    writer = reasons_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        writer,
        lambda: requests.sparkSession.read.schema(reasons_df.schema).parquet(path),
    )
