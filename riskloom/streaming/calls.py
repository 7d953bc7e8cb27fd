"""Streaming queries over the scoring call log."""

from pyspark.sql import DataFrame

from riskloom.operators.monitoring import (
    CALL_KEYS,
    MAX_RETAINED_CALLS,
    compute_call_sizes,
    daily_traffic,
    compute_deployment_statistics,
    retain_latest_calls,
)
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    foreach_batch_writer,
    upsert_changes,
)


def track_statistics(
    log: DataFrame, folder: str, limit: int = MAX_RETAINED_CALLS
) -> StreamJob:
    """Write each deployment's ``statistics`` over its latest ``limit`` calls after every micro-batch.

    The retained calls are the only state. Duplicates of a retained call are dropped against that state, and duplicates
    of an evicted call are too old to be retained, so there is no need to track previously seen IDs.
    """
    retained_table, stats_table = (
        VersionedTable(log.sparkSession, f"{folder}/{name}")
        for name in ("retained", "statistics")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = retained_table.latest(before=batch_id, schema=batch_df.schema)
        candidates_df = (
            batch_df if previous_df is None else batch_df.unionByName(previous_df)
        )
        retained_df = retained_table.write(
            retain_latest_calls(candidates_df, limit).drop("recency"), batch_id
        )
        stats_table.write(compute_deployment_statistics(retained_df), batch_id)

    shapes_df = log.select(
        *CALL_KEYS, "called_at", "input_shape", "input_length", "prediction_shape"
    )
    return StreamJob(
        foreach_batch_writer(shapes_df, folder, process_batch), stats_table.latest
    )


def track_daily_traffic(
    log: DataFrame, folder: str, horizon: str | None = None
) -> StreamJob:
    """Upsert the counts of calls, rows and known outcomes per deployment and day into ``daily_traffic``."""
    traffic_df = daily_traffic(
        deduplicate_stream(compute_call_sizes(log), "call_id", horizon)
    )
    return upsert_changes(
        traffic_df, folder, "daily_traffic", ["deployment", "call_date"]
    )
