"""Jobs that maintain and summarise the log of prediction calls."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import monitoring
from riskloom.operators.monitoring import CALL_KEYS, LOG_COLUMNS, MAX_RETAINED_CALLS
from riskloom.plans.serving import load_router
from riskloom.runtime import checkpoint
from riskloom.sources.output import Output
from riskloom.sources.tables import FEATURE_COUNT, read_table
from riskloom.sources.versioned import VersionedTable


def prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log one record per served call, with its timestamp, shapes, metadata and known labels, and return the log.

    Reruns on the same output are incremental: they append only new records and those changed by late-arriving requests.
    """
    log_table = VersionedTable(spark, Output(spark, output_dir).path("prediction_log"))
    records_df = _build_new_call_records(spark, data_dir)
    log_table.write(
        records_df.subtract(log_table.upserted(CALL_KEYS))
        if log_table.versions()
        else records_df
    )
    return log_table.upserted(CALL_KEYS)


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = MAX_RETAINED_CALLS,
) -> DataFrame:
    """Write the call log, retaining only the latest ``limit`` calls per deployment."""
    log_df = read_table(spark, data_dir, "call_log").select(*LOG_COLUMNS)
    return Output(spark, output_dir).table(
        "retained_calls", monitoring.retain_latest_calls(log_df, limit)
    )


def monitoring_stats(
    spark: SparkSession, data_dir: str, limit: int = MAX_RETAINED_CALLS
) -> DataFrame:
    """Report each deployment's call count, time range and average shapes over its latest ``limit`` calls."""
    log_df = read_table(spark, data_dir, "call_log").drop(
        "received_at", "metadata", "true_labels"
    )
    return monitoring.compute_deployment_statistics(
        monitoring.retain_latest_calls(log_df, limit)
    )


def merge_call_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = MAX_RETAINED_CALLS,
) -> DataFrame:
    """Upsert new calls into a stored copy of the call log, replacing retried calls, and apply the retention limit."""
    log_table = VersionedTable(spark, Output(spark, output_dir).path("call_log"))
    log_df = (
        log_table.latest()
        if log_table.versions()
        else read_table(spark, data_dir, "call_log")
    )
    merged_df = checkpoint(
        monitoring.upsert_calls(
            log_df, checkpoint(_build_new_call_records(spark, data_dir)), limit
        )
    )
    log_table.write(merged_df.drop("origin"))
    return merged_df.select(
        *CALL_KEYS, "called_at", monitoring.input_rows().alias("input_rows"), "origin"
    )


def _build_new_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    served_df = load_router(spark, data_dir).served(
        read_table(spark, data_dir, "scoring_requests")
    )
    return monitoring.build_call_records(served_df, FEATURE_COUNT)
