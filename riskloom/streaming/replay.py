"""Replay a stored table through a streaming query, resuming incrementally when new rows are added."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.sources import files
from riskloom.sources.tables import SCHEMAS, read_table
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.jobs import MAX_BATCH_BYTES, StreamJob, read_stream

_ARRIVAL_TIME_COLUMNS = {
    "scoring_requests": "received_at",
    "call_log": "received_at",
    "experiment_runs": "start_time",
    "holdout_scores": "scored_at",
}

type Query = Callable[[DataFrame], StreamJob]


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    query: Query,
    num_batches: int,
) -> DataFrame:
    """Run a query over a table's unprocessed rows in about ``num_batches`` micro-batches and return its result.

    Each row is delivered exactly once across runs on the same ``folder``, regardless of where earlier runs stopped
    or which ``num_batches`` they used.
    """
    source_df = read_table(spark, data_dir, table_name)
    path = f"{data_dir}/{table_name}.parquet"
    staging, manifest = (
        VersionedTable(spark, f"{folder}/{subfolder}")
        for subfolder in ("inbox", "followed_files")
    )
    if manifest.versions() or (files.is_folder(spark, path) and not staging.versions()):
        return _replay_from_folder(
            path, SCHEMAS[table_name], manifest, query, num_batches
        ).result()
    return _replay_from_file(
        source_df, table_name, staging, query, num_batches
    ).result()


def _replay_from_folder(
    path: str, schema: str, manifest: VersionedTable, query: Query, num_batches: int
) -> StreamJob:
    """Stream the table's files directly. Spark detects new files by path, so a rewritten file must fail the job."""
    spark = manifest.spark
    current_files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).select("path", "length")
    seen_files_df = manifest.latest() or current_files_df.limit(0)
    if changed_file := seen_files_df.subtract(current_files_df).first():
        raise ValueError(
            f"{changed_file.path} was streamed and has since changed or gone; start again in a new output folder"
        )
    new_bytes = (
        manifest.write(current_files_df)
        .subtract(seen_files_df)
        .agg(F.sum("length"))
        .first()[0]
        or MAX_BATCH_BYTES
    )
    job = query(
        read_stream(
            spark,
            path,
            schema,
            min(math.ceil(new_bytes / num_batches), MAX_BATCH_BYTES),
        )
    )
    job.catch_up()
    return job


def _replay_from_file(
    source_df: DataFrame,
    table_name: str,
    staging: VersionedTable,
    query: Query,
    num_batches: int,
) -> StreamJob:
    """Stage and stream new rows one arrival-time window at a time, since a single file would be read as one batch."""
    pending_df = (
        source_df.exceptAll(staging.appended()) if staging.versions() else source_df
    )
    job = None
    for batch_df in _split_by_arrival_time(
        pending_df, _ARRIVAL_TIME_COLUMNS[table_name], num_batches
    ):
        staging.write(batch_df)
        job = job or query(
            read_stream(staging.spark, staging.folder, SCHEMAS[table_name])
        )
        job.catch_up()
    return job


def _split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_splits: int
) -> list[DataFrame]:
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time is None or num_splits < 2:
        return [df]
    bounds = [
        lit(str(min_time + (max_time - min_time) * i / num_splits)).cast(
            "timestamp_ntz"
        )
        for i in range(1, num_splits)
    ]
    arrival_time = col(arrival_col)
    inner_predicates = (
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise(bounds)
    )
    return [
        df.filter(predicate)
        for predicate in (
            arrival_time.isNull() | (arrival_time < bounds[0]),
            *inner_predicates,
            arrival_time >= bounds[-1],
        )
    ]
