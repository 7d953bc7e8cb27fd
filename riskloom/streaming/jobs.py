"""Shared streaming utilities: the job wrapper, file source, ``foreachBatch`` sinks and deduplication."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import apply_sql_defaults
from riskloom.sources.versioned import VersionedTable, newest_rows

MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer that can be started with any trigger, and a function that reads its output table."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, processing any backlog in size-limited micro-batches."""
    reader = (
        apply_sql_defaults(spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", True)
    )
    # By default Spark ignores files a week older than the newest, which can drop late files copied with their mtime.
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    ).parquet(folder)


def foreach_batch_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer. ``process_batch`` must be idempotent, as batches may be retried."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def upsert_changes(
    agg_df: DataFrame, folder: str, table_name: str, keys: Sequence[str]
) -> StreamJob:
    """Upsert a streaming aggregation into a versioned table. Each micro-batch writes only the changed rows."""
    table = VersionedTable(agg_df.sparkSession, f"{folder}/{table_name}")

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.write(updates_df, batch_id)
        table.compact(partial(newest_rows, keys=keys))

    return StreamJob(
        foreach_batch_writer(agg_df, folder, upsert_batch, "update"),
        lambda: table.upserted(keys),
    )


def deduplicate_stream(
    stream_df: DataFrame, key: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key`` across micro-batches.

    By default every key stays in state, so arbitrarily late rows are still processed. A ``horizon`` such as
    ``"30 days"`` sets a watermark on ``called_at``, which bounds the state but drops rows older than the watermark.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch.column(key).to_numpy(), return_index=True)[1]
            )

    # Streaming deduplication has no map-side combine, so all duplicates of a hot key would be shuffled to one task.
    locally_deduped_df = stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    )
    if horizon is None:
        return locally_deduped_df.dropDuplicates([key])
    watermarked_df = locally_deduped_df.withColumn(
        "_time", col("called_at").cast("timestamp")
    ).withWatermark("_time", horizon)
    return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_time")
