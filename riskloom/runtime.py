"""Utilities for running safely on a cluster: reliable checkpoints and size checks before collecting or broadcasting."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20

_shared_dir_lock = threading.Lock()


class PrePickled:
    """Eagerly serialize a function or other value, including its code. Executors unpickle it as the original value."""

    def __init__(self, value: Any):
        self._value = value
        self._pickled = cloudpickle.dumps(value)

    def __call__(self, *args: Any) -> Any:
        return self._value(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory to truncate lineage and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect a DataFrame to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return arrow_table.to_pylist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to one side of a join if it is within the row and byte limits.

    A larger DataFrame is returned unchanged for a shuffle join, where adaptive query execution handles skewed keys.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if (
        arrow_table.num_rows > max_rows
        or arrow_table.get_total_buffer_size() > BROADCAST_BYTES
    ):
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(PrePickled(value))


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as fitted parameters, using Arrow to avoid starting a Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *keys)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of ``spark.sql.shuffle.partitions`` and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to at most :func:`get_shuffle_partitions` partitions, to bound the number of sketches to merge."""
    return rows.coalesce(get_shuffle_partitions(rows.sparkSession))


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], threads: int = 8
) -> list[R]:
    """Apply ``func`` to independent items in a thread pool, so their Spark jobs run concurrently.

    Results are returned in input order. The first failure cancels any items that have not started.
    """
    pool = ThreadPoolExecutor(threads)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps of a job concurrently, and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
