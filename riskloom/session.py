"""Default Spark configuration for the jobs. User-provided settings always take precedence."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
STARTUP_DEFAULTS = {
    "spark.app.name": "riskloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Training runs hundreds of short Python stages; these two settings reduce the per-stage overhead.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime settings that can be changed on an active session.
SQL_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, so preprocessing all features in one would run eight times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed partitions in shuffle joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches by size: 10,000 rows of long strings would use far more Python worker memory than necessary.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming deduplication keeps every seen ID in state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in STARTUP_DEFAULTS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return apply_sql_defaults(SparkSession.builder.config(conf=conf).getOrCreate())


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``SQL_DEFAULTS`` that are not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
