"""Build prediction call log records, apply log retention and compute monitoring statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    flatten,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    when,
)

from riskloom.conventions import BOOSTED_FAMILIES, LABEL_COLUMN
from riskloom.functions.decisions import (
    DEFAULT_COSTS,
    MisclassificationCosts,
    confusion_counts,
)
from riskloom.operators.ordering import top_n_per_group
from riskloom.runtime import broadcast_if_small

MAX_RETAINED_CALLS = 1000

CALL_KEYS = ("call_id", "deployment")
LOG_COLUMNS = (
    *CALL_KEYS,
    "called_at",
    "input_shape",
    "input_length",
    "prediction_shape",
    "metadata",
    "true_labels",
)


def input_rows() -> Column:
    """Return a call's input row count from ``input_shape``, falling back to ``input_length``; null if neither is set."""
    return coalesce(get("input_shape", 0), "input_length")


def build_call_shapes(
    num_rows: Column, num_features: int, family: Column
) -> dict[str, Column]:
    """Build a call's ``input_shape`` and ``prediction_shape``. Boosted models output one value per row, others two."""
    prediction_shape = when(family.isin(*BOOSTED_FAMILIES), array(num_rows)).otherwise(
        array(num_rows, lit(2))
    )
    return {
        "input_shape": array(num_rows, lit(num_features)),
        "prediction_shape": prediction_shape,
    }


def build_call_records(served_requests: DataFrame, num_features: int) -> DataFrame:
    """Build one log record per call from served requests, which must include the model ``family``."""
    return finalize_call_records(summarize_calls(served_requests), num_features)


def summarize_calls(served_requests: DataFrame) -> DataFrame:
    """Aggregate requests into partial per-call summaries that can be merged with :func:`merge_call_summaries`.

    Duplicate deliveries of a request count once. Outcomes are collected only for fully labelled calls, so the
    summary of any other call has a fixed size regardless of its request count.
    """
    keys = list(CALL_KEYS)
    sizes = served_requests.groupBy(*keys).agg(
        count_distinct(struct("request_id")).alias("size")
    )
    first_request = F.min(struct("request_id", "metadata", "family"))
    calls = served_requests.groupBy(*keys).agg(
        F.min("called_at").alias("called_at"), first_request.alias("first")
    )
    return calls.join(sizes, keys).join(
        _collect_complete_outcomes(served_requests), keys, "left"
    )


def merge_call_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per call. The summaries must cover disjoint sets of requests."""
    outcomes = when(
        F.count("outcomes") == F.count("*"),
        sort_array(flatten(collect_list("outcomes"))),
    )
    return summaries.groupBy(*CALL_KEYS).agg(
        F.min("called_at").alias("called_at"),
        F.min("first").alias("first"),
        F.sum("size").alias("size"),
        outcomes.alias("outcomes"),
    )


def finalize_call_records(summaries: DataFrame, num_features: int) -> DataFrame:
    """Convert complete call summaries into log records."""
    shapes = build_call_shapes(col("size"), num_features, col("first.family"))
    derived_columns = shapes | {
        "metadata": coalesce("first.metadata", lit("{}")),
        "true_labels": col("outcomes")[LABEL_COLUMN],
    }
    return summaries.withColumns(derived_columns).select(
        *CALL_KEYS, "called_at", *derived_columns
    )


def retain_latest_calls(log: DataFrame, limit: int = MAX_RETAINED_CALLS) -> DataFrame:
    """Return the latest ``limit`` distinct calls per deployment, with a 1-based ``recency`` rank."""
    latest_calls = top_n_per_group(
        log, ["deployment"], _order_by_latest_call(), limit, identity=CALL_KEYS
    )
    return latest_calls.withColumnRenamed("position", "recency")


def upsert_calls(
    log: DataFrame, records: DataFrame, limit: int = MAX_RETAINED_CALLS
) -> DataFrame:
    """Upsert ``records`` into the log and apply retention. ``origin`` is ``kept``, ``replaced`` or ``added``.

    Retention uses only keys and timestamps. Metadata and labels are then joined back for the retained calls.
    """
    existing_times, new_times = (
        df.select(*CALL_KEYS, "called_at", lit(is_new).alias("is_new"))
        for df, is_new in ((log, False), (records, True))
    )
    origin = (
        when(F.min("is_new"), "added")
        .when(F.max("is_new"), "replaced")
        .otherwise("kept")
    )
    calls = (
        existing_times.unionByName(new_times)
        .groupBy(*CALL_KEYS)
        .agg(max_by("called_at", "is_new").alias("called_at"), origin.alias("origin"))
    )
    retained_calls = broadcast_if_small(
        top_n_per_group(calls, ["deployment"], _order_by_latest_call(), limit).select(
            *CALL_KEYS, "origin"
        )
    )
    is_unchanged = col("origin") == "kept"
    keys = list(CALL_KEYS)
    unchanged_df = (
        log.select(*LOG_COLUMNS)
        .join(retained_calls.filter(is_unchanged), keys)
        .dropDuplicates(keys)
    )
    return unchanged_df.unionByName(
        records.join(retained_calls.filter(~is_unchanged), keys),
        allowMissingColumns=True,
    )


def compute_deployment_statistics(calls: DataFrame) -> DataFrame:
    """Compute call count, time range, average shapes and total rows per deployment. Expects deduplicated calls."""
    average_shapes = (
        avg(get(f"{prefix}_shape", axis))
        .cast("bigint")
        .alias(f"avg_{prefix}_{dimension}")
        for prefix in ("input", "prediction")
        for axis, dimension in enumerate(("rows", "columns"))
    )
    return calls.groupBy("deployment").agg(
        F.count("*").alias("total_predictions"),
        F.min("called_at").alias("start_time"),
        F.max("called_at").alias("end_time"),
        *average_shapes,
        avg("input_length").alias("avg_input_length"),
        _total(input_rows()).alias("total_rows"),
    )


def compute_call_sizes(log: DataFrame) -> DataFrame:
    """Return each logged call's timestamp and its counts of input rows, labelled rows and defaults."""
    return log.select(
        *CALL_KEYS,
        "called_at",
        input_rows().alias("rows"),
        array_size("true_labels").alias("labelled"),
        array_size(F.filter("true_labels", lambda label: label == 1)).alias("defaults"),
    )


def daily_traffic(call_sizes: DataFrame) -> DataFrame:
    """Aggregate deduplicated :func:`compute_call_sizes` output by deployment and calendar day."""
    return call_sizes.groupBy(
        "deployment", to_date("called_at").alias("call_date")
    ).agg(
        F.count("*").alias("calls"),
        _total(col("rows")).alias("total_rows"),
        _total(col("labelled")).alias("labelled_rows"),
        _total(col("defaults")).alias("defaults"),
    )


def decision_quality(
    decisions: DataFrame, costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute predicted defaults and mean score per deployment, plus confusion counts and cost for labelled rows."""
    totals = decisions.groupBy("deployment").agg(
        F.count("*").alias("requests"),
        F.sum("prediction").alias("predicted_defaults"),
        avg("score").alias("mean_score"),
        *confusion_counts(col(LABEL_COLUMN), col("prediction")),
    )
    return totals.withColumn("cost", costs.total())


def _collect_complete_outcomes(served_requests: DataFrame) -> DataFrame:
    """Collect ``outcomes`` in request order for calls in which every request has a valid label."""
    has_valid_label = col(LABEL_COLUMN).isin(0, 1)
    incomplete_calls = (
        served_requests.filter(col(LABEL_COLUMN).isNull() | ~has_valid_label)
        .select(*CALL_KEYS)
        .distinct()
    )
    return (
        served_requests.filter(has_valid_label)
        .select(*CALL_KEYS, "request_id", LABEL_COLUMN)
        .join(incomplete_calls, list(CALL_KEYS), "left_anti")
        .groupBy(*CALL_KEYS)
        .agg(
            sort_array(collect_set(struct("request_id", LABEL_COLUMN))).alias(
                "outcomes"
            )
        )
    )


def _total(count: Column) -> Column:
    return F.sum(coalesce(count, lit(0)))


def _order_by_latest_call() -> list[Column]:
    return [desc("called_at"), desc("call_id")]
