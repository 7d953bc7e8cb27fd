"""Streaming queries over experiment runs and their holdout scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.decisions import DEFAULT_COSTS, MisclassificationCosts
from riskloom.operators.metrics import filter_valid_scores
from riskloom.operators.runs import MODEL_KEYS, get_latest_training_results
from riskloom.operators.score_grid import (
    sum_counts_by_score,
    to_label_counts,
    refine_thresholds,
    build_score_grid,
)
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.jobs import StreamJob, foreach_batch_writer, upsert_changes


def track_models(
    runs: DataFrame, folder: str, metrics: Sequence[str] = ("auc", "pr_auc")
) -> StreamJob:
    """Upsert the latest training result for each experiment and model into ``tracked_models``."""
    return upsert_changes(
        get_latest_training_results(runs, metrics), folder, "tracked_models", MODEL_KEYS
    )


def track_thresholds(
    scores: DataFrame,
    folder: str,
    by: Sequence[str] = ("model_name",),
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> StreamJob:
    """Write each group's exact minimum-cost threshold over all scores so far to ``thresholds`` after every micro-batch.

    Each batch is stored as counts per score and merged into a fixed-size grid, which narrows the optimal threshold to
    a small score range. Compaction sorts the counts by score, so only that range is read back, from a few folders.
    """
    spark = scores.sparkSession
    counts_table, grid_table, thresholds_table = (
        VersionedTable(spark, f"{folder}/{name}")
        for name in ("counts", "grid", "thresholds")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df = counts_table.write(
            sum_counts_by_score(to_label_counts(batch_df, by), by).sortWithinPartitions(
                "score"
            ),
            batch_id,
        )
        counts_table.compact(
            lambda counts_df: sum_counts_by_score(counts_df, by).orderBy("score")
        )
        grid_df = grid_table.write(
            build_score_grid(new_counts_df, by, grid_table.latest(before=batch_id)),
            batch_id,
        )
        thresholds_table.write(
            refine_thresholds(grid_df, counts_table.appended(), by, [costs]).drop(
                "fn_cost", "fp_cost"
            ),
            batch_id,
        )

    writer = foreach_batch_writer(
        filter_valid_scores(scores).select(*by, "label", "score"), folder, process_batch
    )
    return StreamJob(writer, thresholds_table.latest)
