"""Metrics computed from a fixed-width score grid, for tables where sorting every distinct score is too expensive.

A grid is a histogram built by a map-side aggregation of bounded size, and grids from separate batches can be merged.
Each cell also bounds the error it can introduce, so raw scores are rescanned only where the grid is too coarse.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from riskloom.functions.columns import divide_or_zero
from riskloom.functions.decisions import MisclassificationCosts
from riskloom.operators.metrics import (
    accumulate_counts,
    auc_aggregate,
    average_precision_aggregate,
    build_score_table,
)
from riskloom.operators.ordering import compute_range_boundaries
from riskloom.operators.thresholds import cheapest_points
from riskloom.runtime import broadcast_if_small, checkpoint

GRID_CELLS = 4096

_MAX_PUSHDOWN_RANGES = 100


class CostTolerance(NamedTuple):
    """How far a threshold's cost may exceed the minimum: a fraction of the minimum plus an absolute amount."""

    relative: float = 0.0
    absolute: float = 0.0


ZERO_TOLERANCE = CostTolerance()


def to_label_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert each row's label to 0/1 ``pos`` and ``neg`` counts."""
    label = col("label").cast("bigint")
    return scores.select(
        *group_cols, "score", label.alias("pos"), (1 - label).alias("neg")
    )


def sum_counts_by_score(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the label counts by group and score."""
    return counts.groupBy(*group_cols, "score").agg(*_label_count_aggregates())


def build_score_grid(
    counts: DataFrame, group_cols: Sequence[str], previous_grid: DataFrame | None = None
) -> DataFrame:
    """Sum counts per cell, merging in any ``previous_grid``. ``score`` and ``highest`` are a cell's min and max score."""
    score_ranges = counts.withColumn("highest", col("score"))
    if previous_grid is not None:
        score_ranges = score_ranges.unionByName(previous_grid)
    return (
        score_ranges.groupBy(
            *group_cols, floor(col("score") * GRID_CELLS).alias("cell")
        )
        .agg(
            F.min("score").alias("score"),
            F.max("highest").alias("highest"),
            *_label_count_aggregates()
        )
        .drop("cell")
    )


def estimate_ranking_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    auc_tolerance: float = 0.001,
    precision_tolerance: float = 0.005,
) -> DataFrame:
    """Return each group's class totals, with ``auc`` and ``average_precision`` guaranteed within the given tolerances.

    Falls back to exact computation for groups whose scores are concentrated in too few cells to meet that guarantee.
    """
    pos, neg, tp, fp = map(col, ("pos", "neg", "tp", "fp"))
    ambiguous_pairs = F.sum(when(_has_multiple_scores(), pos.cast("double") * neg))
    precision_range = try_divide(tp, tp + fp - neg) - (tp - pos + 1) / (
        tp - pos + 1 + fp
    )
    within_tolerance = (
        divide_or_zero(ambiguous_pairs / 2, F.sum(pos).cast("double") * F.sum(neg))
        <= auc_tolerance
    ) & (
        divide_or_zero(
            F.sum(when(_has_multiple_scores(), pos * precision_range)), F.sum(pos)
        )
        <= precision_tolerance
    )
    metric_exprs = (
        F.sum(pos).alias("positives"),
        F.sum(neg).alias("negatives"),
        auc_aggregate().alias("auc"),
        average_precision_aggregate().alias("average_precision"),
    )
    score_table = _grid_to_score_table(
        build_score_grid(to_label_counts(scores, group_cols), group_cols), group_cols
    )
    estimates = checkpoint(
        score_table.groupBy(*group_cols).agg(
            *metric_exprs, within_tolerance.alias("is_close")
        )
    )
    accurate_estimates = estimates.filter("is_close").drop("is_close")
    fallback_groups = estimates.filter("not is_close")
    if fallback_groups.isEmpty():
        return accurate_estimates
    join_key = struct(*group_cols).alias("group")
    fallback_scores = scores.select("*", join_key).join(
        broadcast_if_small(fallback_groups.select(join_key)), "group", "left_semi"
    )
    return accurate_estimates.unionByName(
        build_score_table(fallback_scores, group_cols)
        .groupBy(*group_cols)
        .agg(*metric_exprs)
    )


def search_thresholds(
    scores: DataFrame,
    group_cols: Sequence[str],
    scenarios: Sequence[MisclassificationCosts],
    tolerance: CostTolerance = ZERO_TOLERANCE,
) -> DataFrame:
    """Find the minimum-cost threshold for each group and cost scenario, with its exact confusion matrix counts.

    Best suited to a few large groups: it scans the scores at most twice and sorts only those near the best thresholds.
    """
    counts = to_label_counts(scores, group_cols)
    return refine_thresholds(
        checkpoint(build_score_grid(counts, group_cols)),
        counts,
        group_cols,
        scenarios,
        tolerance,
    )


def refine_thresholds(
    grid: DataFrame,
    counts: DataFrame,
    group_cols: Sequence[str],
    scenarios: Sequence[MisclassificationCosts],
    tolerance: CostTolerance = ZERO_TOLERANCE,
) -> DataFrame:
    """Find each group's minimum-cost thresholds from ``grid``, reading only the candidate score ranges of ``counts``.

    The ranges are pushed down to the scan as a filter on ``score``.
    """
    score_table = _grid_to_score_table(grid, group_cols)
    candidate_filter = _build_candidate_cell_filter(
        score_table, group_cols, scenarios, tolerance
    )
    if candidate_filter is not None:
        candidate_counts = counts.filter(candidate_filter)
        refined_counts = sum_counts_by_score(candidate_counts, group_cols).unionByName(
            grid.filter(~candidate_filter).drop("highest")
        )
        score_table = accumulate_counts(
            refined_counts,
            group_cols,
            compute_range_boundaries(candidate_counts, "score", group_cols),
        )
    return cheapest_points(score_table, group_cols, scenarios)


def _build_candidate_cell_filter(
    score_table: DataFrame,
    group_cols: Sequence[str],
    scenarios: Sequence[MisclassificationCosts],
    tolerance: CostTolerance,
) -> Column | None:
    """Build a filter for cells that may contain a lower-cost threshold than any cell boundary, or ``None`` if none can."""
    false_negatives = col("positives") - col("tp")

    def needs_refinement(costs: MisclassificationCosts) -> Column:
        min_boundary_cost = F.min(costs.of(false_negatives, col("fp"))).over(
            Window.partitionBy(*group_cols)
        )
        # In the best case, a threshold inside a cell classifies all of the cell's positives and negatives correctly.
        cost_lower_bound = costs.of(false_negatives, col("fp") - col("neg"))
        return _has_multiple_scores() & (
            cost_lower_bound * (1 + tolerance.relative) + tolerance.absolute
            <= min_boundary_cost
        )

    score_ranges = (
        score_table.withColumn("verdicts", array(*map(needs_refinement, scenarios)))
        .select(
            *group_cols,
            "score",
            "highest",
            posexplode("verdicts").alias("scenario", "is_contested")
        )
        .filter("is_contested")
        .groupBy(*group_cols, "scenario")
        .agg(F.min("score").alias("low"), F.max("highest").alias("high"))
        .take(_MAX_PUSHDOWN_RANGES + 1)
    )
    if len(score_ranges) > _MAX_PUSHDOWN_RANGES:
        return lit(True)
    filters = [
        reduce(
            and_,
            (col(key).eqNullSafe(row[key]) for key in group_cols),
            col("score").between(row.low, row.high),
        )
        for row in score_ranges
    ]
    return reduce(or_, filters) if filters else None


def _grid_to_score_table(grid: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert a grid to a score table. Each group has at most ``GRID_CELLS + 1`` rows, so a plain window suffices."""
    return accumulate_counts(grid, group_cols, cuts=[])


def _has_multiple_scores() -> Column:
    return col("highest") > col("score")


def _label_count_aggregates() -> list[Column]:
    return [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]
