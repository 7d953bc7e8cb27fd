"""Exact ROC AUCs for many scorings of the same rows, such as each boosting round or each fit in a parameter search.

One row per score would make Spark hash, sort and window the table once per scoring. Instead, each batch's scores are
split into ranges and shuffled as one packed, sorted run per range and class. Each task counts the concordant pairs
within a range, and a window over the per-range totals adds the pairs that span ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from riskloom.conventions import SEED
from riskloom.runtime import collect_bounded

# Yields (scoring index, scores, labels) for each scoring, limited to the rows of the batch that it covers.
BatchScorer = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]

_RANGE_ROWS = 500_000
_SCORES_PER_TASK = 8_000_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 100_000
_SCORE_COUNT_DTYPE = np.dtype([("score", "<f8"), ("cases", "<i4")])


def compute_aucs(
    rows: DataFrame, size: int, score_batch: BatchScorer, count: int
) -> list[float | None]:
    """Compute AUCs for ``count`` scorings of about ``size`` rows. Ties count as half; a single class gives ``None``."""
    cuts_by_scoring = _sample_range_boundaries(rows, size, score_batch)
    empty_cuts = np.empty(0)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scoring_index, scores, labels in score_batch(batch):
                yield _pack_score_counts(
                    scoring_index,
                    scores,
                    labels,
                    cuts_by_scoring.get(scoring_index, empty_cuts),
                )

    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size * count / _SCORES_PER_TASK),
    )
    preceding_ranges = (
        Window.partitionBy("scoring")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aucs = (
        rows.mapInArrow(
            pack_batches, "scoring bigint, range bigint, label bigint, run binary"
        )
        .repartition(num_partitions, "scoring", "range")
        .groupBy("scoring", "range")
        .applyInArrow(
            _count_concordant_pairs,
            "scoring bigint, range bigint, pos bigint, neg bigint, pairs double",
        )
        .withColumn(
            "pairs",
            col("pairs")
            + col("pos") * coalesce(F.sum("neg").over(preceding_ranges), lit(0.0)),
        )
        .groupBy("scoring")
        .agg(
            try_divide(
                F.sum("pairs"), F.sum("pos").cast("double") * F.sum("neg")
            ).alias("auc")
        )
    )
    auc_by_scoring = {
        row["scoring"]: row["auc"] for row in collect_bounded(aucs, count, "scorings")
    }
    return [auc_by_scoring.get(scoring_index) for scoring_index in range(count)]


def _sample_range_boundaries(
    rows: DataFrame, size: int, score_batch: BatchScorer
) -> dict[int, np.ndarray]:
    """Estimate each scoring's range boundaries from a bounded sample. They only affect partitioning, not the AUC."""
    if (num_ranges := math.ceil(size / _RANGE_ROWS)) < 2:
        return {}
    sample_size = min(_SAMPLES_PER_RANGE * num_ranges + 1000, _MAX_SAMPLES)
    sample = (
        rows.sample(min(sample_size / size, 1.0), SEED)
        .limit(2 * sample_size)
        .toArrow()
        .combine_chunks()
    )
    return {
        scoring_index: np.unique(
            np.sort(scores)[np.arange(1, num_ranges) * len(scores) // num_ranges]
        )
        for batch in sample.to_batches()
        for scoring_index, scores, _ in score_batch(batch)
        if len(scores)
    }


def _pack_score_counts(
    number: int, scores: np.ndarray, labels: np.ndarray, cuts: np.ndarray
) -> pa.RecordBatch:
    """Pack the distinct scores and their counts into one binary ``run`` per class and non-empty range."""
    runs = []
    for label in (0, 1):
        distinct_scores, counts = np.unique(scores[labels == label], return_counts=True)
        entries = np.empty(len(distinct_scores), _SCORE_COUNT_DTYPE)
        entries["score"], entries["cases"] = distinct_scores, counts
        runs += [
            run.tobytes()
            for run in np.split(entries, distinct_scores.searchsorted(cuts))
        ]
    label, range_ids = np.divmod(np.flatnonzero(list(map(len, runs))), len(cuts) + 1)
    non_empty_runs = pa.array(filter(None, runs), pa.binary())
    return pa.record_batch(
        {
            "scoring": np.full(len(range_ids), number),
            "range": range_ids,
            "label": label,
            "run": non_empty_runs,
        }
    )


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    """Count one range's positives, negatives and concordant pairs (positive scores higher). Ties count as half."""
    labels = runs["label"].to_numpy()
    negatives, positives = (
        np.frombuffer(
            b"".join(runs["run"].filter(labels == label).to_pylist()),
            _SCORE_COUNT_DTYPE,
        )
        for label in (0, 1)
    )
    distinct_scores, inverse_indices = np.unique(
        positives["score"], return_inverse=True
    )
    pos_at_or_above = np.append(
        np.cumsum(np.bincount(inverse_indices, positives["cases"])[::-1])[::-1], 0.0
    )
    pairs_per_negative = (
        sum(
            pos_at_or_above.take(distinct_scores.searchsorted(negatives["score"], side))
            for side in ("left", "right")
        )
        / 2
    )
    counts = {
        "pos": int(positives["cases"].sum()),
        "neg": int(negatives["cases"].sum()),
        "pairs": float((pairs_per_negative * negatives["cases"]).sum()),
    }
    return pa.Table.from_pylist(
        [{name: runs[name][0].as_py() for name in ("scoring", "range")} | counts]
    )
