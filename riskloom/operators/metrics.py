"""Exact evaluation metrics for scored, labelled rows.

Every operator reads the ``label`` and ``score`` columns and accepts grouping columns, so a single job covers all
experiments, models and folds. Rank-based metrics share :func:`build_score_table`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.conventions import MODEL_FAMILIES
from riskloom.functions.columns import rounded_sort_key, divide_or_zero
from riskloom.functions.decisions import (
    OUTCOMES,
    apply_threshold,
    confusion_counts,
    precision_recall_f1,
)
from riskloom.functions.features import ordinal_encode
from riskloom.operators.ordering import compute_range_boundaries, with_running_totals


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return df.filter(col("label").isin(0, 1) & col("score").between(0, 1))


def count_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per distinct score. Ties are aggregated before the shuffle."""
    label = col("label")
    return scored.groupBy(*by, "score").agg(
        count_if(label == 1).alias("pos"), count_if(label == 0).alias("neg")
    )


def accumulate_counts(
    counts: DataFrame, by: Sequence[str], cuts: Sequence[float]
) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` and per-group class totals to the output of :func:`count_by_score`."""
    renames = {
        "pos_running": "tp",
        "neg_running": "fp",
        "pos_total": "positives",
        "neg_total": "negatives",
    }
    return with_running_totals(
        counts, by, "score", ["pos", "neg"], cuts, descending=True
    ).withColumnsRenamed(renames)


def build_score_table(
    scored: DataFrame, by: Sequence[str], cuts: Sequence[float] | None = None
) -> DataFrame:
    """Return ``pos``, ``neg``, ``tp``, ``fp``, ``positives`` and ``negatives`` per group and distinct score.

    ``tp`` and ``fp`` count rows at or above the score. Pass ``cuts`` to reuse :func:`compute_range_boundaries` output.
    """
    return accumulate_counts(
        count_by_score(scored, by),
        by,
        compute_range_boundaries(scored, "score", by) if cuts is None else cuts,
    )


def auc_aggregate() -> Column:
    """Return the ROC AUC aggregate for a score table. Ties count as half; null if only one class is present."""
    concordant_pairs = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    return try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))


def average_precision_aggregate() -> Column:
    """Return the step-wise average precision aggregate for a score table; 0 if there are no positives."""
    precision = try_divide("tp", col("tp") + col("fp"))
    return divide_or_zero(F.sum(col("pos") * precision), F.sum("pos"))


def confusion_aggregates(threshold: Column | float) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates for a score table at the given threshold."""
    predicted_pos = col("score") >= threshold
    cells = {
        "tp": (predicted_pos, "pos"),
        "fp": (predicted_pos, "neg"),
        "tn": (~predicted_pos, "neg"),
        "fn": (~predicted_pos, "pos"),
    }
    return [
        F.sum(when(condition, col(count)).otherwise(0)).alias(name)
        for name, (condition, count) in cells.items()
    ]


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), cuts: Sequence[float] | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group. Scores may be any numbers, such as raw margins."""
    totals = F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    return (
        build_score_table(scored, by, cuts)
        .groupBy(*by)
        .agg(*totals, auc_aggregate().alias("auc"))
    )


def average_precision(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``cases``, ``positives`` and ``average_precision`` per group."""
    return (
        build_score_table(scored, by)
        .groupBy(*by)
        .agg(
            F.sum(col("pos") + col("neg")).alias("cases"),
            F.sum("pos").alias("positives"),
            average_precision_aggregate().alias("average_precision"),
        )
    )


def pr_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall curve, using every distinct score as a ``threshold``."""
    tp, fp = col("tp"), col("fp")
    return build_score_table(scored, by).select(
        *by,
        col("score").alias("threshold"),
        tp,
        fp,
        divide_or_zero(tp, tp + fp).alias("precision"),
        divide_or_zero(tp, col("positives")).alias("recall"),
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Return each group's confusion matrix as four ``(actual, predicted, cases)`` rows."""
    counts = scored.groupBy(*by).agg(
        *confusion_counts(col("label"), apply_threshold(col("score"), threshold))
    )
    return counts.select(
        *by,
        expr(
            "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, cases)"
        ),
    )


def classification_report(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1, plus accuracy and AUC, for each group."""
    totals = (
        build_score_table(scored, by)
        .groupBy(*by)
        .agg(auc_aggregate().alias("auc"), *confusion_aggregates(threshold))
    )
    tp, fp, tn, fn = map(col, OUTCOMES)
    neg_support = tn + fp
    pos_support = tp + fn
    total_support = tp + fp + tn + fn
    neg_metrics = precision_recall_f1(tn, fn, fp)
    pos_metrics = precision_recall_f1(tp, fp, fn)

    def build_entry(name: str, pos_weight: Column | float, support: Column) -> Column:
        weighted = (
            (neg_metrics[m] * (1 - pos_weight) + pos_metrics[m] * pos_weight).alias(m)
            for m in neg_metrics
        )
        return struct(lit(name).alias("entry"), *weighted, support.alias("support"))

    entries = array(
        build_entry("0", 0.0, neg_support),
        build_entry("1", 1.0, pos_support),
        build_entry("macro avg", 0.5, total_support),
        build_entry(
            "weighted avg", divide_or_zero(pos_support, total_support), total_support
        ),
    )
    return totals.select(
        *by,
        inline(entries),
        divide_or_zero(tp + tn, total_support).alias("accuracy"),
        "auc",
    )


def summarize_folds(fold_aucs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's non-null AUCs in fold order, with their mean and population standard deviation."""
    return (
        fold_aucs.filter(col("auc").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("folds"),
            sort_array(collect_list(struct("fold", "auc")))["auc"].alias("cv_scores"),
            avg("auc").alias("mean_auc"),
            stddev_pop("auc").alias("std_auc"),
        )
    )


def rank_families(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each family's ``position`` in its group by descending ``mean_auc``, breaking ties by family order."""
    order = (
        rounded_sort_key("mean_auc").desc(),
        ordinal_encode(col("model_name"), MODEL_FAMILIES),
        "model_name",
    )
    return summaries.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
