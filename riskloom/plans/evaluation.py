"""Jobs that evaluate models and select decision thresholds using holdout scores from past experiments.

Rows with an unknown label or a score that is not a valid probability are excluded. Identical rows count as separate
samples and are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from riskloom.functions.decisions import (
    DEFAULT_COSTS,
    OUTCOMES,
    MisclassificationCosts,
    case_count,
)
from riskloom.operators import metrics, score_grid, thresholds
from riskloom.operators.ordering import compute_range_boundaries
from riskloom.runtime import broadcast_if_small
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table

_FAMILY_KEYS = ("model_name",)
_MODEL_KEYS = ("experiment_id", "model_name")
_FOLD_KEYS = (*_MODEL_KEYS, "fold")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each experiment, model and fold."""
    return metrics.roc_auc(_read_valid_scores(spark, data_dir), _FOLD_KEYS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each family's AUC to within 0.001 and its average precision to within 0.005, without a sort."""
    return score_grid.estimate_ranking_metrics(
        _read_valid_scores(spark, data_dir), _FAMILY_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step-wise average precision from the precision-recall curve of each experiment and model."""
    return metrics.average_precision(_read_valid_scores(spark, data_dir), _MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's precision and recall at every distinct score."""
    return metrics.pr_curve(_read_valid_scores(spark, data_dir), _FAMILY_KEYS)


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix for each experiment and model."""
    return metrics.confusion_matrix(
        _read_valid_scores(spark, data_dir), _MODEL_KEYS, threshold
    )


def classification_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Write each family's precision, recall and F1 per class, with their averages, accuracy and AUC."""
    report = metrics.classification_report(
        _read_valid_scores(spark, data_dir), _FAMILY_KEYS, threshold
    )
    return Output(spark, output_dir).table("classification_report", report)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fold AUCs for each experiment and model, and rank the families within each experiment."""
    return _rank_families_by_auc(_read_valid_scores(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best family by mean fold AUC, and report the runner-up and the AUC margin."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("position") == rank, col(column)))

    return (
        _rank_families_by_auc(_read_valid_scores(spark, data_dir))
        .groupBy("experiment_id")
        .agg(
            value_at_rank(1, "model_name").alias("best_model_name"),
            value_at_rank(1, "mean_auc").alias("cv_auc"),
            value_at_rank(1, "std_auc").alias("std_auc"),
            value_at_rank(2, "model_name").alias("runner_up"),
            (value_at_rank(1, "mean_auc") - value_at_rank(2, "mean_auc")).alias(
                "auc_lead"
            ),
        )
    )


def cost_curve(
    spark: SparkSession,
    data_dir: str,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Compute the business cost and error counts at every candidate threshold for each experiment and model."""
    return thresholds.cost_curve(
        _read_valid_scores(spark, data_dir),
        _MODEL_KEYS,
        MisclassificationCosts(fn_cost, fp_cost),
    )


def optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Find the minimum-cost threshold for rejecting applicants, per experiment and model."""
    return thresholds.optimal_threshold(
        _read_valid_scores(spark, data_dir),
        _MODEL_KEYS,
        MisclassificationCosts(fn_cost, fp_cost),
    )


def optimal_threshold_approx(
    spark: SparkSession,
    data_dir: str,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Find a threshold for each family whose cost exceeds the minimum by at most 1% plus 5, without a sort."""
    tolerance = score_grid.CostTolerance(relative=0.01, absolute=5.0)
    best_thresholds = score_grid.search_thresholds(
        _read_valid_scores(spark, data_dir),
        _FAMILY_KEYS,
        [MisclassificationCosts(fn_cost, fp_cost)],
        tolerance,
    )
    return best_thresholds.drop("fn_cost", "fp_cost")


def threshold_by_cost_ratio(
    spark: SparkSession, data_dir: str, fn_costs: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute each family's optimal threshold and rejection rate for each false negative (missed default) cost."""
    if any(fn_cost != int(fn_cost) for fn_cost in fn_costs):
        raise ValueError(
            "fn_costs must be whole numbers; optimal_threshold takes any costs"
        )
    scenarios = [MisclassificationCosts(fn_cost, 1) for fn_cost in fn_costs]
    return score_grid.search_thresholds(
        _read_valid_scores(spark, data_dir), _FAMILY_KEYS, scenarios
    ).select(
        *_FAMILY_KEYS,
        col("fn_cost").cast("int"),
        "threshold",
        "cost",
        *OUTCOMES,
        ((col("tp") + col("fp")) / col("cases")).alias("refusal_rate"),
    )


def threshold_cross_check(
    spark: SparkSession,
    data_dir: str,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Cross-validate threshold selection by evaluating each fold at the minimum-cost threshold of the other folds."""
    return thresholds.cross_check_threshold(
        _read_valid_scores(spark, data_dir),
        _MODEL_KEYS,
        MisclassificationCosts(fn_cost, fp_cost),
    )


def select_and_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
) -> DataFrame:
    """Select each experiment's best family, find its minimum-cost threshold, and write one JSON line per experiment."""
    scores = _read_valid_scores(spark, data_dir)
    range_boundaries = compute_range_boundaries(scores, "score", _MODEL_KEYS)
    best_models = (
        _rank_families_by_auc(scores, range_boundaries)
        .filter("position = 1")
        .select(*_MODEL_KEYS, col("mean_auc").alias("cv_auc"))
    )
    best_model_scores = scores.join(broadcast_if_small(best_models), list(_MODEL_KEYS))
    summaries = thresholds.optimal_threshold(
        best_model_scores,
        best_models.columns,
        MisclassificationCosts(fn_cost, fp_cost),
        range_boundaries,
    ).select(
        "experiment_id",
        col("model_name").alias("best_model_name"),
        "cv_auc",
        case_count().alias("samples"),
        "threshold",
        struct(
            lit(float(fn_cost)).alias("fn_cost"),
            lit(float(fp_cost)).alias("fp_cost"),
            col("cost").alias("opt_cost"),
        ).alias("costs"),
        "precision",
        "recall",
        "f1",
    )
    saved_summaries = Output(spark, output_dir).table("summaries", summaries, "json")
    return saved_summaries.withColumn("costs", col("costs.opt_cost")).withColumnRenamed(
        "costs", "opt_cost"
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def _rank_families_by_auc(
    scores: DataFrame, range_boundaries: Sequence[float] | None = None
) -> DataFrame:
    summaries = metrics.summarize_folds(
        metrics.roc_auc(scores, _FOLD_KEYS, range_boundaries), _MODEL_KEYS
    )
    return metrics.rank_families(summaries, ["experiment_id"])
