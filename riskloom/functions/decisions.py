"""Convert scores to decisions, and confusion counts to costs and classification metrics."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count_if

from riskloom.functions.columns import nan_to_null, divide_or_zero

OUTCOMES = ("tp", "fp", "tn", "fn")


@dataclass(frozen=True)
class MisclassificationCosts:
    """Business cost of a missed default (``fn``) and of a wrongly rejected application (``fp``)."""

    fn: float = 5.0
    fp: float = 1.0

    def __post_init__(self) -> None:
        if not (self.fn >= 0 and self.fp >= 0):
            raise ValueError("costs must not be negative")

    def of(self, false_negatives: Column, false_positives: Column) -> Column:
        return false_negatives * float(self.fn) + false_positives * float(self.fp)

    def total(self) -> Column:
        """Return the total cost from a row's ``fn`` and ``fp`` count columns."""
        return self.of(col("fn"), col("fp"))

    def summed(self, label: Column, prediction: Column) -> Column:
        """Return an aggregate expression for the total cost of the predictions."""
        return self.of(
            count_if((label == 1) & (prediction == 0)),
            count_if((label == 0) & (prediction == 1)),
        )


DEFAULT_COSTS = MisclassificationCosts()


def apply_threshold(score: Column, threshold: Column | float) -> Column:
    """Return 1 (reject) if the score is at or above the threshold, else 0. Null and NaN scores return null."""
    return (nan_to_null(score) >= threshold).cast("int")


def class_probabilities(score: Column) -> Column:
    """Return the probabilities of repayment and default as an array, in that order."""
    return array(1 - score, score)


def predict_class(score: Column) -> Column:
    """Return the more probable class. A score of exactly 0.5 predicts repayment."""
    return (nan_to_null(score) > 0.5).cast("int")


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``tn`` and ``fn``. Labels other than 0 or 1 are ignored."""
    cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def case_count() -> Column:
    """Return the sum of a row's confusion counts."""
    return col("tp") + col("fp") + col("tn") + col("fn")


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, each 0 where undefined."""
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }
