"""Train and cross-validate model families, and evaluate fits on their held-out rows."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from statistics import fmean, pstdev
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.conventions import LABEL_COLUMN
from riskloom.functions.decisions import MisclassificationCosts
from riskloom.models.external import ExternalPredictor
from riskloom.models.model import Model
from riskloom.models.predictors import Predictor
from riskloom.operators.metrics import roc_auc
from riskloom.operators.thresholds import optimal_threshold
from riskloom.runtime import cached, checkpoint, collect_bounded
from riskloom.sources.tracking import Run
from riskloom.training.dataset import FitSpec, FitResult, TrainingSet
from riskloom.training.families import ModelFamily

DEFAULT_FOLDS = 3


@dataclass(frozen=True)
class FoldAucs:
    """Held-out AUCs in fold order. A single-class fold has an AUC of None, which also makes the mean and std None."""

    values: Sequence[float | None]

    @property
    def mean(self) -> float | None:
        return fmean(self.values) if self.values and None not in self.values else None

    @property
    def std(self) -> float | None:
        return None if self.mean is None else pstdev(self.values)

    def metrics(self) -> dict:
        return {
            "fold_auc": list(self.values),
            "cv_auc": self.mean,
            "cv_auc_std": self.std,
        }


@dataclass(frozen=True)
class TrainingResult:
    """A model fitted on all training rows, with its validation AUC and optional cross-validation AUCs.

    ``scores`` holds the scored rows used to compute those AUCs, as returned by :func:`judge`.
    """

    model: Model
    params: Any
    fit_metrics: Mapping
    val_auc: float | None
    fold_aucs: FoldAucs
    scores: DataFrame

    def run(self) -> Run:
        """Build the experiment tracking record for this training run."""
        metrics = {**self.fit_metrics, "auc": self.val_auc, **self.fold_aucs.metrics()}
        return Run("training", self.model.family, asdict(self.params), metrics)


def train(
    data: TrainingSet,
    family: ModelFamily,
    settings: Mapping | None = None,
    folds: int = 0,
) -> TrainingResult:
    """Fit a model family and, in the same scans, cross-validate it on the ``folds`` that ``data`` was split into."""
    fits = [
        FitSpec(family.params(settings)),
        *make_fold_fits(family.params(family.in_folds, settings), folds),
    ]
    fit_results = family.fit(data, fits)
    scores, (val_auc, *fold_aucs) = judge(data, fits, fit_results)
    model = data.model(family.name, fit_results[0].predictor)
    return TrainingResult(
        model,
        fits[0].params,
        fit_results[0].metrics,
        val_auc,
        FoldAucs(fold_aucs),
        scores,
    )


def fit_family(
    data: TrainingSet, family: ModelFamily, settings: Mapping | None = None
) -> FitResult:
    """Fit a model family on all training rows without evaluating it."""
    return family.fit(data, [FitSpec(family.params(settings))])[0]


def select_best_family(results: Sequence[TrainingResult]) -> TrainingResult:
    """Return the result with the highest mean fold AUC, taking the first on ties."""
    return max(
        results,
        key=lambda result: (
            -1.0 if result.fold_aucs.mean is None else result.fold_aucs.mean
        ),
    )


def choose_threshold(
    data: TrainingSet, predictor: Predictor, costs: MisclassificationCosts
) -> dict:
    """Return the operating point with the lowest misclassification cost on the validation split."""
    if not data.sizes["validation"]:
        raise ValueError("there are no validation rows to choose a threshold on")
    with cached(_score_split(data, predictor, "validation")) as scored_df:
        return (
            optimal_threshold(scored_df, ["split"], costs)
            .drop("split")
            .first()
            .asDict()
        )


def compute_test_auc(data: TrainingSet, predictor: Predictor) -> float | None:
    """Compute a predictor's AUC on the test split."""
    with cached(_score_split(data, predictor, "test")) as scored_df:
        return roc_auc(scored_df, ["split"]).first().auc


def cross_validate(
    data: TrainingSet,
    family: ModelFamily,
    settings: Mapping | None = None,
    folds: int = DEFAULT_FOLDS,
) -> tuple[DataFrame, FoldAucs]:
    """Return the out-of-fold score of every training row, and the AUC of each fold.

    Boosted models also use the held-out fold for early stopping, which makes their AUC slightly optimistic.
    """
    fits = make_fold_fits(family.params(family.in_folds, settings), folds)
    scores, aucs = fit_and_evaluate(data, family, fits)
    return scores, FoldAucs(aucs)


def make_fold_fits(params: Any, folds: int) -> list[FitSpec]:
    """Create one fit spec per fold, each holding out that fold."""
    return [FitSpec(params, held_out=fold) for fold in range(folds)]


def judge(
    data: TrainingSet, fits: Sequence[FitSpec], fit_results: Sequence[FitResult]
) -> tuple[DataFrame, list[float | None]]:
    """Score each fit's held-out rows in one scan, as ``(key, part, label, fit, score)``, and compute exact AUCs."""
    fold_predictors = (
        (fit.held_out, result.predictor)
        for fit, result in zip(fits, fit_results, strict=True)
    )
    return _with_held_out_aucs(
        checkpoint(data.held_out_scores(dict(enumerate(fold_predictors)))), len(fits)
    )


def fit_and_evaluate(
    data: TrainingSet, family: ModelFamily, fits: Sequence[FitSpec]
) -> tuple[DataFrame, list[float | None]]:
    """Run the fits and return held-out scores and AUCs as :func:`judge` does, without keeping the models."""
    if family.score_held_out:
        return _with_held_out_aucs(family.score_held_out(data, fits), len(fits))
    return judge(data, fits, family.fit(data, fits))


def iter_completed_aucs(
    data: TrainingSet, family: ModelFamily, fits: Sequence[FitSpec]
) -> Iterator[dict[int, float | None]]:
    """Yield held-out AUCs keyed by fit index, incrementally if the family supports it and otherwise in one batch."""
    if family.stream_aucs:
        yield from family.stream_aucs(data, fits)
    elif family.score_held_out:
        yield dict(enumerate(fit_and_evaluate(data, family, fits)[1]))
    else:
        yield dict(
            enumerate(_compute_held_out_aucs(data, fits, family.fit(data, fits)))
        )


def _compute_held_out_aucs(
    data: TrainingSet, fits: Sequence[FitSpec], fit_results: Sequence[FitResult]
) -> list[float | None]:
    """Compute the same AUCs as :func:`judge`. Only external models need their scores materialised as a DataFrame."""
    if any(isinstance(result.predictor, ExternalPredictor) for result in fit_results):
        return judge(data, fits, fit_results)[1]
    return data.held_out_aucs(
        [
            (fit.held_out, result.predictor)
            for fit, result in zip(fits, fit_results, strict=True)
        ]
    )


def _with_held_out_aucs(
    scores: DataFrame, num_fits: int
) -> tuple[DataFrame, list[float | None]]:
    aucs = {
        row["fit"]: row["auc"]
        for row in collect_bounded(roc_auc(scores, ["fit"]), num_fits, "fits")
    }
    return scores, [aucs.get(index) for index in range(num_fits)]


def _score_split(data: TrainingSet, predictor: Predictor, split: str) -> DataFrame:
    return (
        data.scores(predictor)
        .filter(col("split") == split)
        .select("split", col(LABEL_COLUMN).alias("label"), "score")
    )
