"""Job that measures how sensitive a tuned model's results are to the seed, split sizes and number of folds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.conventions import LABEL_COLUMN
from riskloom.functions.decisions import DEFAULT_COSTS, MisclassificationCosts
from riskloom.operators.metrics import (
    auc_aggregate,
    confusion_aggregates,
    build_score_table,
)
from riskloom.operators.preparation import Preprocessor
from riskloom.plans.tuning import SECONDS, TRIALS, setting_schema, tune_families
from riskloom.runtime import map_concurrently, create_small_df
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table
from riskloom.training.dataset import TrainingSet
from riskloom.training.families import get_family
from riskloom.training.search import Budget
from riskloom.training.validation import choose_threshold, fit_family


class ExperimentDesign(NamedTuple):
    """An experiment configuration. The seed controls the split, folds and trials; percentages are of the full table."""

    seed: int
    test_percent: int
    validation_percent: int
    folds: int

    @property
    def folder(self) -> str:
        return f"seed{self.seed}_test{self.test_percent}_validation{self.validation_percent}_folds{self.folds}"


DESIGNS = (
    ExperimentDesign(42, 20, 20, 3),
    ExperimentDesign(7, 20, 20, 3),
    ExperimentDesign(42, 30, 10, 5),
)

# Limit concurrency because each running design caches its own copy of the preprocessed data.
_MAX_CONCURRENT_DESIGNS = 3


def repeat_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    designs: Sequence[Sequence[int]] = DESIGNS,
    family: str = "logistic",
    fn_cost: float = DEFAULT_COSTS.fn,
    fp_cost: float = DEFAULT_COSTS.fp,
    trials: int = TRIALS,
    seconds: float = SECONDS,
) -> DataFrame:
    """Repeat the split, hyperparameter search, refit and threshold selection per design to measure result stability.

    A design is ``[seed, test_percent, validation_percent, folds]``. Return one row per distinct design with its best
    hyperparameters and test set cost. Its trials and holdout scores are written to a subdirectory of ``designs``.
    """
    costs = MisclassificationCosts(fn_cost, fp_cost)
    budget = Budget(trials, seconds)
    model_family = get_family(family)
    unique_designs = list(
        dict.fromkeys(ExperimentDesign(*design) for design in designs)
    )
    if any(
        min(design.test_percent, design.validation_percent) < 1 or design.folds < 2
        for design in unique_designs
    ):
        raise ValueError(
            "every design needs test rows, validation rows and at least two folds"
        )
    applications_df = read_table(spark, data_dir, "application_train")
    output = Output(spark, output_dir)
    preprocessor = Preprocessor.fit(applications_df)

    def run_design(design: ExperimentDesign) -> dict:
        design_output = Output(spark, output.path(f"designs/{design.folder}"))
        split_fractions = design.test_percent / 100, design.validation_percent / 100
        with TrainingSet.split(
            applications_df, design.folds, design.seed, *split_fractions, preprocessor
        ) as dataset:
            [search_result] = tune_families(
                dataset, design_output, budget, design.folds, design.seed, [family]
            )
            predictor = fit_family(
                dataset, model_family, search_result.best.setting
            ).predictor
        threshold = choose_threshold(dataset, predictor, costs)["threshold"]
        holdout_df = design_output.table(
            "held_out_scores", dataset.scores(predictor).filter(col("split") != "train")
        )
        split_sizes = {f"{split}_rows": size for split, size in dataset.sizes.items()}
        tuning_summary = {
            "fold_aucs": search_result.best.aucs.values,
            "cv_auc": search_result.best.aucs.mean,
            "threshold": threshold,
        }
        return {
            **design._asdict(),
            **split_sizes,
            **search_result.best.setting,
            **tuning_summary,
            **_evaluate_on_test(holdout_df, threshold, costs),
        }

    return create_small_df(
        spark,
        map_concurrently(spark, run_design, unique_designs, _MAX_CONCURRENT_DESIGNS),
        "seed int, test_percent int, validation_percent int, folds int, "
        "train_rows bigint, validation_rows bigint, test_rows bigint, test_positives bigint, "
        f"{setting_schema(model_family)}, fold_aucs array<double>, cv_auc double, "
        "threshold double, test_cost double, test_auc double",
    )


def _evaluate_on_test(
    holdout_df: DataFrame, threshold: float, costs: MisclassificationCosts
) -> dict:
    test_df = holdout_df.filter(col("split") == "test").withColumnRenamed(
        LABEL_COLUMN, "label"
    )
    agg_exprs = (
        *confusion_aggregates(threshold),
        auc_aggregate().alias("test_auc"),
        F.sum("pos").alias("test_positives"),
    )
    metrics_df = build_score_table(test_df, ["split"]).groupBy("split").agg(*agg_exprs)
    return (
        metrics_df.select(
            "test_positives", costs.total().alias("test_cost"), "test_auc"
        )
        .first()
        .asDict()
    )
