"""Jobs that query tracked experiment runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from riskloom.functions.run_entries import metric, numeric_parameter, parameter
from riskloom.operators import runs
from riskloom.sources.tables import read_table


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    metric_name: str = "auc",
    ascending: bool = False,
) -> DataFrame:
    """Rank each experiment's models by a metric of their most recent training run."""
    return runs.build_leaderboard(
        read_table(spark, data_dir, "experiment_runs"), metric_name, ascending
    )


def search_results(
    spark: SparkSession,
    data_dir: str,
    where: str = "status = 'FINISHED' AND cv_auc > 0.75 AND learning_rate <= 0.1",
    order_by: Sequence[str] = ("-cv_auc",),
    numeric_parameters: Sequence[str] = ("learning_rate",),
    text_parameters: Sequence[str] = (),
    metrics: Sequence[str] = ("cv_auc",),
) -> DataFrame:
    """Filter and sort each experiment's runs. Defaults to finished, high-AUC runs with a low learning rate, best first.

    ``where`` is a Spark SQL predicate on the run columns and the selected parameters and metrics. ``order_by`` accepts
    the same names; prefix a name with ``-`` to sort in descending order.
    """
    extractors = (
        (numeric_parameter, numeric_parameters),
        (parameter, text_parameters),
        (metric, metrics),
    )
    fields = {name: extract(name) for extract, names in extractors for name in names}
    sort_exprs = [
        desc(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]
    return runs.search_runs(
        read_table(spark, data_dir, "experiment_runs"), fields, where, sort_exprs
    )


def best_trial_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from past searches for each experiment and model family."""
    return runs.get_best_trials(read_table(spark, data_dir, "experiment_runs"))
