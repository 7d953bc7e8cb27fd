import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.functions.decisions import (
    MisclassificationCosts,
    apply_threshold,
    predict_class,
)
from riskloom.operators import metrics, ordering
from riskloom.plans import evaluation, evaluation_sql
from tests.support import (
    assert_same_rows,
    column,
    cost_at_threshold,
    make_df,
    read_json_lines,
    physical_plan,
    records,
    run_sql,
)

SCORES = st.sampled_from([0.0, 0.25, 0.25 + 1e-12, 0.5, 1.0]) | st.floats(0, 1)
GROUPS = st.lists(
    st.lists(st.tuples(st.integers(0, 1), SCORES), min_size=1, max_size=12),
    min_size=10,
    max_size=20,
)


@pytest.fixture
def example(spark):
    rows = zip([0, 0, 1, 0, 0, 1, 0, 1], [0.1, 0.2, 0.3, 0.3, 0.5, 0.7, 0.8, 0.9])
    return make_df(spark, "label int, score double", rows)


def test_apply_threshold_is_inclusive_and_predict_class_is_exclusive(spark):
    df = make_df(spark, "score double", [(0.5,), (0.6,), (float("nan"),)])
    predictions_df = df.select(
        apply_threshold(col("score"), 0.5).alias("a"),
        predict_class(col("score")).alias("b"),
    )
    assert (column(predictions_df, "a"), column(predictions_df, "b")) == (
        [1, 1, None],
        [0, 1, None],
    )


def test_negative_costs_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        MisclassificationCosts(-1, 1)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (evaluation.cost_curve, evaluation_sql.COST_CURVES),
        (evaluation.threshold_cross_check, evaluation_sql.CROSS_VALIDATED_THRESHOLDS),
        (evaluation.threshold_by_cost_ratio, evaluation_sql.THRESHOLDS_BY_COST_RATIO),
    ],
    ids=["curve", "cross check", "cost ratios"],
)
def test_results_match_sql_when_groups_are_range_partitioned(
    spark, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(ordering, "_MIN_RANGE_ROWS", 100)
    assert_same_rows(records(job(spark, awkward_dir)), run_sql(awkward_dir, statement))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_auc_and_precision_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row["model_name"]: row
        for row in run_sql(data_dir, evaluation_sql.FAMILY_RANKING_METRICS)
    }
    estimates = records(evaluation.roc_auc_approx(spark, data_dir))
    assert sorted(row["model_name"] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row == pytest.approx(exact[row["model_name"]], abs=0.005)
        assert row["auc"] == pytest.approx(exact[row["model_name"]]["auc"], abs=0.001)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_optimal_threshold_cost_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    min_costs = {
        row["model_name"]: row["cost"]
        for row in run_sql(data_dir, evaluation_sql.OPTIMAL_FAMILY_THRESHOLDS)
    }
    scored_rows = run_sql(data_dir, f"FROM {evaluation_sql.VALID_SCORES}")
    actual = records(evaluation.optimal_threshold_approx(spark, data_dir))
    assert len(actual) == len(min_costs)
    for row in actual:
        labels, scores = zip(
            *(
                (r["label"], r["score"])
                for r in scored_rows
                if r["model_name"] == row["model_name"]
            )
        )
        assert row["cases"] == len(labels)
        assert (
            row["cost"]
            == cost_at_threshold(row["threshold"], labels, scores)
            <= 1.01 * min_costs[row["model_name"]] + 5
        )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = physical_plan(evaluation.pr_curve(spark, small_dir))
    assert (
        "struct<model_name:string,label:int,score:double>" in plan
        and "In(label, [0,1])" in plan
    )


def test_summaries_have_nested_costs_and_are_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    evaluation.select_and_threshold(spark, small_dir, tmp_path)
    result = records(
        evaluation.select_and_threshold(spark, small_dir, tmp_path, fn_cost=10)
    )
    written = {
        summary["experiment_id"]: summary["costs"]
        for summary in read_json_lines(tmp_path / "summaries")
    }
    assert len(read_json_lines(tmp_path / "summaries")) == len(result)
    assert written == {
        r["experiment_id"]: {"fn_cost": 10, "fp_cost": 1, "opt_cost": r["opt_cost"]}
        for r in result
    }


@pytest.mark.parametrize("range_rows", [100, 100_000], ids=["ranges", "whole groups"])
def test_threshold_cross_check_repartitions_large_tables_to_bound_task_size(
    spark, awkward_dir, monkeypatch, range_rows
):
    monkeypatch.setattr(ordering, "_MIN_RANGE_ROWS", range_rows)
    monkeypatch.setattr(ordering, "_TASK_ROWS", 500)
    assert ordering.estimate_num_partitions(spark, 5_000_000) == 10_000
    result_df = evaluation.threshold_cross_check(spark, awkward_dir)
    assert physical_plan(result_df).count("REPARTITION_BY_NUM") >= 2
    assert_same_rows(
        records(result_df),
        run_sql(awkward_dir, evaluation_sql.CROSS_VALIDATED_THRESHOLDS),
    )
