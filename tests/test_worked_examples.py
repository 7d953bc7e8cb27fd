"""Test jobs against hand-calculated results on small tables."""

import math
from datetime import datetime

import pytest

from riskloom.plans import evaluation, explanation, monitoring, preparation, serving
from tests.support import write_with_source_schema

DAY = datetime(2025, 1, 1)

# Per-fold AUCs are 1 and 1/2 for the forest, and 0 and 1 for the logistic model.
SCORES = {
    ("forest", 0): [(1, 0.9), (0, 0.2)],
    ("forest", 1): [(1, 0.4), (0, 0.5), (0, 0.2), (None, 0.7), (1, math.nan)],
    ("logistic", 0): [(1, 0.1), (0, 0.3)],
    ("logistic", 1): [(1, 0.3), (0, 0.1)],
}
# One (cnt_children, late_payments, target, education) tuple per applicant.
APPLICANTS = [(0, 0, 0, "b"), (1, 0, 0, "a"), (3, 2, 0, "b"), (4, 2, 1, None)]


def make_stump(
    tree_id: int, threshold: float, left_value: float, right_value: float
) -> list[dict]:
    root = {
        "tree": tree_id,
        "node": 0,
        "feature": "cnt_children",
        "cut": threshold,
        "low": 1,
        "high": 2,
        "cover": 2,
    }
    return [
        root,
        *(
            {"tree": tree_id, "node": node, "leaf": leaf, "cover": 1}
            for node, leaf in [(1, left_value), (2, right_value)]
        ),
    ]


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    """Write the test tables and return a helper that runs a job and collects its sorted rows.

    The logistic margin is cnt_children - 2 * late_payments - 1, giving -1, 0, -2 and -1 for the four applicants.
    """
    inputs = [
        {"feature": "cnt_children", "weight": 1.0},
        {"feature": "late_payments", "weight": -2.0},
    ]
    base_model = {
        "model_version": "v",
        "registered_at": DAY,
        "threshold": 0.5,
        "inputs": inputs,
        "layers": [],
    }
    base_model |= {"background": [[0.0, 0.0], [2.0, 0.0]]}
    nodes = [
        *make_stump(0, 2, 0, 1),
        *make_stump(1, 3, 0, 1),
        *make_stump(2, 0, 5, 0),
        *make_stump(3, 3, 0, 9),
    ]
    applications = [
        {
            "sk_id_curr": key,
            "cnt_children": children,
            "late_payments": late,
            "target": target,
            "education": education,
        }
        for key, (children, late, target, education) in enumerate(APPLICANTS)
    ]
    calls = [
        (1, "a", 3),
        (2, "a", 1),
        (3, "a", 2),
        (4, "a", 2),
        (1, "a", 3),
        (5, "b", 1),
    ]
    tables = {
        "holdout_scores": [
            {
                "experiment_id": 1,
                "model_name": name,
                "fold": fold,
                "label": label,
                "score": score,
            }
            for (name, fold), samples in SCORES.items()
            for label, score in samples
        ],
        "application_train": applications,
        "application_test": [{"sk_id_curr": 9, "cnt_children": 5, "late_payments": 3}],
        "model_registry": [
            base_model
            | {"model_id": 1, "model_name": "logistic", "intercept": -1.0, "nodes": []},
            base_model
            | {
                "model_id": 2,
                "model_name": "boost_leaf",
                "intercept": -6.0,
                "nodes": nodes,
            },
        ],
        "deployments": [
            {
                "deployment": "d",
                "model_name": "logistic",
                "model_version": "v",
                "status": "active",
            }
        ],
        "scoring_requests": [
            row | {"request_id": row["sk_id_curr"], "deployment": "d"}
            for row in applications * 2
        ],
        "call_log": [
            {"call_id": key, "deployment": name, "called_at": DAY.replace(day=d)}
            for key, name, d in calls
        ],
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_with_source_schema(small_dir, data_dir, name, rows)

    def run_job(job, columns: str, condition: str = "true", **options) -> list:
        result_rows = (
            job(spark, str(data_dir), **options)
            .filter(condition)
            .select(*columns.split())
            .collect()
        )
        return [pytest.approx(tuple(row)) for row in sorted(result_rows)]

    return run_job


def test_confusion_matrix(run):
    cells = run(
        evaluation.confusion_matrix, "actual predicted cases", "model_name = 'forest'"
    )
    assert cells == [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 1)]


def test_classification_report(run):
    report = run(
        evaluation.classification_report,
        "entry precision recall f1 support accuracy auc",
        "model_name > 'g'",
    )
    assert report == [
        ("0", 1 / 2, 1, 2 / 3, 2, 1 / 2, 1 / 2),
        ("1", 0, 0, 0, 2, 1 / 2, 1 / 2),
        ("macro avg", 1 / 4, 1 / 2, 1 / 3, 4, 1 / 2, 1 / 2),
        ("weighted avg", 1 / 4, 1 / 2, 1 / 3, 4, 1 / 2, 1 / 2),
    ]


def test_precision_recall_curve(run):
    curve = run(
        evaluation.pr_curve, "threshold tp fp precision recall", "model_name = 'forest'"
    )
    assert curve == [
        (0.2, 2, 3, 2 / 5, 1),
        (0.4, 2, 1, 2 / 3, 1),
        (0.5, 1, 1, 1 / 2, 1 / 2),
        (0.9, 1, 0, 1, 1 / 2),
    ]


def test_cv_summary_and_best_model_selection(run):
    summary = run(evaluation.cv_summary, "position model_name folds mean_auc std_auc")
    assert summary == [(1, "forest", 2, 0.75, 0.25), (2, "logistic", 2, 0.5, 0.5)]
    best_model = run(
        evaluation.select_best_model, "best_model_name cv_auc runner_up auc_lead"
    )
    assert best_model == [("forest", 0.75, "logistic", 0.25)]


def test_cross_check_uses_out_of_fold_threshold(run):
    metrics = run(
        evaluation.threshold_cross_check,
        "fold threshold tp fp tn fn cost best_cost",
        "model_name < 'g'",
    )
    assert metrics == [(0, 0.4, 1, 0, 1, 0, 0, 0), (1, 0.9, 0, 0, 2, 1, 5, 1)]


def test_rejects_fractional_cost_ratio(run):
    with pytest.raises(ValueError, match="whole numbers"):
        run(evaluation.threshold_by_cost_ratio, "fn_cost", fn_costs=[1, 2.5])


def test_category_profile_and_class_weights(run):
    profile = run(
        preparation.category_profile,
        "position column_name value frequency distinct_values is_narrow",
    )
    assert profile == [
        (1, "education", "b", 2, 2, True),
        (2, "education", "a", 1, 2, True),
    ]
    assert run(preparation.balanced_weights, "target balanced_weight ratio_weight") == [
        (0, 2 / 3, 1)
    ] * 3 + [(1, 2, 3)]


def test_linear_shap_values_and_waterfall(run):
    shap_vs_training_data = run(explanation.shap_linear, "feature value phi base_value")
    assert shap_vs_training_data == [
        ("cnt_children", 5, 3, -1),
        ("late_payments", 3, -4, -1),
    ]
    shap_vs_background = run(
        explanation.shap_waterfall, "step feature phi start_value end_value"
    )
    assert shap_vs_background == [
        (1, "late_payments", -6, 0, -6),
        (2, "cnt_children", 4, -6, -2),
    ]


def test_early_stopping(run):
    curve = run(serving.early_stopping, "boost_round auc is_best", patience=1)
    assert curve == [(1, 5 / 6, False), (2, 1, True), (3, 2 / 3, False)]


def test_evaluate_registered_models(run):
    ranking = run(
        serving.evaluate_registered_models,
        "position model_id auc pr_auc tp fp tn fn cost",
    )
    assert ranking == [(1, 2, 1, 1, 1, 0, 3, 0, 0), (2, 1, 1 / 2, 1 / 3, 0, 1, 2, 1, 6)]


def test_retune_deployed_thresholds(run):
    retuned = run(
        serving.retune_deployed_thresholds,
        "labelled_requests saved_cost best_threshold best_cost",
    )
    assert retuned == [(4, 6, 1 / (1 + math.e), 2)]


def test_log_retention(run):
    retained_calls = run(
        monitoring.log_retention, "deployment recency call_id", limit=2
    )
    assert retained_calls == [("a", 1, 1), ("a", 2, 4), ("b", 1, 5)]
