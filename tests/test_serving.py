import numpy as np
import pytest

from riskloom.models.lookup import ModelNotFound, load_models
from riskloom.models.model import Model
from riskloom.models.predictors import LinearPredictor
from riskloom.models.scoring import decide
from riskloom.plans import monitoring, serving, tracking
from riskloom.runtime import map_concurrently
from riskloom.sources.model_store import ModelStore
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table
from riskloom.sources.tracking import Run, record_runs
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    physical_plan,
    records,
    stored,
    write_with_source_schema,
)


def make_age_model(weight: float) -> Model:
    return Model(
        "logistic",
        ("age",),
        {},
        LinearPredictor(np.array([weight]), 0.0),
        np.zeros((1, 1)),
        threshold=0.5,
    )


def test_model_store_persists_all_versions_and_serves_after_reopening(spark, tmp_path):
    writer = ModelStore(spark, str(tmp_path))
    with pytest.raises(ModelNotFound):
        writer.load("risk")
    writer.register(make_age_model(1.0), "risk", {"note": "first"}, version="v_z")
    writer.register(make_age_model(2.0), "risk", version="v_a")
    writer.promote("risk", "v_z", "staging")
    writer.deploy("risk")

    store = ModelStore(spark, str(tmp_path))
    assert (
        store.load("risk").predictor.weights,
        store.load("risk", "v_z").predictor.weights,
    ) == (2.0, 1.0)
    assert store.router().model_of("risk_deployment").version == "v_a"
    entries = {
        row["model_version"]: (row["stage"], row["status"], row["metadata"])
        for row in records(store.index())
    }
    assert entries == {
        "v_z": ("staging", "active", '{"note": "first"}'),
        "v_a": (None, "active", "{}"),
    }

    for action in (store.load, store.promote, store.deploy):
        with pytest.raises(ModelNotFound):
            action("risk", "v_unknown")
    with pytest.raises(ValueError, match="already in use"):
        store.register(make_age_model(3.0), "risk", version="v_a")


def test_linear_model_scores_in_jvm_with_column_pruning(spark, small_dir):
    plan = physical_plan(
        decide(
            read_table(spark, small_dir, "application_test"),
            make_age_model(1.0),
            ["sk_id_curr"],
        )
    )
    assert "struct<sk_id_curr:bigint,days_birth:bigint>" in plan
    assert "Python" not in plan and "Exchange" not in plan


def test_score_equal_to_threshold_is_declined(spark):
    df = make_df(spark, "days_birth bigint", [(0,), (400,)])
    assert column(decide(df, make_age_model(1.0), []), "prediction") == [1, 0]


def test_rejects_input_missing_required_column(spark):
    with pytest.raises(ValueError, match="lacks columns .* days_birth"):
        decide(make_df(spark, "amt_credit double", [(1.0,)]), make_age_model(1.0), [])


def test_rejects_family_without_saved_model(spark, small_dir):
    with pytest.raises(ModelNotFound, match="svm"):
        serving.predict_scores(spark, small_dir, ["logistic", "svm"])


def test_rejects_registry_exceeding_max_models(spark, small_dir, monkeypatch):
    monkeypatch.setattr("riskloom.models.lookup.MAX_MODELS", 5)
    with pytest.raises(ValueError, match="too many"):
        load_models(read_table(spark, small_dir, "model_registry"))


@pytest.mark.parametrize("deployment", ["shouting", "orphan", "nobody"])
def test_unserved_deployment_produces_no_scores_or_logs(
    spark, awkward_dir, tmp_path, deployment
):
    assert serving.batch_score(spark, awkward_dir, tmp_path, deployment).count() == 0
    assert not list(tmp_path.iterdir())


def test_rescoring_overwrites_scores_and_appends_to_call_log(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        serving.batch_score(spark, small_dir, tmp_path)
    assert len(stored(tmp_path / "scores")) == 80
    [statistics] = records(monitoring.monitoring_stats(spark, tmp_path))
    assert (statistics["total_predictions"], statistics["total_rows"]) == (2, 160)
    assert statistics["avg_prediction_columns"] is None


@pytest.mark.parametrize(
    ("job", "report", "failed"),
    [
        (serving.promote_models, "failed_promotions", {-4}),
        (serving.deploy_models, "failed_deployments", {-2, -3}),
    ],
    ids=["promotions", "deployments"],
)
def test_registry_actions_are_idempotent_and_report_failures(
    spark, awkward_dir, tmp_path, job, report, failed
):
    first_result = records(job(spark, awkward_dir, tmp_path))
    assert_same_rows(records(job(spark, awkward_dir, tmp_path)), first_result)
    assert {
        row["action_id"] for row in stored(tmp_path / report) if row["action_id"] < 0
    } == failed
    saved_models = load_models(ModelStore(spark, str(tmp_path / "models")).registry())
    original_models = load_models(read_table(spark, awkward_dir, "model_registry"))
    assert [model.definition() for model in saved_models] == [
        model.definition() for model in original_models
    ]


def test_prediction_log_rerun_writes_only_changes_from_late_requests(
    spark, small_dir, tmp_path
):
    early_dir = tmp_path / "early"
    for name in ("deployments", "model_registry", "scoring_requests"):
        rows = stored(f"{small_dir}/{name}.parquet")
        write_with_source_schema(
            small_dir,
            early_dir,
            name,
            rows[::2] if name == "scoring_requests" else rows,
        )
    monitoring.prediction_log(spark, early_dir, tmp_path)
    monitoring.prediction_log(spark, small_dir, tmp_path)
    final_rows = records(monitoring.prediction_log(spark, small_dir, tmp_path))
    assert_same_rows(final_rows, records(monitoring.prediction_log(spark, small_dir)))
    assert stored(tmp_path / "prediction_log" / "version=2") == []


def test_merge_call_log_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        monitoring.merge_call_log(spark, awkward_dir, tmp_path, limit=20)
    assert_same_rows(*(stored(tmp_path / "call_log" / f"version={n}") for n in (0, 1)))


def test_concurrently_recorded_runs_are_all_persisted(spark, tmp_path):
    output = Output(spark, tmp_path)
    map_concurrently(
        spark,
        lambda n: record_runs(output, [Run("trial", "mlp", {"n": n}, {})]),
        range(16),
    )
    assert len(stored(tmp_path / "experiment_runs.parquet")) == 16


def test_run_search_supports_custom_filter_and_sort_order(spark, awkward_dir):
    results_df = tracking.search_results(
        spark,
        awkward_dir,
        "experiment_id = 1 AND a IS NOT NULL",
        ["-a"],
        numeric_parameters=[],
        text_parameters=["a"],
    )
    assert column(results_df.orderBy("position"), "a") == ["4", "1"]
