import csv
import json

import numpy as np
import pytest

from riskloom.conventions import MODEL_FAMILIES
from riskloom.models.scoring import decide
from riskloom.plans import explanation, serving
from riskloom.plans.common_sql import FEATURES
from riskloom.sources.tables import read_table
from tests.support import records, stored

SHORT_FIT_SETTINGS = {
    "forest": {"trees": 10},
    "boost_leaf": {"max_rounds": 8, "leaves": 8, "learning_rate": 0.3},
    "boost_weighted": {"max_rounds": 8, "max_depth": 3, "learning_rate": 0.3},
    "mlp": {"max_epochs": 8},
}


def labels_and_scores(
    rows: list[dict], label_col: str = "target", **filters
) -> tuple[list, list]:
    matching_rows = [row for row in rows if filters.items() <= row.items()]
    return [row[label_col] for row in matching_rows], [
        row["score"] for row in matching_rows
    ]


def logged(run: dict, metric_name: str) -> list[float]:
    return [entry["value"] for entry in run["metrics"] if entry["name"] == metric_name]


def test_strongest_external_score_ranks_among_top_features(spark, medium_dir, tmp_path):
    comparison = records(
        explanation.explain_trained_models(
            spark, medium_dir, tmp_path, SHORT_FIT_SETTINGS
        )
    )
    importances = {row["feature"]: row for row in comparison}
    assert sorted(importances) == sorted(FEATURES)
    assert all(importances["flag_mobile"][family] == 0 for family in MODEL_FAMILIES)
    for family in ("forest", "boost_leaf", "boost_weighted"):
        assert (
            "ext_score_2"
            in sorted(importances, key=lambda feature: importances[feature][family])[
                -3:
            ]
        )
    assert len(stored(tmp_path / "top_features")) == 100
    assert (
        sum(row["row_count"] for row in stored(tmp_path / "feature_bins")) == 37 * 3000
    )


def test_served_model_scores_match_scores_before_saving(spark, awkward_dir, tmp_path):
    rows = records(serving.register_and_serve(spark, awkward_dir, tmp_path))
    assert len(rows) == len(stored(f"{awkward_dir}/application_test.parquet"))
    for row in rows:
        assert 0 <= row["score"] == row["score_before_saving"] <= 1
        assert (row["deployment"], row["prediction"]) == (
            "risk_model_prod",
            row["score"] >= row["threshold"],
        )

    store_dir = str(tmp_path / "models")
    rescored_rows = records(
        serving.batch_score(
            spark,
            awkward_dir,
            tmp_path,
            deployment="risk_model_prod",
            store_dir=store_dir,
        )
    )
    assert {r["sk_id_curr"]: r["prediction"] for r in rescored_rows} == {
        r["sk_id_curr"]: r["prediction"] for r in rows
    }
    shapes = [
        (call["input_shape"], call["prediction_shape"])
        for call in stored(tmp_path / "call_log.parquet")
    ]
    assert shapes == [([len(rows), 37], [len(rows), 2])] * 2
