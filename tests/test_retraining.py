import json
from datetime import datetime

import pytest

from riskloom.models.scoring import with_scores
from riskloom.operators.outcomes import upsert_labelled_requests
from riskloom.sources.tables import read_table
from tests.support import make_df, records, stored, write_with_source_schema

OUTCOME_COLUMNS = ("candidate_threshold", "serving_cost", "candidate_cost", "promoted")


def write_tables(
    source_dir: str, folder, threshold: float, label: int | None = None
) -> None:
    """Write input tables with two deployments of the latest logistic model, using the given decision threshold."""
    for name in ("application_train", "scoring_requests"):
        overrides = {} if label is None else {"target": label}
        write_with_source_schema(
            source_dir,
            folder,
            name,
            (row | overrides for row in stored(f"{source_dir}/{name}.parquet")),
        )
    models = stored(f"{source_dir}/model_registry.parquet")
    write_with_source_schema(
        source_dir,
        folder,
        "model_registry",
        (model | {"threshold": threshold} for model in models),
    )
    route = {"model_name": "logistic", "model_version": "latest", "status": "active"}
    routes = (
        route | {"deployment": name, "deployed_at": datetime(2025, 1, 1)}
        for name in ("cash_prod", "follower")
    )
    write_with_source_schema(source_dir, folder, "deployments", routes)


def split_labels_and_scores(
    rows: list[dict], split: str, score_col: str
) -> tuple[list, list]:
    split_rows = [row for row in rows if row["split"] == split]
    return [row["target"] for row in split_rows], [row[score_col] for row in split_rows]


def test_upserts_latest_labelled_request_per_applicant(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    schema = "sk_id_curr bigint, target int, note string"
    applications_df = make_df(
        spark, schema, [(1, 0, "old"), (2, 0, "old"), (3, 1, "old")]
    )
    requests = [
        (9, early, 1, 0, "called earlier"),
        *[(5, late, 1, 1, None)] * 2,
        (4, late, 1, 0, "lower id"),
        (6, late, 2, None, "no outcome"),
        (7, late, 3, 2, "no label"),
        (8, late, None, 1, "no applicant"),
        (1, early, 4, 1, "new"),
        (2, late, 4, None, "no outcome"),
    ]
    requests_df = make_df(
        spark, f"request_id bigint, called_at timestamp_ntz, {schema}", requests
    )
    merged = sorted(
        map(tuple, upsert_labelled_requests(applications_df, requests_df).collect())
    )
    assert merged == [(1, 1, None), (2, 0, "old"), (3, 1, "old"), (4, 1, "new")]
