"""Test streaming scoring while deployments change."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from riskloom.models.lookup import find_model
from riskloom.models.serving import route_by_event_time, build_route_history
from riskloom.operators.registry import is_failed_action
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tables import SCHEMAS, read_table
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.jobs import read_stream
from riskloom.streaming.requests import score_as_deployed, read_call_log
from tests.support import column, make_df, records, stored, write_with_source_schema

NOON = datetime(2025, 1, 1, 12)
TICK = timedelta(microseconds=1)


class Desk:
    """Test harness with a request stream and a store of two model versions, the first deployed as ``desk``."""

    def __init__(self, spark, data_dir: str, folder):
        self.spark = spark
        self.tables = data_dir
        self.folder = folder
        self.store = ModelStore(spark, str(folder / "models"))
        registry_df = read_table(spark, data_dir, "model_registry")
        self.old = self.store.register(
            find_model(registry_df, "logistic"), "risk", version="old"
        ).model_id
        self.new = self.store.register(
            find_model(registry_df, "forest"), "risk", version="new"
        ).model_id
        self.store.adopt(
            registry_df,
            make_df(
                spark, SCHEMAS["deployments"], [("desk", "risk", "old", "active", NOON)]
            ),
        )
        (folder / "inbox").mkdir()
        requests_df = read_stream(
            spark, str(folder / "inbox"), SCHEMAS["scoring_requests"]
        )
        self.job = score_as_deployed(requests_df, self.store, str(folder / "stream"))

    def act(self, *actions: tuple) -> None:
        """Apply registry actions given as ``(id, type, version, deployment, timestamp)`` tuples."""
        rows = [
            (action_id, action_type, "risk", version, None, name, time)
            for action_id, action_type, version, name, time in actions
        ]
        self.store.apply_deployments(
            make_df(self.spark, SCHEMAS["registry_actions"], rows)
        )

    def call(self, call_times: dict[int, datetime], deployment: str = "desk") -> None:
        template = stored(f"{self.tables}/scoring_requests.parquet")[0] | {
            "deployment": deployment
        }
        rows = [
            template | {"request_id": key, "call_id": key, "called_at": time}
            for key, time in call_times.items()
        ]
        write_with_source_schema(self.tables, self.folder, "scoring_requests", rows)
        (self.folder / "scoring_requests.parquet").rename(
            self.folder / "inbox" / f"{max(call_times)}.parquet"
        )

    def served(self) -> list[tuple]:
        return sorted(
            (row["request_id"], row["model_id"]) for row in records(self.job.result())
        )


@pytest.fixture
def desk(spark, small_dir, tmp_path) -> Desk:
    return Desk(spark, small_dir, tmp_path)


def test_routes_by_latest_successful_action_as_of_event_time(spark, desk):
    later = NOON + timedelta(hours=1)
    first_action = 5, "deploy", "new", "desk", NOON
    desk.act(
        (3, "deploy", "old", "desk", later),
        (2, "deploy", "new", "desk", later),
        first_action,
        first_action,
    )
    noop_actions = (6, "deploy", "gone", "desk", NOON), (
        7,
        "promote",
        "old",
        "desk",
        NOON,
    )
    desk.act(first_action, *noop_actions, (8, "deploy", None, None, NOON))
    calls = [
        ("desk", NOON - TICK),
        ("desk", NOON),
        ("desk", later - TICK),
        ("desk", later),
    ]
    calls += [
        ("risk_deployment", NOON - TICK),
        ("risk_deployment", NOON),
        ("Desk", later),
        (None, later),
    ]
    requests_df = make_df(
        spark,
        "n int, deployment string, called_at timestamp_ntz",
        [(n, *c) for n, c in enumerate(calls)],
    )

    history_df = desk.store.deployment_history()
    unknown_route = (None, None, "unknown_deployment")
    routed_df = route_by_event_time(
        requests_df, build_route_history(history_df, desk.store.index())
    ).orderBy("n")
    assert [
        tuple(row)
        for row in routed_df.select("action_id", "model_id", "reason").collect()
    ] == [
        *(
            (None, desk.old, None),
            (5, desk.new, None),
            (5, desk.new, None),
            (3, desk.old, None),
        ),
        *(unknown_route, (8, desk.new, None), unknown_route, unknown_route),
    ]
    assert column(history_df.filter(is_failed_action()), "action_id") == [6]


def test_replayed_batch_keeps_original_routes_after_redeployment(
    spark, desk, monkeypatch
):
    original_write = VersionedTable.write

    def fail_call_log_write(table, df, version=None):
        if table.folder.endswith("call_log"):
            raise OSError("made-up failure")
        return original_write(table, df, version)

    desk.call({1: NOON})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(VersionedTable, "write", fail_call_log_write)
        desk.job.catch_up()
    [first_attempt] = records(desk.job.result())

    desk.act((1, "deploy", "new", "desk", NOON - TICK))
    desk.call({2: NOON})
    desk.job.catch_up()
    desk.job.catch_up()
    assert desk.served() == [(1, desk.old), (2, desk.new)] and first_attempt in records(
        desk.job.result()
    )
    assert sorted(
        column(read_call_log(spark, str(desk.folder / "stream")), "call_id")
    ) == [1, 2]
