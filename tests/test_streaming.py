from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import (
    evaluation_sql,
    monitoring_sql,
    serving_sql,
    streams,
    streams_sql,
)
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.calls import track_daily_traffic
from riskloom.streaming.jobs import read_stream
from riskloom.streaming.requests import read_call_log
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    records,
    run_sql,
    write_with_source_schema,
)


def crash_and_resume(job, spark, data_dir, output_dir, table_name: str, monkeypatch):
    """Fail the second micro-batch just after it writes ``table_name``, then rerun the job and return its rows."""
    original_write = VersionedTable.write

    def write_and_fail(self, df, version=None):
        result = original_write(self, df, version)
        if self.folder.endswith(table_name) and version == 1:
            raise OSError("made-up failure")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(VersionedTable, "write", write_and_fail)
        job(spark, data_dir, output_dir, batches=2)
    return records(job(spark, data_dir, output_dir, batches=2))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            streams.stream_monitoring_stats,
            "retained",
            monitoring_sql.DEPLOYMENT_STATISTICS,
        ),
        (streams.stream_daily_traffic, "daily_traffic", streams_sql.DAILY_TRAFFIC),
        (
            streams.stream_optimal_threshold,
            "grid",
            evaluation_sql.OPTIMAL_FAMILY_THRESHOLDS,
        ),
    ],
    ids=["statistics", "traffic", "thresholds"],
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, small_dir, tmp_path, monkeypatch, job, table, statement
):
    final_rows = crash_and_resume(job, spark, small_dir, tmp_path, table, monkeypatch)
    assert_same_rows(final_rows, run_sql(small_dir, statement))


def test_scores_call_log_and_unserved_requests_are_consistent_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scores = crash_and_resume(
        streams.stream_score_and_log,
        spark,
        awkward_dir,
        tmp_path,
        "scores",
        monkeypatch,
    )
    unserved_df = VersionedTable(spark, str(tmp_path / "unserved")).appended()
    assert_same_rows(scores, run_sql(awkward_dir, streams_sql.REQUEST_DECISIONS))
    assert_same_rows(
        records(read_call_log(spark, tmp_path)),
        run_sql(awkward_dir, monitoring_sql.SERVED_CALL_RECORDS),
    )
    assert_same_rows(
        records(unserved_df), run_sql(awkward_dir, serving_sql.UNSERVED_REQUESTS)
    )


@pytest.mark.parametrize(("horizon", "calls"), [(None, 3), ("30 days", 2)])
def test_deduplicates_calls_and_drops_late_calls_only_with_watermark(
    spark, small_dir, tmp_path, horizon, calls
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = track_daily_traffic(
        read_stream(spark, str(input_dir), SCHEMAS["call_log"]), str(tmp_path), horizon
    )
    for batch_id, events in enumerate(
        [[(1, 2025)], [(1, 2025), (2, 2025)], [(3, 2020)]]
    ):
        rows = (
            {"call_id": call_id, "deployment": "d", "called_at": datetime(year, 1, 1)}
            for call_id, year in events
        )
        write_with_source_schema(small_dir, input_dir / str(batch_id), "call_log", rows)
        job.catch_up()
    assert sum(column(job.result(), "calls")) == calls


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None
    table.write(make_df(spark, "key int, value string", [(1, "old"), (2, "old")]))
    (tmp_path / "version=1").mkdir()
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "version=1" / "part-0.parquet").write_text("half a file")
    assert table.versions() == [0] and table.appended().count() == 2

    table.write(make_df(spark, "key int, value string", [(2, None), (3, "new")]))
    assert column(table.upserted(["key"]).orderBy("key"), "value") == [
        "old",
        None,
        "new",
    ]
    assert column(table.latest(before=1), "value") == ["old", "old"]
