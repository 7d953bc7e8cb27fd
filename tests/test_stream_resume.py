"""A stream resumed after a crash, with new input and different batching, must match one run over the full table."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.plans import (
    evaluation_sql,
    monitoring_sql,
    streams,
    streams_sql,
    tracking_sql,
)
from riskloom.sources import versioned
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.requests import read_call_log
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    records,
    run_sql,
    stored,
    write_with_source_schema,
)

# Maps each job to its input table, the table it writes last, and its reference SQL query.
STREAMS = {
    streams.stream_score_and_log: (
        "scoring_requests",
        "call_log",
        streams_sql.REQUEST_DECISIONS,
    ),
    streams.stream_decision_quality: (
        "scoring_requests",
        "decision_quality",
        streams_sql.DECISION_QUALITY,
    ),
    streams.stream_decline_reasons: (
        "scoring_requests",
        "decline_reasons",
        streams_sql.DECLINE_REASONS,
    ),
    streams.stream_monitoring_stats: (
        "call_log",
        "statistics",
        monitoring_sql.DEPLOYMENT_STATISTICS,
    ),
    streams.stream_daily_traffic: (
        "call_log",
        "daily_traffic",
        streams_sql.DAILY_TRAFFIC,
    ),
    streams.stream_tracked_models: (
        "experiment_runs",
        "tracked_models",
        tracking_sql.LATEST_TRAINING_RESULTS,
    ),
    streams.stream_optimal_threshold: (
        "holdout_scores",
        "thresholds",
        evaluation_sql.OPTIMAL_FAMILY_THRESHOLDS,
    ),
}


def make_data_folder(source_dir: str, folder: Path) -> Path:
    folder.mkdir()
    for name in ("deployments", "model_registry"):
        (folder / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    return folder


def interrupt_last_batch(output_dir: Path, table_name: str) -> None:
    """Delete the last batch's commit markers to simulate a crash after writing its files but before committing."""
    batch_id = max(
        int(path.name)
        for path in (output_dir / "checkpoint" / "commits").glob("[0-9]*")
    )
    markers = [
        f"checkpoint/commits/{batch_id}",
        f"{table_name}/version={batch_id}/_SUCCESS",
        f"{table_name}/_spark_metadata/{batch_id}",
    ]
    for marker in (output_dir / name for name in markers):
        marker.unlink(missing_ok=True)
        marker.with_name(f".{marker.name}.crc").unlink(missing_ok=True)


def run_grow_and_resume(
    spark, job, layout: str, source_dir: str, folder: Path
) -> list[dict]:
    input_name, output_name, _ = STREAMS[job]
    full_table = pq.read_table(f"{source_dir}/{input_name}.parquet")
    data_dir = make_data_folder(source_dir, folder / "data")
    early, late = (
        full_table.take(list(range(offset, len(full_table), 2))) for offset in (0, 1)
    )
    input_path = data_dir / f"{input_name}.parquet"
    output_dir = folder / "output"
    if layout == "folder":
        input_path.mkdir()
    pq.write_table(
        early, input_path / "early.parquet" if layout == "folder" else input_path
    )
    job(spark, data_dir, output_dir, batches=2)
    interrupt_last_batch(output_dir, output_name)
    pq.write_table(
        *(
            (late, input_path / "late.parquet")
            if layout == "folder"
            else (full_table, input_path)
        )
    )
    return records(job(spark, data_dir, output_dir, batches=1))


@pytest.fixture(scope="module")
def resumed(spark, small_dir, tmp_path_factory):
    """Return a future per (job, layout) case. Cases run concurrently because each mostly waits on small Spark stages."""
    folders = {
        (job, layout): tmp_path_factory.mktemp(layout)
        for job in STREAMS
        for layout in ("file", "folder")
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            case: pool.submit(
                run_grow_and_resume, spark, *case, small_dir, folders[case]
            )
            for case in folders
        }


@pytest.mark.parametrize("layout", ["file", "folder"])
@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_resumed_stream_matches_batch_query_over_full_table(
    resumed, small_dir, job, layout
):
    assert_same_rows(resumed[job, layout].result(), run_sql(small_dir, STREAMS[job][2]))


def test_watermark_drops_late_calls_and_modified_input_file_fails_job(
    spark, small_dir, tmp_path
):
    def write_partition(partition: str, year: int, call_ids: range) -> None:
        rows = (
            {"call_id": call_id, "deployment": "d", "called_at": datetime(year, 1, 1)}
            for call_id in call_ids
        )
        write_with_source_schema(
            small_dir,
            tmp_path / "call_log.parquet" / f"part={partition}",
            "call_log",
            rows,
        )

    (tmp_path / "call_log.parquet").mkdir()
    for partition, year, call_ids in [("a", 2025, range(2)), ("b", 2020, range(2, 5))]:
        write_partition(partition, year, call_ids)
        traffic_df = streams.stream_daily_traffic(
            spark, tmp_path, tmp_path / "output", horizon="30 days"
        )
    assert column(traffic_df, "calls") == [2]
    write_partition("a", 2025, range(99))
    with pytest.raises(ValueError, match="has since changed"):
        streams.stream_daily_traffic(
            spark, tmp_path, tmp_path / "output", horizon="30 days"
        )


@pytest.fixture
def folders_read(monkeypatch):
    """Record how many directories each versioned table read opens, with the compaction fan-in set to three."""
    counts, original_read = [], VersionedTable._read
    monkeypatch.setattr(versioned, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(
        VersionedTable,
        "_read",
        lambda table, folders: counts.append(len(folders))
        or original_read(table, folders),
    )
    return counts


def split_into_ten_files(source_dir: str, folder: Path, name: str) -> Path:
    """Split the table round-robin into ten files so that each batch revisits calls and scores from earlier batches."""
    full_table = pq.read_table(f"{source_dir}/{name}.parquet")
    data_dir = make_data_folder(source_dir, folder / "data")
    (data_dir / f"{name}.parquet").mkdir()
    for offset in range(10):
        pq.write_table(
            full_table.take(list(range(offset, len(full_table), 10))),
            data_dir / f"{name}.parquet/{offset}.parquet",
        )
    return data_dir


def test_call_logging_does_not_rescan_full_history(
    spark, small_dir, tmp_path, folders_read
):
    streams.stream_score_and_log(
        spark,
        split_into_ten_files(small_dir, tmp_path, "scoring_requests"),
        tmp_path,
        batches=10,
    )
    assert folders_read == [3, 3, 3, 3, 10], "four merges, and then the result"
    assert_same_rows(
        records(read_call_log(spark, tmp_path)),
        run_sql(small_dir, monitoring_sql.SERVED_CALL_RECORDS),
    )


def test_threshold_tracking_does_not_rescan_full_history(
    spark, small_dir, tmp_path, folders_read
):
    streams.stream_optimal_threshold(
        spark,
        split_into_ten_files(small_dir, tmp_path, "holdout_scores"),
        tmp_path,
        batches=10,
    )
    assert max(folders_read) == 3
    expected = run_sql(small_dir, evaluation_sql.OPTIMAL_FAMILY_THRESHOLDS)
    assert_same_rows(stored(tmp_path / "thresholds" / "version=9"), expected)


def test_compaction_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGED_AT_ONCE", 2)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(7):
        table.write(
            make_df(
                spark,
                "key int, value int",
                [(version, version), (version + 1, version)],
            ).coalesce(1)
        )
        table.compact(lambda df: versioned.newest_rows(df, ["key"]))
    assert dict(table.upserted(["key"]).collect()) == {
        key: min(key, 6) for key in range(8)
    }
    assert len(table.appended().inputFiles()) == 3
