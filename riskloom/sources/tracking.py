"""Log experiment runs and scoring calls using the schemas that the tracking and monitoring jobs read."""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.conventions import utc_now
from riskloom.operators.monitoring import build_call_shapes
from riskloom.runtime import create_small_df
from riskloom.sources.output import Output
from riskloom.sources.tables import FEATURE_COUNT, SCHEMAS

_append_lock = threading.Lock()


@dataclass(frozen=True)
class Run:
    """A completed experiment run. A metric may be a list of values, logged in order; ``None`` values are skipped."""

    kind: str
    model_name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | Sequence[float | None] | None]
    start_time: datetime = field(default_factory=utc_now)


def record_runs(output: Output, runs: Iterable[Run], experiment_id: int = 0) -> None:
    """Append runs to the output's ``experiment_runs`` table, making the folder a valid input for run queries."""
    records = [
        {
            "run_id": uuid.uuid4().hex,
            "experiment_id": experiment_id,
            "run_kind": run.kind,
            "model_name": run.model_name,
            "status": "FINISHED",
            "start_time": run.start_time,
            "params": [
                (name, v if isinstance(v, str) else json.dumps(v))
                for name, v in run.params.items()
            ],
            "metrics": [
                (name, float(value))
                for name, values in run.metrics.items()
                for value in (values if isinstance(values, Sequence) else [values])
                if value is not None
            ],
        }
        for run in runs
    ]
    runs_df = create_small_df(output.spark, records, SCHEMAS["experiment_runs"])
    append_rows(runs_df.hint("rebalance"), output.path("experiment_runs.parquet"))


def record_call(
    output: Output, deployment: str, family: str, row_count: int, metadata: Mapping
) -> None:
    """Append one call that scored ``row_count`` applications to the output's ``call_log`` table."""
    now = utc_now()
    call = {
        "call_id": uuid.uuid4().int >> 65,
        "deployment": deployment,
        "called_at": now,
        "received_at": now,
    }
    call_df = create_small_df(
        output.spark,
        [call | {"metadata": json.dumps(dict(metadata))}],
        SCHEMAS["call_log"],
    )
    shape_cols = build_call_shapes(
        lit(row_count).cast("bigint"), FEATURE_COUNT, lit(family)
    )
    append_rows(call_df.withColumns(shape_cols), output.path("call_log.parquet"))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table under a lock.

    Concurrent writes to the same path share a staging directory, which the first write to commit deletes.
    """
    with _append_lock:
        df.write.parquet(path, mode="append")
