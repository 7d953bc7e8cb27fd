"""Test helpers for comparing results, and brute-force reference implementations of the metrics."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.runtime import create_small_df


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def stored(path: Path | str) -> list[dict]:
    """Read the rows of a Parquet file or directory without Spark."""
    return pq.read_table(path).to_pylist()


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(folder.rglob("*.json"))
        for line in file.read_text().splitlines()
    ]


def write_with_source_schema(
    source_dir: Path | str, folder: Path, name: str, rows: Iterable[Mapping]
) -> None:
    """Write rows to table ``name`` in ``folder``, using the schema of the same table in ``source_dir``."""
    schema = pq.read_schema(f"{source_dir}/{name}.parquet")
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet")


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: Sequence[dict], expected: Sequence[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both results have the same column order and the same rows, ignoring row order."""
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {left}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    comparisons = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float(comparisons.mean() + 1) / 2 if comparisons.size else None


def cost_at_threshold(
    threshold: float, labels: Sequence[int], scores: Sequence[float], fn_cost: float = 5
) -> float:
    labels = np.asarray(labels)
    predicted_positive = np.asarray(scores) >= threshold
    return float(
        fn_cost * np.sum((labels == 1) & ~predicted_positive)
        + np.sum((labels == 0) & predicted_positive)
    )


def brute_force_min_cost(
    labels: Sequence[int], scores: Sequence[float], fn_cost: float = 5
) -> tuple[float, float]:
    """Return the minimum cost and the lowest threshold that achieves it."""
    return min(
        (cost_at_threshold(threshold, labels, scores, fn_cost), threshold)
        for threshold in {0.0, 1.0, *scores}
    )


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    rounded_floats = [
        round(value, 7) if math.isfinite(value) else 0
        for value in row.values()
        if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right
