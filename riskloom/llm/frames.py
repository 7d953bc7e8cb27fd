"""DataFrame and column helpers for the corpus operators. None of them starts a Python worker on the executors."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    transform,
)

from riskloom.runtime import BROADCAST_BYTES, checkpoint

_OVERHEAD_BYTES_PER_ROW = 48
_BYTES_PER_TASK = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is reused or referenced inside a lambda."""
    return transform(array(value), func)[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


@dataclass(frozen=True)
class MaterializedTable:
    """A table checkpointed to shared storage, with its row ``count``, ``size`` in bytes and any extra ``measures``."""

    rows: DataFrame
    count: int
    size: int
    measures: Mapping[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, row_bytes: Column | int, **measures: Column) -> Self:
        """Materialize a DataFrame, observing its metrics during the write to avoid a second scan."""
        observation = Observation()
        aggregates = {
            "count": F.count("*"),
            "size": F.sum(lit(row_bytes).cast("long")),
            **measures,
        }
        checkpointed = checkpoint(
            rows.observe(
                observation, *(value.alias(name) for name, value in aggregates.items())
            )
        )
        metrics = observation.get
        count = metrics.pop("count")
        size = (metrics.pop("size") or 0) + _OVERHEAD_BYTES_PER_ROW * count
        # Never coalesce to one partition: Spark would skip downstream shuffles and run those steps in a single task.
        return cls(
            checkpointed.coalesce(2 + size // _BYTES_PER_TASK), count, size, metrics
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The rows as the lookup side of a join, with a broadcast hint if they fit the broadcast threshold.

        Larger tables use a sort-merge join. A checkpointed table has no partitioning to preserve, so adaptive query
        execution can still split skewed partitions on the other side.
        """
        return broadcast(self.rows) if self.fits_broadcast else self.rows.hint("merge")


def store(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize a DataFrame and read it back, coalesced according to its size."""
    return MaterializedTable.of(rows, row_bytes).rows


def join_side(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize the lookup side of a join, adding a broadcast hint only if it fits the broadcast threshold."""
    return MaterializedTable.of(rows, row_bytes).join_side


def group_key(columns: Sequence[str]) -> Column:
    """Encode columns as a null-safe composite string key. Keys are equal if and only if all column values are."""
    return to_json(struct(*columns))
