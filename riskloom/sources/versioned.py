"""Versioned Parquet tables, stored as one numbered folder per version."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from riskloom.sources import files

MERGED_AT_ONCE = 8

_PREFIX = "version="


class VersionedTable:
    """A Parquet table stored as ``version=N`` partitions. Supports only one writer at a time.

    A version holds either a full snapshot (read with :meth:`latest`) or one batch of changes (read with
    :meth:`appended` or :meth:`upserted`). Readers only see committed versions. Writes are idempotent for a stream that
    uses the batch ID as the version, so retrying a failed batch does not duplicate rows. If ``schema`` is given,
    columns added after a batch was written are read as null for that batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.children(self.spark, self.folder)
        versions = sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )
        # Versions are written sequentially, so only the latest can be uncommitted.
        if versions and not files.exists(
            self.spark, f"{self._path(versions[-1])}/_SUCCESS"
        ):
            versions.pop()
        return versions

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``rows`` as the given version (by default the next one) and read them back."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._path(version), mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(self._path(version))

    def latest(
        self, before: int | None = None, schema: StructType | str | None = None
    ) -> DataFrame | None:
        """Read the latest version, or the latest one below ``before``. Return ``None`` if there is none."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return (
            self.spark.read.load(self._path(versions[-1]), "parquet", schema)
            if versions
            else None
        )

    def appended(self) -> DataFrame:
        """Return the union of all versions, reading compacted data where available."""
        return self._history().drop("version")

    def upserted(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key across all versions. Keys must be unique within a version."""
        if len(self.versions()) == 1:
            return self.appended()
        return newest_rows(self._history(), keys)

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Recursively compact every ``MERGED_AT_ONCE`` versions into one, so that readers scan fewer folders.

        ``merge_fn`` takes rows with a ``version`` column and returns the compacted rows without that column. The source
        versions are not deleted, because retried batches and in-flight readers may still need them.
        """
        next_level = self._coarser()
        pending_groups = range(
            len(next_level.versions()), len(self.versions()) // MERGED_AT_ONCE
        )
        for group in pending_groups:
            next_level.write(
                merge_fn(
                    self._read(
                        range(group * MERGED_AT_ONCE, (group + 1) * MERGED_AT_ONCE)
                    )
                ),
                group,
            )
        if pending_groups:
            next_level.compact(merge_fn)

    def _coarser(self) -> "VersionedTable":
        return VersionedTable(self.spark, f"{self.folder}/merged", self.schema)

    def _history(self) -> DataFrame:
        if not (versions := self.versions()):
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        if not (num_compacted := MERGED_AT_ONCE * len(self._coarser().versions())):
            return self._read(versions)
        compacted_df = (
            self._coarser()
            ._history()
            .withColumn("version", col("version") * MERGED_AT_ONCE)
        )
        return (
            compacted_df.unionByName(self._read(versions[num_compacted:]))
            if versions[num_compacted:]
            else compacted_df
        )

    def _read(self, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.load(
            list(map(self._path, versions)),
            "parquet",
            self.schema,
            basePath=self.folder,
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{_PREFIX}{version}"


def newest_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each key, dropping the ``version`` column."""
    row_struct = struct(*history.drop("version").columns)
    return (
        history.groupBy(*keys)
        .agg(max_by(row_struct, "version").alias("row"))
        .select("row.*")
    )
