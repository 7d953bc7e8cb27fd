"""Write job results to an output folder."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_temp_path
from riskloom.sources import files

logger = logging.getLogger(__name__)

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class Output:
    """Writer for named results under a single output folder.

    Rerunning a job on the same folder overwrites results with the same names and leaves everything else unchanged.
    If no folder is given, a new one is used under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "output")
        )
        logger.info("writing results to %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        path = self.path(name)
        options = _FORMAT_OPTIONS[file_format]
        df.write.save(
            path, file_format, "overwrite", list(partition_by) or None, **options
        )
        return self.spark.read.load(path, file_format, df.schema, **options).to(
            df.schema.toNullable()
        )

    def document(self, name: str, content: Any) -> None:
        """Write a small object, such as a summary or a list of names, to ``<name>.json``."""
        files.write_json_file(self.spark, self.path(f"{name}.json"), content)
