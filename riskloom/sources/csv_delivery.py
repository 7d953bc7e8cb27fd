"""Read and write CSV deliveries, stored either as a folder or as a DataFrame of raw lines.

In a folder, table ``t`` is the file or folder ``t.csv``, or the partition ``table_name=t``. A lines DataFrame has the
columns ``table_name``, ``file_id``, ``line_no`` and ``line``. Every file starts with its table's header.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    transform,
)

from riskloom.functions.text_fields import split_fields, unescape
from riskloom.runtime import map_concurrently
from riskloom.sources import files

logger = logging.getLogger(__name__)

# Tables expected in a complete delivery.
EXPECTED_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "POS_CASH_balance",
    "installments_payments",
    "credit_card_balance",
)

LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class CsvTable:
    """An unparsed table from a delivery folder. ``records`` has the columns ``table_name`` and ``line``."""

    name: str
    header: str
    files: int
    records: DataFrame


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header lines and empty lines."""
    return lines_df.filter((col("line_no") > 0) & (col("line") != ""))


def filter_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return one header ``line`` per table."""
    return (
        lines_df.filter(col("line_no") == 0)
        .groupBy("table_name")
        .agg(F.min("line").alias("line"))
    )


def get_column_names(lines_df: DataFrame) -> list[str] | None:
    """Return the column names of the single table in ``lines_df``, or ``None`` if it has no files."""
    header = (
        lines_df.filter(col("line_no") == 0)
        .select(transform(split_fields(col("line")), unescape))
        .first()
    )
    return header[0] if header else None


def write_delivery(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write raw lines to a new delivery folder, splitting large files into parts that each include the header."""
    partition_cols = ["table_name", "file_id", "part"]
    parts_df = lines_df.withColumn("part", floor(col("line_no") / lines_per_part))
    headers_df = lines_df.filter(col("line_no") == 0)
    extra_headers_df = (
        parts_df.filter("part > 0")
        .select("file_id", "part")
        .distinct()
        .join(headers_df, "file_id")
    )
    (
        parts_df.unionByName(extra_headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )


def open_delivery(
    spark: SparkSession, folder: str, table_names: Sequence[str] = EXPECTED_TABLES
) -> dict[str, CsvTable]:
    """Read the given tables from a delivery folder. Missing or empty tables are skipped with a warning."""
    entries = files.children(spark, folder)
    paths = {}
    for name in table_names:
        matches = [
            f"{folder}/{entry}"
            for entry in entries
            if entry in (f"{name}.csv", f"table_name={name}")
        ]
        if matches:
            paths[name] = matches[0]
        else:
            logger.warning("table %s is not in the delivery at %s", name, folder)
    tables = map_concurrently(
        spark, lambda name: _open_table(spark, name, paths[name]), paths
    )
    return {table.name: table for table in tables if table}


def _open_table(spark: SparkSession, name: str, path: str) -> CsvTable | None:
    raw_df = spark.read.text(path)
    first_line = raw_df.filter("_metadata.file_block_start = 0").first()
    if first_line is None:
        logger.warning("table %s has only empty files at %s", name, path)
        return None
    header = first_line.value
    is_header = col("value") == header

    source_file_col = (
        "file_id" if "file_id" in raw_df.columns else "_metadata.file_path"
    )
    by_part = raw_df.groupBy(col(source_file_col).alias("file"), "_metadata.file_path")
    agg_exprs = count_distinct("file"), count("*"), F.sum("headers"), F.min("headers")
    file_count, part_count, header_count, min_headers = (
        by_part.agg(count_if(is_header).alias("headers")).agg(*agg_exprs).first()
    )
    if not min_headers:
        raise ValueError(f"the files of table {name} do not all have the same header")

    # Each part file has exactly one header. Any other matching lines are data records, so add them back.
    lines_df = raw_df.filter(~is_header & (col("value") != "")).select("value")
    if header_count > part_count:
        lines_df = lines_df.union(
            spark.range(header_count - part_count).select(lit(header))
        )
    return CsvTable(
        name,
        header,
        file_count,
        lines_df.select(lit(name), "value").toDF("table_name", "line"),
    )
