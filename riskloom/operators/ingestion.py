"""Parse CSV lines into typed rows, with schema inference and rejection of malformed records.

A record is a row with a ``line`` column holding a non-empty, non-header line of a file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.functions.text_fields import (
    field_value,
    is_number,
    parse_as,
    split_fields,
    unescape,
)

TOO_MANY_FIELDS = "too_many_fields"


def profile_columns(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer each column's type from all records of its table, using a single scan across all tables.

    Both inputs have ``table_name`` and ``line``; ``headers`` has one row per table. Records with more fields than
    the header only contribute to ``rejected_rows``. A column is ``string`` if any value is non-numeric, ``bigint``
    if every record holds an integer, and ``double`` otherwise.
    """
    value = col("value")
    field_counts = (
        records.select("table_name", split_fields(col("line")).alias("fields"))
        .select("table_name", size("fields").alias("length"), "fields")
        .select(
            "table_name", "length", posexplode_outer("fields").alias("index", "field")
        )
        .withColumn("value", field_value(col("field")))
        # Also group by record length so headers can be joined to the aggregates instead of the raw records.
        .groupBy("table_name", "length", "index")
        .agg(
            count("*").alias("cells"),
            count(value).alias("values"),
            count_if(is_number(value)).alias("numbers"),
            count(parse_as(value, "bigint")).alias("wholes"),
        )
    )
    names = split_fields(col("line"))
    header_columns = headers.select(
        "table_name",
        size(names).alias("width"),
        posexplode(names).alias("index", "name"),
    )
    fits_header = col("length") <= col("width")
    totals = (
        header_columns.join(field_counts, ["table_name", "index"], "left")
        .groupBy("table_name", "index", "name")
        .agg(
            *(
                _sum_where(fits_header, name).alias(name)
                for name in ("cells", "values", "numbers", "wholes")
            ),
            _sum_where(~fits_header, "cells").alias("rejected_rows"),
        )
        .withColumn("row_count", F.max("cells").over(Window.partitionBy("table_name")))
    )
    row_count = col("row_count")
    text_count = col("values") - col("numbers")
    inferred_type = (
        when(text_count > 0, "string")
        .when((row_count > 0) & (col("wholes") == row_count), "bigint")
        .otherwise("double")
    )
    return totals.select(
        "table_name",
        (col("index") + 1).alias("position"),
        unescape(col("name")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        (row_count - col("values")).alias("missing_count"),
        text_count.alias("text_count"),
        "row_count",
        "rejected_rows",
    )


def find_records_with_extra_fields(records: DataFrame, num_columns: int) -> DataFrame:
    """Return the records with more than ``num_columns`` fields, tagged with a rejection ``reason``."""
    return records.filter(size(split_fields(col("line"))) > num_columns).withColumn(
        "reason", lit(TOO_MANY_FIELDS)
    )


def deduplicate_column_names(header: Sequence[str]) -> dict[str, str]:
    """Map header names to unique column names. Spark is case-insensitive, so ``id`` after ``ID`` becomes ``id_2``."""
    original_names = {name.lower() for name in header}
    used_names = set()
    name_mapping = {}
    for name in header:
        name_mapping[name], suffix = name, 1
        while name_mapping[name].lower() in used_names or (
            suffix > 1 and name_mapping[name].lower() in original_names
        ):
            name_mapping[name] = f"{name}_{(suffix := suffix + 1)}"
        used_names.add(name_mapping[name].lower())
    return name_mapping


def parse_records(records: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse records into columns of the given names and types, dropping records with extra fields."""
    split_df = _split_fields(records.select("line"), len(column_types)).filter(
        col("_length") <= len(column_types)
    )
    return split_df.select(*_cast_fields(column_types))


def validate_header(header: Sequence[str], expected: Sequence[str]) -> None:
    """Raise ``ValueError`` unless the header lists the expected columns in order, ignoring case."""
    if [name.lower() for name in header] != [name.lower() for name in expected]:
        raise ValueError(
            f"the header lists {list(header)}, but {list(expected)} was expected"
        )


def validate_labelled_records(
    records: DataFrame,
    column_types: Mapping[str, str],
    key: str = ID_COLUMN,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Add the typed columns and a rejection ``reason``, which is null for valid records.

    The first failed check sets the reason: too many fields, missing key, label other than 0 or 1, type mismatch.
    """
    raw_fields = {name: col(f"_{index}") for index, name in enumerate(column_types)}
    reason = (
        when(col("_length") > len(column_types), TOO_MANY_FIELDS)
        .when(raw_fields[key].isNull(), f"missing_{key}")
        .when(
            raw_fields[label].isNull() | ~raw_fields[label].isin("0", "1"),
            f"invalid_{label}",
        )
    )
    for name in (
        name for name, type_name in column_types.items() if type_name != "string"
    ):
        reason = reason.when(
            raw_fields[name].isNotNull() & isnull(name), f"invalid_{name}"
        )
    typed_df = _split_fields(records, len(column_types)).select(
        "*", *_cast_fields(column_types)
    )
    return typed_df.select(*records.columns, *column_types, reason.alias("reason"))


def _split_fields(records: DataFrame, num_columns: int) -> DataFrame:
    """Add each record's field count as ``_length`` and its first ``num_columns`` values as ``_0``, ``_1``, ..."""
    # Exploding a single-element array blocks predicate pushdown, which would re-evaluate the split in later filters.
    split_df = records.withColumn(
        "_fields", explode(array(transform(split_fields(col("line")), field_value)))
    )
    return split_df.selectExpr(
        "*",
        "size(_fields) AS _length",
        *(f"get(_fields, {i}) AS _{i}" for i in range(num_columns)),
    )


def _cast_fields(column_types: Mapping[str, str]) -> list[Column]:
    return [
        parse_as(col(f"_{index}"), type_name).alias(name)
        for index, (name, type_name) in enumerate(column_types.items())
    ]


def _sum_where(condition: Column, count_column: str) -> Column:
    return F.sum(when(condition, col(count_column)).otherwise(0))
