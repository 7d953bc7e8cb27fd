"""Jobs that ingest raw CSV files into typed tables and modelling datasets."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.operators.ingestion import (
    validate_labelled_records,
    find_records_with_extra_fields,
    profile_columns,
    validate_header,
    deduplicate_column_names,
    parse_records,
)
from riskloom.operators.preparation import Preprocessor
from riskloom.operators.sampling import stratified_split
from riskloom.runtime import (
    cached,
    collect_bounded,
    map_concurrently,
    create_small_df,
    union_all,
)
from riskloom.sources.csv_delivery import (
    EXPECTED_TABLES,
    get_column_names,
    filter_header_lines,
    write_delivery,
    open_delivery,
    filter_data_lines,
)
from riskloom.sources.files import scratch_folder
from riskloom.sources.output import Output
from riskloom.sources.tables import APPLICATION_COLUMNS, read_table

_MAX_COLUMNS = 100_000
_RECORD_KEYS = ("file_id", "line_no")
_LINES_SCHEMA = "table_name string, line string"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every raw CSV table from a full scan of its records."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return profile_columns(
        filter_data_lines(lines_df), filter_header_lines(lines_df)
    ).drop("row_count", "rejected_rows")


def load_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw lines to temporary CSV files and load the expected tables from them."""
    lines_df = read_table(spark, data_dir, "csv_lines").filter(
        col("table_name").isin(*EXPECTED_TABLES)
    )
    with scratch_folder(spark) as temp_dir:
        write_delivery(lines_df, f"{temp_dir}/delivery")
        return load_csv_folder(spark, f"{temp_dir}/delivery", output_dir)


def load_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the expected tables from a directory of CSV files, skipping missing ones, and report each table's size.

    Each table is written with its inferred schema as ``<table>.parquet``, so other jobs can use the output as their
    ``data_dir``. Records with more fields than the header go to ``quarantine``. Column names that differ only in case
    are numbered, and the mapping is saved in ``renamed_columns.json``. Empty files are skipped.
    """
    output = Output(spark, output_dir)
    tables = open_delivery(spark, data_dir)
    empty_lines_df = create_small_df(spark, [], _LINES_SCHEMA)
    headers_df = create_small_df(
        spark,
        ({"table_name": t.name, "line": t.header} for t in tables.values()),
        _LINES_SCHEMA,
    )
    profile_df = profile_columns(
        union_all([empty_lines_df, *(table.records for table in tables.values())]),
        headers_df,
    )
    columns_by_table = defaultdict(list)
    for column in sorted(
        collect_bounded(profile_df, _MAX_COLUMNS, "columns"),
        key=lambda column: column["position"],
    ):
        columns_by_table[column["table_name"]].append(column)

    output_dfs, renamed_columns = {}, {}
    for name, table in tables.items():
        name_mapping = deduplicate_column_names(
            [column["column_name"] for column in columns_by_table[name]]
        )
        column_types = {
            name_mapping[column["column_name"]]: column["inferred_type"]
            for column in columns_by_table[name]
        }
        output_dfs[f"{name}.parquet"] = parse_records(table.records, column_types)
        renamed_columns[name] = {
            old: new for old, new in name_mapping.items() if old != new
        }
    output.document("renamed_columns", renamed_columns)
    rejected_dfs = (
        find_records_with_extra_fields(tables[n].records, len(c))
        for n, c in columns_by_table.items()
        if c[0]["rejected_rows"]
    )
    output_dfs["quarantine"] = union_all(
        [find_records_with_extra_fields(empty_lines_df, 0), *rejected_dfs]
    )
    map_concurrently(spark, lambda item: output.table(*item), output_dfs.items())

    def summarise_table(name: str) -> dict:
        columns = columns_by_table[name]
        return {
            "table_name": name,
            "status": "loaded" if columns else "missing",
            "files": tables[name].files if columns else 0,
            "column_count": len(columns),
            "row_count": columns[0]["row_count"] if columns else 0,
            "rejected_rows": columns[0]["rejected_rows"] if columns else 0,
            "missing_values": sum(column["missing_count"] for column in columns),
        }

    return create_small_df(
        spark,
        map(summarise_table, EXPECTED_TABLES),
        "table_name string, status string, files bigint, column_count int, "
        "row_count bigint, rejected_rows bigint, missing_values bigint",
    )


def ingest_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw applications into a typed table and quarantine malformed records with a rejection reason."""
    output = Output(spark, output_dir)
    with _stage_valid_applications(spark, data_dir, output) as applications_df:
        return output.table(
            "application_train.parquet", applications_df.drop(*_RECORD_KEYS)
        )


def data_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the raw applications and write train, validation and test sets, partitioned by split.

    Source IDs may contain duplicates, so the split is keyed on file ID and line number.
    """
    output = Output(spark, output_dir)
    with _stage_valid_applications(spark, data_dir, output) as applications_df:
        preprocessor = Preprocessor.fit(applications_df.drop(*_RECORD_KEYS))
        preprocessor.save(spark, output.path("preparation.json"))
        transformed_df = preprocessor.transform(
            stratified_split(applications_df, keys=_RECORD_KEYS)
        )
        prepared_df = transformed_df.select(
            ID_COLUMN, LABEL_COLUMN, "split", *preprocessor.feature_names
        )
        return output.table("prepared", prepared_df, partition_by=["split"])


@contextmanager
def _stage_valid_applications(
    spark: SparkSession, data_dir: str, output: Output
) -> Iterator[DataFrame]:
    """Parse and cache the application records, quarantine the invalid ones, and yield the valid ones."""
    lines_df = read_table(spark, data_dir, "csv_lines").filter(
        col("table_name") == "application_train"
    )
    header = get_column_names(lines_df)
    if header is None:
        raise FileNotFoundError("the delivery has no application_train file")
    validate_header(header, list(APPLICATION_COLUMNS))

    is_rejected = col("reason").isNotNull()
    records_df = validate_labelled_records(
        filter_data_lines(lines_df).select(*_RECORD_KEYS, "line"), APPLICATION_COLUMNS
    )
    with cached(
        records_df.withColumn("line", when(is_rejected, col("line")))
    ) as validated_df:
        output.table(
            "quarantine",
            validated_df.filter(is_rejected).select(*_RECORD_KEYS, "line", "reason"),
        )
        yield validated_df.filter(~is_rejected).select(
            *_RECORD_KEYS, *APPLICATION_COLUMNS
        )
