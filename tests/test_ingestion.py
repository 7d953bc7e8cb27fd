"""Tests for CSV ingestion. All CSV lines here, including the malformed ones, are synthetic."""

import gzip
import json
from collections import Counter

import pandas as pd
import pytest

from riskloom.operators.sampling import compute_split_sizes
from riskloom.plans import ingestion, ingestion_sql, serving
from riskloom.sources.csv_delivery import write_delivery, open_delivery
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    records,
    run_sql,
    stored,
    write_with_source_schema,
)


def test_csv_folder_load_infers_types_and_overwrites_on_rerun(spark, tmp_path, caplog):
    delivery_dir = tmp_path / "delivery"
    output_dir = tmp_path / "output"
    delivery_dir.mkdir()
    (delivery_dir / "bureau.csv").write_bytes(
        b'ID,DEBT,NOTE\r\n1,NA,"a, ""b"""\r\n2,2.5,XNA\r\n\r\n3\r\n4,1,x,extra\r\n'
    )
    for _ in range(2):
        report = {
            row["table_name"]: row
            for row in records(
                ingestion.load_csv_folder(spark, str(delivery_dir), output_dir)
            )
        }
    assert list(report["bureau"].values()) == ["bureau", "loaded", 1, 3, 3, 1, 3]
    assert list(report["bureau_balance"].values()) == [
        "bureau_balance",
        "missing",
        0,
        0,
        0,
        0,
        0,
    ]
    assert "table bureau_balance is not in the delivery" in caplog.text
    assert_same_rows(
        stored(output_dir / "bureau.parquet"),
        [
            {"ID": 1, "DEBT": None, "NOTE": 'a, "b"'},
            {"ID": 2, "DEBT": 2.5, "NOTE": "XNA"},
            {"ID": 3, "DEBT": None, "NOTE": None},
        ],
    )
    [rejected] = stored(output_dir / "quarantine")
    assert rejected == {
        "table_name": "bureau",
        "line": "4,1,x,extra",
        "reason": "too_many_fields",
    }


def test_tables_with_uppercase_and_dotted_column_names_can_be_modelled(
    spark, small_dir, tmp_path
):
    for name in ("application_train", "application_test"):
        pdf = pd.read_parquet(f"{small_dir}/{name}.parquet").rename(
            columns={"car_age": "car age.1"}
        )
        pdf.rename(columns=str.upper).to_csv(tmp_path / f"{name}.csv", index=False)
    ingestion.load_csv_folder(spark, str(tmp_path), tmp_path / "data")
    scores = records(serving.register_and_serve(spark, str(tmp_path / "data")))
    assert len(scores) == 80 and all(
        row["score"] == row["score_before_saving"] for row in scores
    )


def test_case_insensitive_duplicate_columns_are_suffixed_and_empty_files_skipped(
    spark, tmp_path
):
    (tmp_path / "bureau.csv").mkdir()
    (tmp_path / "bureau.csv" / "one.csv").write_text("ID,id,ID_2\n1,a,2\n")
    (tmp_path / "bureau.csv" / "empty.csv").touch()
    (tmp_path / "bureau_balance.csv").touch()
    report_df = ingestion.load_csv_folder(
        spark, str(tmp_path), output_dir := tmp_path / "output"
    )
    assert [tuple(row) for row in report_df.where("status = 'loaded'").collect()] == [
        ("bureau", "loaded", 1, 3, 1, 0, 0)
    ]
    assert stored(output_dir / "bureau.parquet") == [{"ID": 1, "id_3": "a", "ID_2": 2}]
    assert json.loads((output_dir / "renamed_columns.json").read_text()) == {
        "bureau": {"id": "id_3"}
    }


def test_mismatched_headers_within_a_table_raise(spark, tmp_path):
    (tmp_path / "bureau.csv").mkdir()
    (tmp_path / "bureau.csv" / "one.csv").write_text("A,B\n1,2\n")
    (tmp_path / "bureau.csv" / "two.csv.gz").write_bytes(gzip.compress(b"B,A\n1,2\n"))
    with pytest.raises(ValueError, match="same header"):
        open_delivery(spark, str(tmp_path), ["bureau"])


def test_large_file_is_split_into_parts_and_read_back_as_one_file(spark, tmp_path):
    lines = ["A,B", *(f"{n},x" for n in range(24)), "A,B"]
    schema = "table_name string, file_id bigint, line_no bigint, line string"
    lines_df = make_df(spark, schema, [("t", 7, *line) for line in enumerate(lines)])
    write_delivery(lines_df, str(tmp_path / "d"), lines_per_part=10)
    table = open_delivery(spark, str(tmp_path / "d"), ["t"])["t"]
    assert len(list(tmp_path.rglob("part-*"))) == 3
    assert (table.files, table.header) == (1, "A,B")
    assert sorted(column(table.records, "line")) == sorted(lines[1:])


def test_every_record_is_either_accepted_or_quarantined_with_a_reason(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        accepted_count = ingestion.ingest_applications(
            spark, awkward_dir, tmp_path
        ).count()
    rejected = stored(tmp_path / "quarantine")
    source_rows_sql = "SELECT 1 FROM csv_lines WHERE table_name = 'application_train' AND line_no > 0 AND line <> ''"
    assert accepted_count + len(rejected) == len(run_sql(awkward_dir, source_rows_sql))
    reasons = {row["line"]: row["reason"] for row in rejected}
    assert [
        reasons[line] for line in ("NULL,0", "4,+1", "6.0,1", "13,0" + "," * 31)
    ] == [
        "missing_sk_id_curr",
        "invalid_target",
        "invalid_sk_id_curr",
        "too_many_fields",
    ]


def test_ingested_applications_are_prepared_with_exact_stratified_split_sizes(
    spark, awkward_dir, tmp_path
):
    rows = records(ingestion.data_preparation(spark, awkward_dir, tmp_path))
    split_counts = Counter((row.pop("split"), row["target"]) for row in rows)
    assert_same_rows(
        rows, run_sql(awkward_dir, ingestion_sql.PREPARED_INGESTED_APPLICATIONS)
    )
    label_counts = Counter(row["target"] for row in rows)
    for split, sizes in compute_split_sizes(label_counts[0], label_counts[1]).items():
        assert (split_counts[split, 0], split_counts[split, 1]) == sizes
        assert len(stored(tmp_path / "prepared" / f"split={split}")) == sum(sizes)


@pytest.mark.parametrize(
    ("table", "error"),
    [("bureau", FileNotFoundError), ("application_train", ValueError)],
    ids=["absent", "header"],
)
def test_missing_applications_table_or_invalid_header_fails_the_job(
    spark, small_dir, tmp_path, table, error
):
    write_with_source_schema(
        small_dir,
        tmp_path,
        "csv_lines",
        [{"file_id": 1, "table_name": table, "line_no": 0, "line": "A,B"}],
    )
    with pytest.raises(error):
        ingestion.data_preparation(spark, str(tmp_path))
