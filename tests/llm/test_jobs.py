"""Test the corpus jobs on the sample tables."""

import zlib
from collections import Counter

import pytest

from riskloom.cli import build_parser, discover_module_jobs
from riskloom.llm import jobs, jobs_sql
from riskloom.runtime import map_concurrently
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    stored,
    write_with_source_schema,
)


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(records(jobs.near_duplicate_groups(spark, medium_dir)), expected)
    assert sum(row["n_links"] > 0 for row in expected) > 50


def test_adaptive_thresholds_agree_with_held_out_labels(spark, medium_dir):
    results_by_id = {
        row["doc_id"]: row for row in records(jobs.quality_verdicts(spark, medium_dir))
    }
    labelled = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in stored(f"{medium_dir}/labels.parquet")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"]) for quality, row in labelled if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_benchmark_leaks_returns_exactly_the_contaminated_documents(spark, medium_dir):
    items = [item["text"].lower() for item in stored(f"{medium_dir}/benchmark.parquet")]
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in stored(f"{medium_dir}/documents.parquet")
    }
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        contaminated_ids
        and {row["doc_id"] for row in records(jobs.benchmark_leaks(spark, medium_dir))}
        == contaminated_ids
    )


def test_shards_include_document_size_and_checksum(spark, small_dir):
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in stored(f"{small_dir}/documents.parquet")
    }
    sharded = records(jobs.hilbert_shards(spark, small_dir))
    expected = {
        doc_id: (len(content) + 8, zlib.crc32(content))
        for doc_id, content in contents.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in sharded
    } == expected
    assert {row["shard"] for row in sharded} == set(range(24))


def test_shard_files_contain_full_documents_at_reported_locations(
    spark, small_dir, tmp_path
):
    result = records(jobs.hilbert_shards(spark, small_dir, output_dir=str(tmp_path)))
    locations = {
        row["doc_id"]: {name: row[name] for name in ("shard", "slot")} for row in result
    }
    expected = [
        row | locations[row["doc_id"]]
        for row in stored(f"{small_dir}/documents.parquet")
    ]
    assert_same_rows(
        records(spark.read.parquet(str(tmp_path / "shards")).select(*expected[0])),
        expected,
    )


@pytest.mark.parametrize("copies", [0, 2], ids=["empty", "odd"])
def test_table_jobs_handle_nulls_long_texts_and_duplicates(
    spark, small_dir, tmp_path, copies
):
    texts = [None, "", "A very long text. " * 20_000] * copies
    tables = {
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        "pages": [{"page_id": i, "url": text} for i, text in enumerate(texts)],
        "benchmark": [{"text": None}, {"text": "long text"}] * copies,
        "labels": [{"doc_id": 2, "toxic": 1}, {"doc_id": 1}] * copies,
        "embeddings": [{"vec_id": 1, "embedding": [0.5] * 64}, {"vec_id": 2}] * copies,
    }
    for name, rows in tables.items():
        write_with_source_schema(small_dir, tmp_path, name, rows)
    expected = {
        job: len(texts)
        for job in discover_module_jobs(jobs).values()
        if job is not jobs.normalise_web_archives
    }
    expected |= {
        jobs.benchmark_leaks: copies,
        jobs.embedding_clusters: copies,
        jobs.collocations: copies // 2,
    }
    counts = map_concurrently(
        spark, lambda job: len(records(job(spark, str(tmp_path)))), expected, threads=4
    )
    assert dict(zip(expected, counts)) == expected


def test_jobs_are_registered_as_cli_commands():
    options = build_parser(discover_module_jobs(jobs)).parse_args(
        ["hilbert_shards", "/data", "--shards", "5"]
    )
    assert (options.job, options.shards, len(discover_module_jobs(jobs))) == (
        jobs.hilbert_shards,
        5,
        13,
    )
