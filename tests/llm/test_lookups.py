import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha1

from riskloom.llm import frames, lookups, stages
from riskloom.llm.frames import MaterializedTable
from riskloom.llm.lookups import LookupTable
from riskloom.llm.secret_scan import SecretLedger
from tests.llm.corpus import (
    documents,
    random_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import make_df

# Fake credential for testing.
SECRET = "0123456789abcdef" * 2


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(str, df.collect()))


def count_shuffled_string_rows(df: DataFrame) -> int:
    """Execute the query and count the rows written by shuffles that include a string column."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        types = (field.dataType().typeName() for field in node.schema().fields())
        shuffles_strings = node.nodeName() == "Exchange" and "string" in types
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_strings
            else 0
        )
        children = node.children()
        return rows_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "max_blocks", [100, 1, 0], ids=["roomy filter", "crowded filter", "no filter"]
)
def test_lookup_join_matches_spark_join_for_each_join_type(
    spark, no_broadcasts, monkeypatch, max_blocks
):
    monkeypatch.setattr(lookups, "_MAX_BLOCKS", max_blocks)
    ids = [*range(-1500, 1500), *[3] * 1500, None, None]
    df = with_conflicting_columns(
        make_df(spark, "id bigint", zip(ids)), "filter_block", "filter_words", "a.b"
    )
    lookup_df = make_df(
        spark,
        "key bigint, found array<int>",
        [(key, [1]) for key in (*range(-1500, 1500, 3), 6, None)],
    )
    lookup = LookupTable(MaterializedTable.of(lookup_df, 16), "key")
    for how in ("inner", "left", "left_anti"):
        joined_df = lookup.join(df, col("id"), how)
        expected_df = df.join(lookup_df, df.id == lookup_df.key, how).drop("key")
        assert joined_df.dtypes == expected_df.dtypes and collect_multiset(
            joined_df
        ) == collect_multiset(expected_df)


def test_join_handles_empty_inputs_and_rejects_invalid_arguments(spark, no_broadcasts):
    empty_lookup, populated_lookup = (
        LookupTable(MaterializedTable.of(spark.range(count).toDF("key"), 8), "key")
        for count in (0, 9)
    )
    assert empty_lookup.join(spark.range(5), col("id"), "left_anti").count() == 5
    assert populated_lookup.join(spark.range(0), col("id"), "left").collect() == []
    with pytest.raises(TypeError):
        populated_lookup.join(spark.range(5), col("id").cast("int"))
    with pytest.raises(ValueError):
        populated_lookup.join(spark.range(5), col("id"), "full")


def test_most_unmatched_rows_skip_the_shuffle(spark, no_broadcasts):
    df = spark.range(100_000).withColumn("text", sha1(col("id").cast("string")))
    lookup = LookupTable(
        MaterializedTable.of(spark.range(0, 100_000, 20).toDF("key"), 8), "key"
    )
    assert (
        5000
        <= count_shuffled_string_rows(lookup.join(df, col("id"), "left_anti"))
        < 5000 + 1500
    )


def test_secret_scan_shuffles_only_texts_that_are_new_or_need_redaction(
    spark, no_broadcasts, monkeypatch, tmp_path
):
    texts = [f"note {i} {SECRET if i % 50 == 0 else ''}" for i in range(2000)]
    documents(spark, texts).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    ledger.update(history_df.filter("doc_id < 1900"))

    scan_inputs, original_scan = [], ledger._scan
    monkeypatch.setattr(
        ledger,
        "_scan",
        lambda pending_df: scan_inputs.append(pending_df) or original_scan(pending_df),
    )
    findings_df = ledger.find(history_df).select("doc_id", "secrets")
    assert 100 <= count_shuffled_string_rows(scan_inputs[0]) < 150
    assert (
        count_shuffled_string_rows(findings_df) == 0
        and findings_df.filter("size(secrets) > 0").count() == 40
    )
    assert 40 <= count_shuffled_string_rows(ledger.redact(history_df)) < 80


@pytest.mark.parametrize(
    "stage", [stages.filter_quality, stages.deduplicate, stages.redact_secrets]
)
def test_stage_returns_same_rows_without_broadcast(spark, monkeypatch, stage):
    rng = random.Random(1)
    texts = [random_text(rng, 120) for _ in range(30)]
    texts += [
        texts[0],
        texts[1],
        perturb_text(rng, texts[2], 1),
        f"{random_text(rng, 90)} {SECRET}",
        "too short",
        "",
        None,
    ]
    ids = [*range(30), 0, None, 32, 33, None, 35, 36]
    df = with_conflicting_columns(
        documents(spark, texts, ids).coalesce(2), "identity", "rejected", "filter_words"
    )
    expected = collect_multiset(stage(spark, df, ""))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert collect_multiset(stage(spark, df, "")) == expected != collect_multiset(df)
