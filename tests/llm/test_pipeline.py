import random

import pytest

import corpus_pipeline
from riskloom.llm import bpe, frames
from riskloom.llm.jobs import load_bpe_vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import column, make_df, stored

BENCHMARK_ITEM = random_text(random.Random(1), 20)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_pipeline_applies_every_stage(
    spark, data_dir, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    clean_texts = [random_text(rng, 200) for _ in range(20)]
    # Fake password for testing.
    text_with_secret = random_text(rng, 100) + " password=made-up-value"
    texts_to_drop = [
        "short",
        random_text(rng, 100).replace(" ", "### "),
        perturb_text(rng, clean_texts[3], 1),
        f"{random_text(rng, 90)} {BENCHMARK_ITEM}",
    ]
    documents(spark, [*clean_texts, text_with_secret, *texts_to_drop]).write.parquet(
        f"{data_dir}/documents.parquet", "overwrite"
    )

    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert [len(stored(tmp_path / name)) for name, _ in corpus_pipeline.STAGES] == [
        23,
        22,
        21,
        21,
        21,
    ]
    decoded_df = bpe.decode(result_df, load_bpe_vocabulary()).orderBy("doc_id")
    assert column(decoded_df, "decoded") == [
        *clean_texts,
        text_with_secret.replace("password=made-up-value", "[REDACTED]"),
    ]
    assert all(column(result_df, "round_trips"))


@pytest.mark.parametrize(
    "stage, left", list(zip(dict(corpus_pipeline.STAGES).values(), [3, 4, 5, 5, 5]))
)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, stage, left):
    rng = random.Random(3)
    duplicate_row = (1, random_text(rng, 80), "en", "web", 1)
    edge_case_rows = [
        (None,) * 5,
        (2, "", "", "", 0),
        duplicate_row,
        duplicate_row,
        (None, random_text(rng, 50_000), None, None, None),
    ]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, edge_case_rows),
        "rejected",
        "identity",
        "leaks",
        "secrets",
        "token_ids",
    )
    result_df = stage(spark, df, data_dir)
    assert len(result_df.collect()) == left
    assert result_df.dtypes == df.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert stage(spark, df.limit(0), data_dir).collect() == []
