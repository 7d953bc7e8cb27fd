"""Test the risk estimator against ground-truth labels and the toxicity classifier on held-out documents."""

import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pytest

from riskloom.llm import jobs, toxicity
from riskloom.llm.pu_learning import SparseExamples, estimate_class_risks, fit_weights
from riskloom.llm.toxicity import SampleLimits, fit_toxicity, score_toxicity
from riskloom.models.predictors import sigmoid
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import (
    column,
    make_df,
    pairwise_auc,
    physical_plan,
    records,
    stored,
    write_with_source_schema,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grok", "snarl", "ÄRGH", "blech", "phooey"]


def to_sparse_examples(x: np.ndarray) -> SparseExamples:
    return SparseExamples(len(x), *np.nonzero(x))


def make_synthetic_texts(seed: int, count: int) -> list[str]:
    """Generate random texts in which every fourth text contains toxic words."""
    rng = random.Random(seed)
    return [
        " ".join([random_text(rng, 30), *rng.sample(TOXIC_WORDS, 0 if n % 4 else 2)])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def confirmed(spark):
    """Return positive labels for a quarter of the toxic texts, leaving all other texts unlabelled."""
    return make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(0, 1200, 16)])


@pytest.fixture(scope="module")
def model(spark, confirmed):
    return fit_toxicity(
        documents(spark, make_synthetic_texts(0, 1200)), confirmed, prior=0.25
    )


def test_estimated_risks_and_gradients_match_ground_truth():
    rng = np.random.default_rng(0)
    x = rng.random((200, 4)) < 0.4
    label = rng.random(200) < 0.3
    weights = rng.normal(size=5)

    def true_risks(w: np.ndarray) -> np.ndarray:
        scores = sigmoid(x @ w[:-1] + w[-1])
        return np.array([np.mean(label * (1 - scores)), np.mean(~label * scores)])

    risks, grads = zip(
        *estimate_class_risks(
            to_sparse_examples(x[label]), to_sparse_examples(x), label.mean(), weights
        )
    )
    numeric_grads = [
        (true_risks(weights + step) - true_risks(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert risks == pytest.approx(true_risks(weights)) and np.transpose(
        grads
    ) == pytest.approx(np.array(numeric_grads))


def test_fit_keeps_risk_non_negative_instead_of_overfitting_positives():
    positives = to_sparse_examples(np.eye(20))
    unlabelled = to_sparse_examples(np.zeros((100, 20)))
    overfitted = np.append(np.full(20, 20.0), -10)
    fitted = fit_weights(positives, unlabelled, 20, 0.3)
    negative_risks = [
        estimate_class_risks(positives, unlabelled, 0.3, weights)[1][0]
        for weights in (overfitted, fitted)
    ]
    assert negative_risks == pytest.approx([-0.3, 0], abs=0.005)


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(spark, model):
    scores = column(
        score_toxicity(documents(spark, make_synthetic_texts(1, 400)), model).orderBy(
            "doc_id"
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [n % 4 == 0 for n in range(400)]


def test_scores_edge_case_rows_without_shuffle(spark, model):
    filler = "calm words " * 200_000
    texts = [
        None,
        "",
        " \n",
        filler,
        filler + "GROK, Snarl!",
        "«ärgh»—blech",
        "«ärgh»—blech",
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(
            documents(spark, texts, [None, 1, 2, 3, 4, 5, 5]), "score", "digest"
        ),
        model,
    )
    scores = column(scored_df, "score")
    assert (
        0 < scores[0] == scores[1] == scores[2] == scores[3] < 0.5 < scores[4]
        and 0.5 < scores[5] == scores[6]
    )
    assert set(column(scored_df, "digest")) == {
        "mine"
    } and "Exchange" not in physical_plan(scored_df)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_model_is_invariant_to_duplicates_invalid_labels_and_partitioning(
    spark, confirmed, model
):
    texts = make_synthetic_texts(0, 1200)
    duplicated_df = documents(
        spark,
        texts + [texts[0]] * 700 + [texts[1]] * 3,
        [*range(1899), 0, 1, None, None],
    )
    labels_df = confirmed.union(confirmed).union(
        make_df(spark, LABELS_SCHEMA, [(0, 0), (1, None), (None, 1), (9999, 1), (2, 0)])
    )
    conflicting_df = with_conflicting_columns(
        duplicated_df.repartition(7), "toxic", "digest", "count", "copies", "positive"
    )
    refitted = fit_toxicity(
        conflicting_df, with_conflicting_columns(labels_df, "text"), prior=0.25
    )
    assert np.array_equal(refitted.words, model.words) and np.array_equal(
        refitted.weights, model.weights
    )


def test_fit_respects_sample_limits(spark, confirmed, monkeypatch):
    captured_args = []
    monkeypatch.setattr(
        toxicity,
        "fit_weights",
        lambda *args: captured_args.extend(args) or fit_weights(*args),
    )
    fit_toxicity(
        documents(spark, [None, "", *make_synthetic_texts(0, 1200)[2:]]),
        confirmed,
        0.25,
        SampleLimits(50, 300, 4, 170),
    )
    positives, unlabelled, num_features, _ = captured_args
    assert (positives.count, unlabelled.count) == (50, 300)
    assert 0 < num_features < 4 and len(positives.rows) + len(unlabelled.rows) <= 170


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["grok", None], [(0, 0)])],
    ids=["empty", "all clean"],
)
def test_scores_are_zero_without_positive_labels(spark, texts, labels):
    empty_model = fit_toxicity(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert column(
        score_toxicity(documents(spark, ["grok", None]), empty_model), "score"
    ) == [0, 0]


def test_scores_are_constant_without_informative_words(spark):
    df = documents(spark, ["grok", None, "a", "b"])
    constant_model = fit_toxicity(
        df, make_df(spark, LABELS_SCHEMA, [(0, 1), (2, 0), (3, 0)])
    )
    [score] = set(column(score_toxicity(df, constant_model), "score"))
    assert 0 < score < 0.5


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    scored_by_id = {
        row["doc_id"]: row for row in records(jobs.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labelled = [
        row | scored_by_id[row["doc_id"]]
        for row in stored(f"{data_dir}/labels.parquet")
    ]
    toxic, score, predicted = np.array(
        [(r["toxic"], r["score"], r["predicted"]) for r in labelled if r["held_out"]]
    ).T
    assert pairwise_auc(toxic, score) > 0.95 and np.array_equal(predicted, score >= 0.5)
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    labels = stored(f"{medium_dir}/labels.parquet")
    flipped_labels = (
        row if zlib.crc32(str(row["doc_id"]).encode()) % 5 else row | {"toxic": 1}
        for row in labels
    )
    write_with_source_schema(medium_dir, tmp_path, "labels", flipped_labels)
    original_df, flipped_df = (
        jobs.toxicity_scores(spark, data_dir).orderBy("doc_id")
        for data_dir in (medium_dir, str(tmp_path))
    )
    assert records(original_df) == records(flipped_df)
