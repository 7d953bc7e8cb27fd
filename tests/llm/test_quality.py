import json
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import quality, sketches
from riskloom.llm.quality import (
    QualityPolicy,
    QualitySignal,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, records


def reference_quality_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    tokens = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = [
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    ]
    return [
        *counts,
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    ]


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
    ]
    unique_words = [f"w{i}" for i in range(50)]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 400))) for _ in range(200)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        " \n \n",
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        "a b " * 50_000,
    ]
    texts += [
        " ".join(unique_words[:39] + unique_words[:13]),
        random_text(rng, 100_000),
    ]
    results = evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [list(row)[1:7] for row in results] == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert not any(row.kept for row in results if row.base_failed)


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(2).lognormal(0, 3, 3000) * (np.arange(3000) % 10 > 0)
    df = make_df(
        spark,
        "part int, whole int, value double",
        [(i % 7, 0, x) for i, x in enumerate(values.tolist())],
    )
    merged_df = sketches.merge(
        sketches.build_sketch(df, ["part", "whole"], "value"), ["whole"]
    )
    assert sorted(merged_df.collect()) == sorted(
        sketches.build_sketch(df, ["whole"], "value").collect()
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert sketches.estimate_quantiles(merged_df, ["whole"], probabilities).first()[
        2:
    ] == pytest.approx(exact_quantiles, sketches.RELATIVE_ERROR)


def test_texts_are_evaluated_against_per_group_thresholds(spark):
    rng = random.Random(3)

    def make_table_text():
        return " | ".join(words(rng, 60))

    def make_long_word_text():
        return " ".join(words(rng, 60, (6, 8)))

    baseline_rows = [(random_text(rng, 60), "en", "web") for _ in range(300)]
    baseline_rows += [
        row
        for _ in range(60)
        for row in [
            (make_table_text(), "en", None),
            (make_long_word_text(), None, "web"),
        ]
    ]
    cases = {
        (make_table_text(), "en", "web"): "symbols,non_letters",
        (make_table_text(), "en", None): "",
        (make_long_word_text(), "en", "web"): "word_length",
        (make_long_word_text(), None, "a new source"): "",
        (make_long_word_text(), "a new language", "web"): "word_length",
        (random_text(rng, 60).upper(), "en", "web"): "capitals",
    }
    df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row, None) for doc_id, row in enumerate([*cases, *baseline_rows])],
    )
    results = evaluate_quality(df).orderBy("doc_id").collect()
    assert [row.broken_rules.split(",")[0] for row in results[:6]] == [
        rules.split(",")[0] for rules in cases.values()
    ]
    assert [row.kept for row in results] == [not rules for rules in cases.values()] + [
        True
    ] * len(baseline_rows)


def test_outlier_bounds_and_results_match_reference_across_group_sizes(spark):
    rng = random.Random(5)
    policy = QualityPolicy(
        [
            QualitySignal(
                "length", "word_chars", "n_words", least_spread=0.0, two_sided=True
            )
        ],
        spreads=0.5,
    )
    group_sizes = {
        ("en", "one"): 1,
        ("en", "under"): 49,
        ("en", "over"): 50,
        ("de", None): 51,
        (None, "large"): 300,
    }
    texts = {
        key: [words(rng, 60, (1, 3 + n)) for _ in range(size)]
        for n, (key, size) in enumerate(group_sizes.items())
    }
    values = {
        key: [(np.mean(list(map(len, text))), 1.0) for text in group_texts]
        for key, group_texts in texts.items()
    }

    def weighted_quantiles(weighted_values, probabilities):
        samples, weights = zip(*weighted_values)
        return np.quantile(
            samples, probabilities, weights=weights, method="inverted_cdf"
        )

    def shrink_toward_parent(group_values, parent_values):
        return group_values + [
            (point, 50 / 32)
            for point in weighted_quantiles(parent_values, (np.arange(32) + 0.5) / 32)
        ]

    rows = [
        (" ".join(text), *key, None)
        for key, group_texts in texts.items()
        for text in group_texts
    ]
    df = make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    bound_rows = quality.fences(
        quality.sketch_signals(quality.compute_text_metrics(df), policy), policy
    ).collect()
    bounds = {
        tuple(map(json.loads(row.group).get, ("lang", "source"))): row.fences["length"]
        for row in bound_rows
    }
    for key, group_values in values.items():
        lang_values = sum(
            (
                other_values
                for (lang, _), other_values in values.items()
                if lang == key[0]
            ),
            [],
        )
        q1, q3 = weighted_quantiles(
            shrink_toward_parent(
                group_values,
                shrink_toward_parent(lang_values, sum(values.values(), [])),
            ),
            [0.25, 0.75],
        )
        assert bounds[key] == pytest.approx(
            (1.5 * q1 - q3 / 2, 1.5 * q3 - q1 / 2), abs=0.01 * q3
        )
    expected = [
        bounds[key].low <= value <= bounds[key].high
        for key, group_values in values.items()
        for value, _ in group_values
    ]
    assert [
        row.kept for row in evaluate_quality(df, policy).orderBy("doc_id").collect()
    ] == expected
    assert 0.5 < np.mean(expected) < 0.98


def test_filter_distinguishes_rows_with_null_or_duplicate_ids(spark):
    valid_text = random_text(random.Random(4), 80)
    df = documents(
        spark,
        [valid_text, "short", valid_text, valid_text, None, ""],
        [None, None, 1, 1, 1, 2],
    )
    df = with_conflicting_columns(df, "rejected", "kept", "identity", "words", "scope0")
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns
    assert Counter((row["doc_id"], row["text"]) for row in records(filtered_df)) == {
        (None, valid_text): 1,
        (1, valid_text): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(documents(spark, [])).collect()
        == filter_by_quality(documents(spark, [])).collect()
        == []
    )
