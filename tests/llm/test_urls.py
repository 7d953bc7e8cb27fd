import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest

from riskloom.llm import frames
from riskloom.llm.jobs import URL_RULES
from riskloom.llm.url_filter import MarkovModel, fit_url_model, classify_urls
from riskloom.llm.url_rules import UrlRule
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, records

RULES = [UrlRule(*rule) for rule in URL_RULES]
PAGES_SCHEMA = "page_id bigint, url string"


def make_synthetic_url(rng, rejected):
    topics = (
        ["casino", "bets", "pills", "win", "free"]
        if rejected
        else ["library", "news", "school", "wiki", "docs"]
    )
    return f"https://{'-'.join(rng.sample(topics, 2))}{rng.randrange(99)}.example.com/{rng.randrange(10_000)}"


def reference_log_likelihood(url, examples):
    """Return the mean log-likelihood per character, scanning the examples directly instead of using n-gram counts."""

    def normalise_and_pad(raw_url):
        return "^^^^" + re.sub("^[a-z]+://", "", (raw_url or "").lower()) + "$"

    def probability(context, char):
        backoff = probability(context[1:], char) if context else 1 / 256
        next_chars = [
            text[i]
            for text in corpus
            for i in range(4, len(text))
            if text.endswith(context, 0, i)
        ]
        weight = (
            len(next_chars) / (len(next_chars) + 32 * len(set(next_chars)))
            if next_chars
            else 0
        )
        return (
            weight * next_chars.count(char) / max(len(next_chars), 1)
            + (1 - weight) * backoff
        )

    corpus = [*map(normalise_and_pad, examples)]
    padded_url = normalise_and_pad(url)
    return fmean(
        math.log(probability(padded_url[i - 4 : i], padded_url[i]))
        for i in range(4, len(padded_url))
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_scores_match_brute_force_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    labelled = [
        (make_synthetic_url(rng, label).removeprefix("https://"), label)
        for label in [False, True] * 20
    ]
    examples_df = make_df(
        spark, "url string, rejected boolean", [*labelled, *labelled[:9], (None, True)]
    )
    train_rows = examples_df.filter(
        "pmod(xxhash64(coalesce(url, '')), 5) > 0"
    ).collect()
    accepted, rejected = (
        [url for url, label in train_rows if label == target]
        for target in (False, True)
    )
    urls = [
        *(make_synthetic_url(rng, i % 2) for i in range(6)),
        labelled[0][0],
        "HTTP://Wiki.é/😀",
        "",
        None,
    ]
    classified = records(
        classify_urls(
            make_df(spark, PAGES_SCHEMA, enumerate(urls)),
            [],
            fit_url_model(examples_df),
        ).orderBy("page_id")
    )
    expected = [
        reference_log_likelihood(url, rejected)
        - reference_log_likelihood(url, accepted)
        for url in urls
    ]
    assert [row["url_score"] for row in classified] == pytest.approx(expected, abs=1e-9)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "x://example.com/de/a\nb": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "http://a/" + "b" * 200_000: ("a", "/" + "b" * 200_000, None),
        "example.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(None, url) for url in cases] * 2),
        "host",
        "rule",
        "rejected",
        "gram",
    )
    classified = records(classify_urls(pages_df, RULES))
    assert len(classified) == 2 * len(cases)
    for row in classified:
        expected = cases[row["url"]]
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected)
        ] == expected
        assert (
            row["verdict"] in ("allow", "block")
            and math.isfinite(row["url_score"])
            and row["rejected"] == "mine"
        )


def test_smoothed_probabilities_match_manual_calculation_and_sum_to_one():
    model = MarkovModel(Counter(["a", "a", "b", "ab", "aa"]).items())
    escape_count = 32 * 2
    unigram_prob = (1 + escape_count / 256) / (3 + escape_count)
    assert model.probability("ab") == pytest.approx(
        (1 + escape_count * unigram_prob) / (2 + escape_count)
    )
    assert model.probability("zb") == pytest.approx(unigram_prob)
    assert sum(
        model.probability("a" + chr(code)) for code in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_classifies_unseen_urls_with_calibrated_probabilities(
    spark, monkeypatch, broadcast_bytes
):
    rng = random.Random(1)
    labels = [rng.random() < 0.3 for _ in range(6000)]
    noisy_examples = [
        (make_synthetic_url(rng, label), label != (rng.random() < 0.1))
        for label in labels
    ]
    examples_df = make_df(
        spark,
        "url string, rejected boolean",
        [*noisy_examples, (None, True), ("http://a/", None)],
    )
    unseen_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(i % 2, make_synthetic_url(rng, i % 2)) for i in range(400)],
    )
    edge_cases_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (None, url)
            for url in (None, "", "http://é.org/😀", "http://a/" + "b" * 200_000)
        ]
        * 2,
    )
    pages_df = with_conflicting_columns(
        unseen_df.union(edge_cases_df),
        "url_score",
        "url_digest",
        "joined_score",
        "gram",
    )
    expected = records(
        classify_urls(pages_df, [], fit_url_model(examples_df)).orderBy("url")
    )

    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    classified_df = classify_urls(pages_df, [], fit_url_model(examples_df))
    assert records(classified_df.orderBy("url")) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
    classified_df = classified_df.filter("page_id is not null")
    assert classified_df.filter("(verdict = 'block') = (page_id = 1)").count() >= 390
    means = dict(classified_df.groupBy("page_id").avg("block_probability").collect())
    assert means == pytest.approx({0: 0.1, 1: 0.9}, abs=0.05)


def test_model_too_large_to_broadcast_keeps_singleton_ngrams(spark):
    rng = random.Random(2)
    alphabet = [chr(0x4E00 + code) for code in range(200)]
    # The synthetic URLs share one alphabet, so only rare n-grams distinguish the two classes.
    examples = [("".join(rng.choices(alphabet, k=500)), i % 2 == 1) for i in range(500)]
    examples_df = make_df(spark, "url string, rejected boolean", examples)
    counts = {False: Counter(), True: Counter()}

    def extract_ngrams(url):
        padded = f"\x02\x02\x02\x02{url}\x03"
        return [padded[start : start + 5] for start in range(len(url) + 1)]

    for url, rejected in examples_df.filter("pmod(xxhash64(url), 5) > 0").collect():
        counts[rejected].update(
            ngram[start:] for ngram in extract_ngrams(url) for start in range(5)
        )
    assert sum(map(len, counts.values())) > 600_000
    accepted, rejected = (MarkovModel(counts[label].items()) for label in (False, True))
    classified = records(
        classify_urls(
            make_df(spark, PAGES_SCHEMA, [(1, url) for url, _ in examples[:20]]),
            [],
            fit_url_model(examples_df),
        )
    )
    assert len(classified) == 20
    for row in classified:
        log_ratios = [
            math.log(rejected.probability(ngram) / accepted.probability(ngram))
            for ngram in extract_ngrams(row["url"])
        ]
        assert row["url_score"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-9
        )


def test_model_defaults_to_allow_without_examples_of_both_classes(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "http://a.net/"), (2, "http://a.com/")]
    )
    assert [
        row.verdict
        for row in classify_urls(pages_df, RULES).orderBy("page_id").collect()
    ] == ["block", "allow"]
    assert classify_urls(make_df(spark, PAGES_SCHEMA, []), RULES).collect() == []
