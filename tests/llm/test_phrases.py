"""Test tokenization, the trie, phrase counts and collocations against pure Python references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from riskloom.llm import jobs, jobs_sql
from riskloom.llm.batches import sizes_to_offsets
from riskloom.llm.phrases import collocations, counting, sieve
from riskloom.llm.phrases.trie import DEAD, ROOT, DoubleArrayTrie, TrieTooLargeError
from riskloom.llm.word_arrays import WordArray, build_separator_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, records, run_sql


def reference_phrase_counts(rows: list[tuple], min_count: int) -> dict[tuple, int]:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ""] += len(words)
            counts.update(
                (lang, " ".join(words[i : i + n]))
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_phrase_ranks(counts: dict[tuple, int], top_k: int) -> list[dict]:
    candidates, ranks = [], Counter()
    for (lang, phrase), frequency in counts.items():
        lang_counts = {
            text: count
            for (other_lang, text), count in counts.items()
            if other_lang == lang
        }
        superphrase_counts = (
            count
            for text, count in lang_counts.items()
            if text != phrase and f" {phrase} " in f" {text} "
        )
        if (
            len(words := phrase.split(" ")) > 1
            and 100 * max(superphrase_counts, default=0) < 80 * frequency
        ):
            split_counts = (
                (lang_counts[" ".join(words[:k])], lang_counts[" ".join(words[k:])])
                for k in range(1, len(words))
            )
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * frequency // sum(pair)
            )
            candidates.append(
                (
                    -(2_000_000 * frequency // (left + right)),
                    -frequency,
                    phrase.encode(),
                    lang,
                    left,
                    right,
                )
            )
    rows = []
    for score, frequency, phrase, lang, left, right in sorted(candidates):
        ranks[lang] += 1
        stats = {
            "a": -frequency,
            "l": left,
            "r": right,
            "n": counts[lang, ""],
            "score": -score,
        }
        rows.append(
            {"lang": lang, "rank": ranks[lang], "phrase": phrase.decode()} | stats
        )
    return [row for row in rows if row["rank"] <= top_k]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng, long_word = random.Random(0), "w" * 400
    fragments = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "～",
        "😀",
        "a b",
        "\0",
        "new York City",
        "\t",
        ".",
        "x,y",
        "\r",
        "\v",
    ]
    rows = [
        (
            rng.choice(["en", "EN", None, "und", "", "a b"]),
            " ".join(rng.choices(fragments, k=40)),
        )
        for _ in range(150)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("mute", " .. "),
        ("long", "ha " * 300_000 + "the very end. " * 4),
    ]
    return (
        rows
        + [("de", f"{long_word}1 {long_word}2 ～, 😀 z, ～ z, edge")] * 4
        + [("de", "rare pair")] * 3
    )


@given(st.lists(st.text("aB é\t\n.\0", max_size=30), max_size=5))
@example(["B", "a\0"])
def test_word_tokenization_and_hashing_match_bytes_reference(texts):
    words = WordArray.of(
        pa.array(texts, pa.string()), build_separator_table(b"\t", b".")
    )
    segments = [
        [segment.split() for segment in re.split(rb"[.\n]", text.encode().lower())]
        for text in texts
    ]
    expected_words = [
        word + b" " for text in segments for segment in text for word in segment
    ]
    assert words.spelt(np.arange(len(words)), 1).to_pylist() == expected_words
    assert words.per_text.tolist() == [sum(map(len, text)) for text in segments]
    assert words.room().tolist() == [
        n for text in segments for segment in text for n in range(len(segment), 0, -1)
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


KEYS = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=5).map(
    bytes
) | st.binary(min_size=1, max_size=3)


@given(st.lists(KEYS, unique=True, max_size=60), st.lists(KEYS, min_size=1))
def test_trie_accepts_exactly_its_keys(keys, extra_probes):
    trie = DoubleArrayTrie.of(pa.array(keys, pa.binary()), np.arange(len(keys)), 10**6)
    probes = keys + extra_probes
    offsets = sizes_to_offsets(list(map(len, probes)))
    probe_bytes = np.frombuffer(b"".join(probes), dtype=np.uint8)
    states = trie.advance(
        np.full(len(probes), ROOT), probe_bytes, offsets[:-1], offsets[1:]
    )
    is_accepted, label_indices = trie.accepted(states)
    assert (states != DEAD).tolist() == [
        any(key.startswith(probe) for key in keys) for probe in probes
    ]
    assert is_accepted.tolist() == [probe in keys for probe in probes]
    assert [keys[label] for label in trie.labels[label_indices]] == [
        probe for probe in probes if probe in keys
    ]


def test_trie_raises_when_size_limit_is_exceeded():
    with pytest.raises(TrieTooLargeError):
        DoubleArrayTrie.of(pa.array([b"x" * 100]), np.arange(1), 300)


@pytest.mark.parametrize(
    ("trie_bytes", "filter_bytes", "share_in_trie"),
    [(counting.TRIE_BYTES, sieve.FILTER_BYTES, (0.99, 1)), (12_000, 0, (0.05, 0.9))],
    ids=["roomy", "cramped"],
)
def test_counts_are_exact_regardless_of_trie_capacity(
    spark, odd_rows, monkeypatch, trie_bytes, filter_bytes, share_in_trie
):
    build_trie, tries = counting._trie_of, []
    monkeypatch.setattr(sieve, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(
        counting, "_trie_of", lambda *args: tries.append(build_trie(*args)) or tries[0]
    )
    actual = records(
        counting.frequent_phrases(
            make_df(spark, "lang string, text string", odd_rows), 4, 4, trie_bytes
        )
    )
    expected = reference_phrase_counts(odd_rows, 4)
    assert {
        (row["lang"], row["phrase"]): row["count"] for row in actual
    } == expected and len(actual) == len(expected)
    assert (
        share_in_trie[0]
        < len(tries[0].labels) / sum(row["words"] > 0 for row in actual)
        <= share_in_trie[1]
    )


def test_counts_are_exact_with_saturated_bloom_filter(spark, odd_rows, monkeypatch):
    saturated_filter = sieve.BloomFilter(
        np.full(1, 2**64 - 1, dtype=np.uint64), np.arange(2), 32
    )
    monkeypatch.setattr(
        sieve.FrequentKeyCounter,
        "sift",
        lambda self, counts: sieve.FrequentKeys(saturated_filter, saturated_filter),
    )
    actual = records(
        counting.frequent_phrases(
            make_df(spark, "lang string, text string", odd_rows), 4, trie_bytes=0
        )
    )
    assert {
        (row["lang"], row["phrase"]): row["count"] for row in actual
    } == reference_phrase_counts(odd_rows, 4)


def test_collocations_match_reference_on_edge_cases(spark, odd_rows):
    df = with_conflicting_columns(
        make_df(spark, "lang string, text string", odd_rows),
        "phrase",
        "count",
        "key",
        "tag",
        "rank",
    )
    actual = records(collocations.mine_collocations(df, min_count=4, top=60))
    assert_same_rows(
        actual, reference_phrase_ranks(reference_phrase_counts(odd_rows, 4), 60)
    )
    assert {"the very end", "😀 z"} <= {row["phrase"] for row in actual} and max(
        row["rank"] for row in actual
    ) == 60


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    counts = {
        "": 2**63 - 1,
        "x": 2**62 + 1,
        "y": 2**62 + 5,
        "x y": 2**61 + 3,
        "y x": 2**60,
        "x y x": 2**60 - 1,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = make_df(
        spark, "lang string, phrase string, words int, count bigint", rows
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *args: counts_df)
    expected = reference_phrase_ranks(
        {("en", phrase): count for phrase, count in counts.items()}, 10
    )
    assert_same_rows(records(collocations.mine_collocations(counts_df)), expected)


def test_empty_input_returns_no_collocations(spark):
    assert collocations.mine_collocations(
        make_df(spark, "lang string, text string", [])
    ).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.COLLOCATIONS)
    assert_same_rows(records(jobs.collocations(spark, medium_dir)), expected)
    assert len(expected) > 100
