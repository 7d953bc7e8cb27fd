import hashlib
import os
import random
import struct
import subprocess
import sys
import weakref

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers

from riskloom.llm import bpe, jobs
from riskloom.llm.word_splitting import WordSplitter, character_classes
from riskloom.llm.wordpiece import (
    WordPieceAutomaton,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import column, make_df, physical_plan, records, stored

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  two\t\n\n spaces, they'll SAY 12345 ##x",
    "a<|endoftext|><|endoftext|> b <|endoftext",
    "日本語 😀😀 naïve e\u0301 \x00\x85\xa0\ufeff\u2028 x",
    "a\u0558.\U00011de0's",
    "=" * 3001 + " " * 1000 + "ab" * 700,
    random_text(random.Random(1), 60_000),
]
FRAGMENTS = [
    *"'' \n\xa0strevmldS1².é日😀\x00",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.BacktrackingEncoder(vocabulary)


@pytest.fixture(scope="module")
def text_encoder(vocabulary):
    return bpe.TextEncoder(vocabulary, character_classes())


def reference_wordpiece_count(word, vocabulary):
    count, prefix = 0, ""
    while word:
        if not (
            size := max(
                (n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary),
                default=0,
            )
        ):
            return None
        word, count, prefix = word[size:], count + 1, "##"
    return count


def reference_bpe_merge(word, vocabulary):
    tokens = [vocabulary.tokens.index(bytes([byte])) for byte in word]
    merges = {
        (left, right): (rank, token)
        for rank, (left, right, token) in enumerate(vocabulary.merges)
    }
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        (_, token), pos = min(candidates)
        tokens[pos : pos + 2] = [token]
    return tokens


@given(
    st.sets(st.from_regex("(##)?[abc]{1,4}", fullmatch=True), max_size=30),
    st.lists(st.text("abc", max_size=12)),
)
@settings(deadline=None, max_examples=200)
def test_automaton_counts_match_greedy_reference(pieces, words):
    automaton = WordPieceAutomaton(pieces)
    assert [automaton.count(word) for word in words] == [
        reference_wordpiece_count(word, pieces) for word in words
    ]


def test_wordpiece_counts_match_tokenizers_library(spark):
    pieces = load_sentencepiece_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    piece_to_id = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[3:5]
    df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "token_counts", "n_tokens"
    )
    counts_df = count_tokens(df, pieces)
    assert counts_df.count() == len(texts)
    for row in records(counts_df):
        expected = tokenizer.encode(row["text"] or "")
        counts = len(set(expected.word_ids)), len(expected.ids), expected.ids.count(0)
        assert (tuple(row["token_counts"].values()), row["n_tokens"]) == (
            counts,
            "mine",
        )


def test_very_long_words_take_linear_time(encoder, library):
    assert (
        WordPieceAutomaton(["a", "##a", "##" + "a" * 2000 + "b"]).count("a" * 500_000)
        == 500_000
    )
    word = "".join(random.Random(2).choices(["a", "th", "e", "ing", "aaaa"], k=60_000))
    assert encoder.encode(word.encode()) == library.encode(word).ids


@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", max_size=30), max_size=10)
)
@settings(deadline=None, max_examples=300)
def test_backtracking_matches_reference_bpe_for_any_merge_list(rng, words):
    tokens, merges = [b"a", b"b"], []
    for _ in range(25):
        left = rng.randrange(len(tokens))
        right = rng.randrange(len(tokens))
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            merges.append((left, right, len(tokens)))
            tokens.append(merged)
    vocabulary = bpe.Vocabulary(tokens, merges, {})
    encoder = bpe.BacktrackingEncoder(vocabulary)
    for word in words:
        assert encoder.encode(word.encode()) == reference_bpe_merge(
            word.encode(), vocabulary
        )


@given(TEXT_BATCHES)
@settings(deadline=None, max_examples=1000)
def test_word_splitting_matches_library_and_respects_text_boundaries(texts):
    words, offsets = WordSplitter(character_classes())(texts)
    for text, first_word, end_word in zip(texts, offsets, offsets[1:]):
        spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        assert words[first_word:end_word].to_pylist() == [
            text[start:end].encode() for _, (start, end) in spans
        ]


@given(texts=TEXT_BATCHES)
@settings(deadline=None, max_examples=500)
def test_batch_encoding_with_special_tokens_matches_library(
    text_encoder, library, texts
):
    assert text_encoder(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_multi_megabyte_batch_preserves_order(text_encoder, library):
    expected = [library.encode(text or "").ids for text in EDGE_CASE_TEXTS]
    assert text_encoder(pa.array(EDGE_CASE_TEXTS * 15)) == pa.array(
        expected * 15, pa.list_(pa.int32())
    )


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, library):
    small_cache_encoder = bpe.TextEncoder(
        vocabulary, character_classes(), capacity=20_000
    )
    rng = random.Random(9)
    for texts in ([random_text(rng, 150), "", random_text(rng, 150)] for _ in range(8)):
        assert small_cache_encoder(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]
    assert len(small_cache_encoder.known_words) < 1200


def test_edge_case_texts_match_library_and_round_trip(spark, vocabulary, library):
    rng = random.Random(3)
    noise = "".join(
        chr(rng.choice([32, rng.randrange(128), rng.randrange(0xD800)]))
        for _ in range(10_000)
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], noise]
    df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "decoded"
    ).coalesce(2)
    result = records(bpe.decode(bpe.encode(df, vocabulary), vocabulary))
    assert len(result) == len(texts)
    for row in result:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    partial_emoji = library.encode("😀").ids[:1]
    df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([64, None, -1, 99_999, 65],), (partial_emoji,)],
    )
    assert column(bpe.decode(df, vocabulary), "decoded") == [
        "",
        "",
        "ab",
        library.decode(partial_emoji),
    ]


def test_encoder_and_decoder_unpickle_without_package_installed(vocabulary, tmp_path):
    pickled = cloudpickle.dumps(
        (bpe.TextEncoder(vocabulary, character_classes()), bpe.TextDecoder(vocabulary))
    )
    script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_encoder_is_freed_without_garbage_collection(vocabulary):
    encoder = bpe.BacktrackingEncoder(vocabulary)
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_round_trip_job_hashes_edge_case_texts(spark, library, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = records(jobs.bpe_round_trip(spark, tmp_path).orderBy("doc_id"))
    for row, text in zip(actual, (text or "" for text in EDGE_CASE_TEXTS), strict=True):
        ids = library.encode(text).ids
        digests = (
            hashlib.sha256(part).hexdigest()
            for part in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert list(row.values())[1:] == [len(ids), *digests]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert count_tokens(documents(spark, []), ["a"]).collect() == []


def test_round_trip_job_digests_match_library(spark, small_dir, library):
    expected = set()
    for row in stored(f"{small_dir}/documents.parquet"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    result_df = jobs.bpe_round_trip(spark, small_dir)
    assert physical_plan(result_df).count("bpe_encode") == 1
    assert set(map(tuple, result_df.collect())) == expected
