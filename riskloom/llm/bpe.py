"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023), so the encoder never has to apply merges. It takes the longest token that an
Aho-Corasick automaton matches at the current position, checks it against the previous token, and tries shorter tokens
or backtracks if they are incompatible. Dead-end positions are never revisited, so run time is linear in word length.
"""

import json
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.llm.batches import (
    BoundedCache,
    sizes_to_offsets,
    ranges,
    release_memory,
    slice_by_size,
    iter_text_chunks,
)
from riskloom.llm.frames import text_or_empty
from riskloom.llm.word_splitting import WordSplitter, character_classes

MAX_TOKENS = 1 << 20

_NO_TOKEN = MAX_TOKENS
_PAIR_BASE = MAX_TOKENS + 1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SPLIT_CHUNK_BYTES = 1 << 18
_LOOKUP_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_WORDS = 1 << 13
_DECODE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes by id, ``(left, right, result)`` merges in priority order, and special tokens."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    special: Mapping[str, int]

    def __post_init__(self):
        if len(self.tokens) > MAX_TOKENS:
            raise ValueError(f"expected at most {MAX_TOKENS} tokens")

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file on the driver. Executors receive the parsed tables and do not need the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        if model["type"] != "BPE" or not is_plain_byte_level:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = model["vocab"]
        byte_decoder = _printable_to_byte()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            token_to_id[text]: text.translate(byte_decoder).encode("latin-1")
            for text in token_to_id.keys() - special.keys()
        }
        id_to_bytes |= {token_id: text.encode() for text, token_id in special.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            special,
        )


class MergeTable:
    """Tokens reachable by merging, with each token's merge rank (-1 for single bytes) and left and right halves.

    The table is copied to every task, so it uses flat arrays indexed by token id and packs each pair into one integer.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.merge_count = len(vocabulary.merges)
        self.merge_rank = {
            left * _PAIR_BASE + right: rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        byte_tokens = (
            token
            for token, token_bytes in enumerate(vocabulary.tokens)
            if len(token_bytes) == 1
        )
        reachable = {
            token for token in byte_tokens if token not in vocabulary.special.values()
        }
        self.made_at, self.left_half, self.right_half = (
            array("i", [-1]) * len(vocabulary.tokens) for _ in range(3)
        )
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right, rank)
            ):
                self.made_at[token], self.left_half[token], self.right_half[token] = (
                    rank,
                    left,
                    right,
                )
                reachable.add(token)
        self.reachable = array("i", sorted(reachable))

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary while the two tokens are built.

        The tokens' merges are undone in reverse order. Merges of equal rank apply left to right, so a cross-boundary
        merge comes after an equal one in the left token and before an equal one in the right token.
        """
        while self.merge_rank.get(left * _PAIR_BASE + right, rank_limit) >= rank_limit:
            if self.made_at[left] > self.made_at[right]:
                rank_limit = self.made_at[left]
                left = self.right_half[left]
            elif self.made_at[right] >= 0:
                rank_limit = self.made_at[right] + 1
                right = self.left_half[right]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encodes one word at a time.

    ``compatible`` is a lazily populated cache keyed by token pair. Given a token and a candidate next token, it returns
    the longest of the candidate and its prefixes that can validly follow, or ``_NO_TOKEN`` if there is none.
    """

    def __init__(self, vocabulary: Vocabulary):
        history = MergeTable(vocabulary)
        self.lengths = [len(token) for token in vocabulary.tokens]

        # Map each automaton state to its longest prefix token, and each token to its next shorter prefix token.
        token_to_id = {
            vocabulary.tokens[token].decode("latin-1"): token
            for token in history.reachable
        }
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.reach = max(map(len, token_to_id))
        self.shorter = array("i", [_NO_TOKEN]) * len(vocabulary.tokens)
        for text, token in token_to_id.items():
            longest = _NO_TOKEN
            for prefix_len in range(1, len(text) + 1):
                self.shorter[token], longest = longest, token_to_id.get(
                    text[:prefix_len], longest
                )
                self.matcher.add_word(text[:prefix_len], longest)
        self.matcher.make_automaton()
        # The cache must not reference the encoder, or the cycle would keep encoders alive after their tasks finish.
        self.compatible = BoundedCache(
            partial(_find_compatible_token, history, self.shorter), 1 << 18
        )

    def encode(self, word: bytes) -> list[int]:
        """Encode a word. Only one valid sequence ends at any position, so abandoned positions are never revisited."""
        lengths = self.lengths
        compatible = self.compatible
        iter_matches = self.matcher.iter_long
        max_token_len = self.reach
        text = word.decode("latin-1")
        tokens = []
        prev_token = _NO_TOKEN
        position = 0
        while lookahead := text[position : position + max_token_len]:
            token = compatible[
                prev_token * _PAIR_BASE + next(iter_matches(lookahead))[1]
            ]
            while token == _NO_TOKEN:
                rejected_token = prev_token
                prev_token = tokens.pop()
                position -= lengths[rejected_token]
                token = compatible[
                    prev_token * _PAIR_BASE + self.shorter[rejected_token]
                ]
            tokens.append(prev_token)
            prev_token = token
            position = position + lengths[token]
        return [*tokens, prev_token][1:]


class TextEncoder:
    """Encodes batches of texts, caching token ids per word. The cache is cleared once it reaches ``capacity`` bytes.

    Cached words and their ids are stored as Arrow arrays. Python objects would use several times the memory, and the
    worker would retain much of it after the task.
    """

    def __init__(
        self, vocabulary: Vocabulary, char_classes: np.ndarray, capacity: int = 14 << 20
    ):
        self.encoder = BacktrackingEncoder(vocabulary)
        self.split = WordSplitter(char_classes, vocabulary.special)
        self.special = {
            text.encode(): [token] for text, token in vocabulary.special.items()
        }
        self.capacity = capacity
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [
            ids
            for chunk in iter_text_chunks(texts, _LOOKUP_CHUNK_BYTES)
            for ids in self._encode(chunk)
        ]
        return _concat_and_release(id_arrays, _TOKEN_IDS_TYPE)

    def _encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        splits = (
            self.split(chunk.to_pylist())
            for chunk in iter_text_chunks(texts, _SPLIT_CHUNK_BYTES)
        )
        dict_chunks = [
            (words.dictionary_encode(), text_offsets) for words, text_offsets in splits
        ]
        distinct_words = [
            words.dictionary.cast(pa.binary()) for words, _ in dict_chunks
        ]
        cache_indices = self._look_up(distinct_words)
        for (words, text_offsets), start in zip(
            dict_chunks, sizes_to_offsets([*map(len, distinct_words)])
        ):
            ids_per_word = self.known_ids.take(
                cache_indices.slice(start, len(words.dictionary))
            ).take(words.indices)
            yield pa.ListArray.from_arrays(
                ids_per_word.offsets.take(text_offsets), ids_per_word.values
            )

    def _look_up(self, words: Sequence[pa.Array]) -> pa.Array:
        """Encode any uncached words and return each word's index in the cache."""
        if self.known_words.nbytes + self.known_ids.nbytes >= self.capacity:
            self._forget()
        num_cached = len(self.known_words)
        release_memory()
        dict_array = pa.concat_arrays([self.known_words, *words]).dictionary_encode()
        # The hash table used for dictionary encoding has been freed, but Arrow would otherwise retain its pages.
        release_memory()
        id_arrays = [self.known_ids]
        for start in range(num_cached, len(dict_array.dictionary), _ENCODE_BATCH_WORDS):
            new_words = dict_array.dictionary.slice(
                start, _ENCODE_BATCH_WORDS
            ).to_numpy(zero_copy_only=False)
            id_arrays.append(
                pa.array(
                    [
                        self.special.get(word) or self.encoder.encode(word)
                        for word in new_words
                    ],
                    _TOKEN_IDS_TYPE,
                )
            )
        self.known_words, self.known_ids = dict_array.dictionary, pa.concat_arrays(
            id_arrays
        )
        return dict_array.indices[num_cached:]

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


class TextDecoder:
    """Decodes batches of token id lists. All token bytes are stored in one buffer, indexed by an offset table."""

    def __init__(self, vocabulary: Vocabulary):
        self.spellings = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.unknown = len(vocabulary.tokens)
        self.offsets = sizes_to_offsets([*map(len, vocabulary.tokens), 0])

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        texts = []
        for batch_start, batch_stop in slice_by_size(token_counts, _DECODE_BATCH_SIZE):
            tokens = (
                token_ids[batch_start:batch_stop]
                .flatten()
                .fill_null(self.unknown)
                .to_numpy()
            )
            tokens = np.where(
                (tokens >= 0) & (tokens < self.unknown), tokens, self.unknown
            )
            starts = self.offsets[tokens]
            lengths = self.offsets[tokens + 1] - starts
            text_bytes = self.spellings[ranges(starts, lengths)].tobytes()
            text_offsets = sizes_to_offsets(lengths)[
                sizes_to_offsets(token_counts[batch_start:batch_stop])
            ].tolist()
            decoded = [
                text_bytes[start:end].decode(errors="replace")
                for start, end in pairwise(text_offsets)
            ]
            texts.append(pa.array(decoded, pa.string()))
        return _concat_and_release(texts, pa.string())


def encode(
    documents_df: DataFrame, vocabulary: Vocabulary, output_col: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each full ``text``. Special tokens in the text are recognised, but none are added.

    Null and empty texts produce an empty list. All rows, including duplicates, and all other columns are preserved;
    an existing ``output_col`` is overwritten. No shuffle is needed, and empty input gives an empty result.
    """
    encoder = TextEncoder(vocabulary, character_classes())

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return encoder(texts)

    return documents_df.withColumn(output_col, bpe_encode(text_or_empty()))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each list of token ids, including special tokens.

    Null and empty lists produce an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Rows and other columns are preserved as in :func:`encode`.
    """
    decoder = TextDecoder(vocabulary)

    @arrow_udf("string")
    def bpe_decode(token_ids: pa.Array) -> pa.Array:
        return decoder(token_ids)

    return df.withColumn(output_col, bpe_decode(ids_col))


def encode_and_decode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    round_trip = round_trip_column(vocabulary)
    return documents_df.withColumns(
        {"token_ids": round_trip.token_ids, "decoded": round_trip.decoded}
    )


def round_trip_column(vocabulary: Vocabulary) -> Column:
    """Return a struct of ``token_ids`` and ``decoded`` for ``text``. An Arrow UDF chained on it shares its worker."""
    encoder = TextEncoder(vocabulary, character_classes())
    decoder = TextDecoder(vocabulary)

    @arrow_udf("token_ids array<int>, decoded string")
    def bpe_encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [token_ids, decoder(token_ids)], ["token_ids", "decoded"]
        )

    return bpe_encode_and_decode(text_or_empty())


def _concat_and_release(chunks: list[pa.Array], data_type: pa.DataType) -> pa.Array:
    """Concatenate ``chunks`` into one array, then clear the list in place and release the memory."""
    release_memory()
    combined = pa.chunked_array(chunks, data_type).combine_chunks()
    chunks.clear()
    release_memory()
    return combined


def _find_compatible_token(
    history: MergeTable, shorter: Mapping[int, int], pair: int
) -> int:
    left, right = divmod(pair, _PAIR_BASE)
    while _NO_TOKEN not in (left, right) and not history.stay_apart(
        left, right, history.merge_count
    ):
        right = shorter[right]
    return right


def _printable_to_byte() -> dict[int, int]:
    """Map code points from 256 up to the bytes they escape. Tokenizer files store printable Latin-1 bytes as is."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate((byte for byte in range(256) if byte not in printable), 256))
