"""Exact counts of all frequent words and phrases, per language.

By the Apriori property, a phrase can be frequent only if both subphrases that are one word shorter are (Agrawal and
Srikant, 1994). One scan per length applies this rule to phrase hashes, and the remaining phrases are the candidates.
Each candidate's key is emitted by the first partition that contains it, and the keys are loaded into a double-array
trie and broadcast. Each task then traverses the trie from all word positions at once, one level at a time, and counts
the accepting states. Spark sums these counts across tasks, per shard.

The trie is size-bounded and prioritises the most widespread candidates. Occurrences of any other candidate are emitted
by key in the same scan and counted with a shuffle, so the result does not depend on what fits in the trie.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    split,
    substr,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.batches import slice_by_size
from riskloom.llm.frames import store, text_or_empty
from riskloom.llm.phrases.sieve import PARTIAL_COUNTS_SCHEMA, FrequentKeyCounter
from riskloom.llm.phrases.trie import (
    BYTES_PER_CELL,
    DEAD,
    ROOT,
    DoubleArrayTrie,
    TrieTooLargeError,
)
from riskloom.llm.word_arrays import WordArray, mix64, build_separator_table
from riskloom.runtime import broadcast_object, checkpoint, collect_bounded, spread
from riskloom.training.histograms import narrowed

UNKNOWN_LANGUAGE = "und"
TRIE_BYTES = 64 << 20

_SEPARATORS = build_separator_table(blanks=b"\t", breaks=b".,;:!?\n\v\f\r")
_CHUNK_BYTES = 1 << 19
_MAX_TRIE_KEY_LENGTH = 256
_MAX_CACHED_PHRASES = 1 << 21
_STATE_BATCH_SIZE = 1 << 21
_NUM_RANKS = 1 << 16
_BYTES_PER_CANDIDATE = 32
_STATES_PER_SHARD = 1 << 13
_COUNTS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "count": pa.int64(),
        "shard": pa.int32(),
        "counts": pa.binary(),
    }
)


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``(lang, phrase, words, count)`` for phrases of up to ``max_words`` words seen ``min_count`` times or more.

    Texts are ASCII-lower-cased, split into segments at ``.,;:!?`` and line breaks, and tokenised on spaces and tabs.
    A phrase never crosses a segment boundary, and its occurrences may overlap. Each language also has a row for the
    empty phrase (0 words), which holds its total word count.

    A null ``lang`` is treated as ``und``. Null and empty texts have no words, long texts are not truncated, and
    duplicate rows are each counted. Other columns are ignored, and empty input gives an empty result.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("min_count and max_words must be at least 1")
    spark, filters = documents.sparkSession, []
    # A key is a phrase prefixed with its language, which is hex-encoded so that it is always a single token.
    lang_tag = concat(lit("x"), F.hex(coalesce("lang", lit(UNKNOWN_LANGUAGE))))
    texts_df = spread(
        documents.select(
            lang_tag.alias("tag"), text_or_empty().cast("binary").alias("text")
        )
    )

    key_counter = FrequentKeyCounter.for_cluster(
        spark, min_count, trie_bytes // _BYTES_PER_CANDIDATE
    )
    for _ in range(max_words):
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_next_ngram_hashes, key_counter, tuple(filters)),
            PARTIAL_COUNTS_SCHEMA,
        )
        filters.append(broadcast_object(spark, key_counter.sift(partial_counts_df)))
    keys_df = texts_df.mapInArrow(
        partial(_emit_candidate_keys, filters), "key binary"
    ).withColumn("origin", spark_partition_id())
    distinct_keys_df = keys_df.groupBy("key").agg(F.min("origin").alias("origin"))
    candidates = store(
        distinct_keys_df.withColumn("id", monotonically_increasing_id()),
        F.length("key"),
    )
    trie = broadcast_object(spark, _trie_of(candidates, trie_bytes))

    task_counts_df = checkpoint(
        texts_df.mapInArrow(
            partial(_count_phrases, trie, filters), from_arrow_schema(_COUNTS_SCHEMA)
        )
    )
    fallback_counts_df = (
        task_counts_df.where(col("shard").isNull())
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    trie_counts_df = _sum_shards(
        task_counts_df.where(col("shard").isNotNull()), trie
    ).join(candidates.hint("merge"), "id")
    counts_df = fallback_counts_df.unionByName(trie_counts_df.select("key", "count"))
    phrases_df = counts_df.withColumn(
        "parts", split(col("key").cast("string"), " ")
    ).select(
        unhex(substr(col("parts")[0], lit(2))).cast("string").alias("lang"),
        array_join(F.slice("parts", 2, F.size("parts") - 2), " ").alias("phrase"),
        (F.size("parts") - 2).alias("words"),
        "count",
    )
    frequent_df = store(
        phrases_df.where((col("count") >= min_count) | (col("words") == 0)),
        octet_length("phrase"),
    )
    for broadcast_var in (*filters, trie):
        broadcast_var.destroy()
    return frequent_df


class _TokenizedChunk:
    """A chunk of tokenised texts. Phrases are identified by position, which is the index of their first word."""

    def __init__(self, batch: pa.RecordBatch):
        self.tags, self.words = (
            WordArray.of(batch[name], _SEPARATORS) for name in ("tag", "text")
        )
        self.text_of, self.room = (
            np.arange(len(batch)).repeat(self.words.per_text),
            self.words.room(),
        )

    def candidates(
        self, filters: Sequence[Broadcast | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield positions and hashes of phrases that pass its filter and whose subphrases passed."""
        word_hashes = self.words.hashes()
        hashes = self.tags.hashes()[self.text_of]
        positions = np.arange(len(self.words))
        for length, frequent_keys in enumerate(filters, start=1):
            hashes = mix64(
                hashes * np.uint64(3) + word_hashes[positions + (length - 1)]
            )
            if frequent_keys is not None:
                passed = np.flatnonzero(frequent_keys.value.heavy.may_hold(hashes))
                positions = positions[passed]
                hashes = hashes[passed]
            yield positions, hashes
            extendable = np.flatnonzero(
                (np.diff(positions) == 1) & (self.room[positions[:-1]] > length)
            )
            positions = positions[extendable]
            hashes = hashes[extendable]

    def accepted(
        self, trie: DoubleArrayTrie
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, indefinitely, yield positions and accepting-state indices of the phrases in the trie."""
        tags = self.tags
        words = self.words
        positions = np.arange(len(self.words))
        length = 0
        states = trie.advance(
            np.full(len(tags), ROOT), tags.buffer, tags.offsets[:-1], tags.offsets[1:]
        )[self.text_of]
        while True:
            active = np.flatnonzero((states != DEAD) & (self.room[positions] > length))
            positions, length = positions[active], length + 1
            states = trie.advance(
                states[active],
                words.buffer,
                *words.offsets[[positions + length - 1, positions + length]],
            )
            is_accepting, state_indices = trie.accepted(states)
            yield positions[is_accepting], state_indices

    def keys(self, positions: np.ndarray, length: int) -> pa.Array:
        """Return the ``length``-word phrases at ``positions``, each prefixed with its language tag."""
        parts = self.tags.spelt(self.text_of[positions], 1), self.words.spelt(
            positions, length
        )
        return pc.binary_join_element_wise(
            *parts, pa.scalar(b"", pa.large_binary())
        ).cast(pa.binary())


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedChunk]:
    for batch in batches:
        for start, stop in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            yield _TokenizedChunk(batch[start:stop])


def _count_next_ngram_hashes(
    sieve: FrequentKeyCounter,
    filters: Sequence[Broadcast],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ngram_hashes = (
        list(chunk.candidates([*filters, None]))[-1][1]
        for chunk in _iter_chunks(batches)
    )
    return sieve.tally(ngram_hashes, TaskContext.get().partitionId())


def _emit_candidate_keys(
    filters: Sequence[Broadcast], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate keys assigned to this partition, with best-effort deduplication via a fixed-size cache."""
    seen_hashes = np.zeros(_MAX_CACHED_PHRASES, dtype=np.uint64)
    partition_id = TaskContext.get().partitionId()
    for chunk in _iter_chunks(batches):
        for length, (frequent_keys, (positions, hashes)) in enumerate(
            zip(filters, chunk.candidates(filters)), start=1
        ):
            assigned = np.flatnonzero(
                frequent_keys.value.nominees.may_hold(hashes, partition_id)
            )
            assigned = assigned[
                seen_hashes[hashes[assigned] % len(seen_hashes)] != hashes[assigned]
            ]
            new_hashes, first_indices = np.unique(hashes[assigned], return_index=True)
            seen_hashes[new_hashes % len(seen_hashes)] = new_hashes
            yield pa.record_batch(
                {"key": chunk.keys(positions[assigned[first_indices]], length)}
            )


def _trie_of(candidates: DataFrame, trie_bytes: int) -> DoubleArrayTrie:
    """Build a trie of at most ``trie_bytes`` of cells, labelled with candidate ids.

    Candidates first seen in earlier partitions take priority, as they tend to be more frequent.
    """
    rank = least(
        col("origin") * 64 + pmod(xxhash64("key"), lit(64)), lit(_NUM_RANKS - 1)
    )
    ranked_df = candidates.where(F.length("key") <= _MAX_TRIE_KEY_LENGTH).select(
        "id", "key", rank.alias("rank")
    )
    sizes_df = ranked_df.groupBy("rank").agg(F.sum(F.length("key") + 16).alias("size"))
    rank_sizes = sorted(
        collect_bounded(sizes_df, _NUM_RANKS, "ranks"), key=lambda row: row["rank"]
    )
    ranks_in_budget = (
        row["rank"]
        for row, size in zip(rank_sizes, accumulate(row["size"] for row in rank_sizes))
        if size <= trie_bytes
    )
    selected = ranked_df.where(
        col("rank") <= max(ranks_in_budget, default=-1)
    ).toArrow()
    while True:
        try:
            return DoubleArrayTrie.of(
                selected["key"].combine_chunks(),
                selected["id"].to_numpy(),
                trie_bytes // BYTES_PER_CELL,
            )
        except TrieTooLargeError:
            selected = selected.sort_by("rank")[: len(selected) * 2 // 3]


def _count_phrases(
    trie: Broadcast, filters: Sequence[Broadcast], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's counts: by ``shard`` for trie matches, and by ``key`` for other candidates and language totals."""
    shards = np.zeros(
        (math.ceil(len(trie.value.labels) / _STATES_PER_SHARD), _STATES_PER_SHARD),
        dtype=np.int64,
    )
    counts = shards.ravel()
    buffered = [np.empty(0, dtype=np.int64)]

    def count_by_key(
        keys: pa.Array, weights: np.ndarray | None = None
    ) -> pa.RecordBatch:
        encoded = keys.dictionary_encode()
        sums = np.bincount(encoded.indices, weights).astype(np.int64)
        return pa.record_batch(
            [encoded.dictionary, sums, pa.nulls(len(sums)), pa.nulls(len(sums))],
            schema=_COUNTS_SCHEMA,
        )

    for chunk in _iter_chunks(batches):
        yield count_by_key(
            chunk.tags.spelt(np.arange(len(chunk.tags)), 1), chunk.words.per_text
        )
        levels = zip(chunk.candidates(filters), chunk.accepted(trie.value))
        for length, ((positions, _), (matched, state_indices)) in enumerate(
            levels, start=1
        ):
            buffered.append(state_indices)
            if len(
                unmatched := positions[
                    np.isin(positions, matched, invert=True, kind="table")
                ]
            ):
                yield count_by_key(chunk.keys(unmatched, length))
        if sum(map(len, buffered)) >= _STATE_BATCH_SIZE:
            counts += np.bincount(np.concatenate(buffered), minlength=len(counts))
            del buffered[1:]
    counts += np.bincount(np.concatenate(buffered), minlength=len(counts))
    shard_rows = [
        {"shard": index, "counts": narrowed(shard).tobytes()}
        for index, shard in enumerate(shards)
        if shard.any()
    ]
    yield pa.RecordBatch.from_pylist(shard_rows, _COUNTS_SCHEMA)


def _sum_shards(shards: DataFrame, trie: Broadcast) -> DataFrame:
    """Return the ``count`` for each ``id`` in the trie. Shard vectors are summed incrementally to bound memory use."""

    def sum_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_STATES_PER_SHARD, dtype=np.int64)
        for packed in (
            value.as_buffer() for batch in batches for value in batch["counts"]
        ):
            total += np.frombuffer(packed, dtype=f"i{len(packed) // _STATES_PER_SHARD}")
        nonzero = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "id": trie.value.labels[key[0].as_py() * _STATES_PER_SHARD + nonzero],
                "count": total[nonzero],
            }
        )

    return (
        shards.select("shard", "counts")
        .groupBy("shard")
        .applyInArrow(sum_shard, "id bigint, count bigint")
    )
