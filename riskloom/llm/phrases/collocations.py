"""Rank frequent phrases by the strength of association between their words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc,
    call_function,
    col,
    desc,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    when,
)

from riskloom.llm.frames import join_side
from riskloom.llm.phrases.counting import TRIE_BYTES, frequent_phrases
from riskloom.operators.ordering import top_n_per_group

MAX_SCORE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    top: int = 2000,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its lowest-scoring split,
    and ``n`` is the language's total word count. A split's ``score`` is the Dice coefficient ``2a / (l + r)`` in
    millionths, rounded down; ties go to the earliest split. A phrase is dropped if a longer frequent phrase containing
    it has at least ``subsumed_percent`` of its count. Phrases are ranked by descending score, then descending count,
    then byte order.

    See :func:`frequent_phrases` for the definition of a phrase and the handling of nulls, empty and long texts,
    duplicate rows, extra columns and empty input.
    """
    frequent_df = frequent_phrases(documents, min_count, max_words, trie_bytes)
    phrases_df = frequent_df.filter(col("words") > 1).withColumnRenamed("count", "a")
    scored_df = _with_weakest_split(
        _drop_subsumed_phrases(phrases_df, max_words, subsumed_percent),
        frequent_df.filter(col("words") > 0),
    )
    ranked_df = top_n_per_group(
        scored_df, ["lang"], [desc("score"), desc("a"), asc("phrase")], top
    )
    totals_df = frequent_df.filter(col("words") == 0).select(
        "lang", col("count").alias("n")
    )
    joined_df = ranked_df.join(join_side(totals_df, octet_length("lang")), "lang")
    return joined_df.select(
        "lang",
        col("position").cast("long").alias("rank"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def _drop_subsumed_phrases(
    phrases_df: DataFrame, max_words: int, percent: int
) -> DataFrame:
    """Drop phrases subsumed by a longer one. Exploding to subphrases allows a map-side max and avoids a join."""
    num_words = col("words")
    subphrases = [
        when(
            (num_words > size) & (num_words >= start + size - 1),
            _subphrase(start, size),
        )
        for size in range(2, max_words)
        for start in range(1, max_words - size + 2)
    ]
    exploded_df = phrases_df.select(
        "lang",
        "a",
        posexplode(array_compact(array("phrase", *subphrases))).alias("at", "phrase"),
    )
    phrase_count, max_longer_count = (
        F.max(when(condition, col("a")))
        for condition in (col("at") == 0, col("at") > 0)
    )
    counts_df = exploded_df.groupBy("lang", "phrase").agg(
        phrase_count.alias("a"), max_longer_count.alias("longer")
    )
    return counts_df.filter(
        col("longer").isNull()
        | (_as_decimal("longer") * 100 < _as_decimal("a") * percent)
    ).drop("longer")


def _with_weakest_split(phrases_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    num_words = F.size(split("phrase", " "))
    split_pos = col("cut")
    parts_df = phrases_df.select(
        "*", explode(sequence(lit(1), num_words - 1)).alias("cut")
    ).select(
        "*",
        posexplode(
            array(
                _subphrase(1, split_pos),
                _subphrase(split_pos + 1, num_words - split_pos),
            )
        ).alias("side", "part"),
    )
    counts_df = join_side(
        frequent_df.select("lang", col("phrase").alias("part"), "count"),
        octet_length("part"),
    )
    side_counts = (
        F.max(when(col("side") == side, col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    splits_df = (
        parts_df.join(counts_df, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*side_counts)
    )
    score = call_function(
        "div", _as_decimal("a") * (2 * MAX_SCORE), _as_decimal("l") + _as_decimal("r")
    ).alias("score")
    weakest_df = splits_df.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    return weakest_df.select("lang", "phrase", "a", "weakest.*")


def _subphrase(start: Column | int, size: Column | int) -> Column:
    """Return ``size`` consecutive words of the phrase, beginning at the 1-based position ``start``."""
    return array_join(F.slice(split("phrase", " "), start, size), " ")


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(20, 0)")
