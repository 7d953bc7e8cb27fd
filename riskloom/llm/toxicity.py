"""Toxicity scoring with positive-unlabelled (PU) learning from confirmed toxic documents and the rest of the corpus.

Moderation yields confirmed positives but few confirmed negatives, and treating unlabelled text as negative would teach
a classifier that most toxic text is clean. :mod:`riskloom.llm.pu_learning` corrects for this using the class prior.
Features are a binary bag of words, so a few toxic words carry the same weight regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    make_valid_utf8,
    rint,
    sqrt,
    xxhash64,
)

from riskloom.llm.batches import sizes_to_offsets, iter_text_chunks
from riskloom.llm.frames import MaterializedTable, join_side, text_or_empty
from riskloom.llm.pu_learning import SparseExamples, fit_weights
from riskloom.llm.word_arrays import WordArray, build_separator_table
from riskloom.models.predictors import sigmoid
from riskloom.operators.sampling import sample_rows
from riskloom.runtime import spread

_SEPARATORS = build_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_CHUNK_BYTES = 1 << 20
_MIN_Z_SCORE = 2.0


@dataclass(frozen=True)
class SampleLimits:
    """Training set limits on distinct positive and unlabelled texts, word features and (text, feature) pairs."""

    positives: int = 20_000
    unlabelled: int = 100_000
    words: int = 2000
    entries: int = 4_000_000


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model: hashes of the ``words`` that indicate toxicity, and their ``weights`` with the intercept last."""

    words: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model using documents with ``toxic`` = 1 in ``labels`` as positives and all documents as unlabelled.

    ``prior`` is the fraction of toxic texts in the corpus. It defaults to their fraction among the labelled texts,
    which assumes the labels are a random sample; this is the only use of 0 labels. Texts are deduplicated, so
    duplicate rows and copies have no effect, and a text is positive if any of its labels is. A null text is treated
    as empty. Null labels, null ids and labels with no matching ``doc_id`` are ignored, and no other column is read.
    If there are no positives, as with empty input, the model scores everything 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    texts = _deduplicate_texts(documents, labels)
    num_confirmed = texts.measures["confirmed"]
    num_labelled = texts.measures["labelled"]
    if not num_confirmed:
        return ToxicityModel(np.empty(0, dtype=np.int64), np.array([-np.inf]))

    def draw_sample(rows: DataFrame, size: int, is_positive: bool) -> DataFrame:
        return sample_rows(rows, size, ["digest"]).select(
            "digest", "copies", lit(is_positive).alias("positive")
        )

    sample_df = draw_sample(texts.rows.filter("toxic"), limits.positives, True).union(
        draw_sample(texts.rows, limits.unlabelled, False)
    )
    training_df = spread(documents.select(_digest(), "text")).join(
        join_side(sample_df, 24), "digest"
    )
    num_positives = min(num_confirmed, limits.positives)
    vocabulary = _select_word_features(
        training_df,
        num_positives / (num_positives + min(texts.count, limits.unlabelled)),
        limits,
    )
    weights = fit_weights(
        *_build_examples(training_df, vocabulary),
        len(vocabulary),
        prior or (num_confirmed + 1) / (num_labelled + 2),
    )
    has_positive_weight = weights[:-1] > 0
    return ToxicityModel(
        vocabulary[has_positive_weight], weights[np.append(has_positive_weight, True)]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, where 0.5 or more means toxic. Requires no shuffle.

    Null and empty texts get the lowest score, as does any text with none of the model's words; identical texts get
    the same score. An existing ``score`` column is replaced, and all other columns and all rows are kept.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = (
            _featurize_texts(chunk, model.words).margins(model.weights)
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
        )
        return pa.array(sigmoid(np.concatenate([[], *margins])))

    return documents.withColumn("score", score(_valid_text()))


def _digest() -> Column:
    return xxhash64(text_or_empty()).alias("digest")


def _valid_text() -> Column:
    return make_valid_utf8("text").alias("text")


def _deduplicate_texts(documents: DataFrame, labels: DataFrame) -> MaterializedTable:
    """Return ``digest``, ``copies`` and a nullable ``toxic`` per distinct text. Only ids and digests are joined."""
    toxic = col("toxic").cast("int")
    valid_labels_df = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic == 1).alias("toxic"))
    )
    doc_labels_df = (
        documents.groupBy("doc_id", _digest())
        .count()
        .join(join_side(valid_labels_df, 16), "doc_id", "left")
    )
    texts_df = doc_labels_df.groupBy("digest").agg(
        F.sum("count").alias("copies"), F.max("toxic").alias("toxic")
    )
    return MaterializedTable.of(
        texts_df, 24, confirmed=count_if("toxic"), labelled=F.count("toxic")
    )


def _select_word_features(
    rows: DataFrame, positive_rate: float, limits: SampleLimits
) -> np.ndarray:
    """Select the words whose texts are positive significantly more often than ``positive_rate``, ranked by z-score."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_weights, is_positive = 1 / batch["copies"].to_numpy(), batch[
                "positive"
            ].to_numpy(zero_copy_only=False)
            text_indices, hashes = _hash_words(batch["text"])
            encoded = pa.array(hashes).dictionary_encode()
            examples = _examples_from_pairs(
                len(batch), text_indices, encoded.indices.to_numpy()
            )
            weighted_counts = (
                np.bincount(examples.features, weights[examples.rows]).astype(float)
                for weights in (row_weights * is_positive, row_weights)
            )
            yield pa.record_batch(
                [encoded.dictionary, *weighted_counts], ["word", "positives", "texts"]
            )

    # Every copy of a sampled text is read, so each is weighted by 1 / copies to count the text once.
    weighted_df = rows.select("copies", "positive", _valid_text())
    partial_counts_df = weighted_df.mapInArrow(
        count_words, "word bigint, positives double, texts double"
    )
    positive_count = rint(F.sum("positives"))
    text_count = rint(F.sum("texts"))
    z_score = (positive_count - positive_rate * text_count) / sqrt(
        text_count * positive_rate * (1 - positive_rate)
    )
    word_stats_df = partial_counts_df.groupBy("word").agg(
        positive_count.alias("positives"),
        text_count.alias("texts"),
        z_score.alias("excess"),
    )
    significant_df = word_stats_df.filter(
        (col("positives") > 1) & (col("excess") >= _MIN_Z_SCORE)
    )
    top_words = (
        significant_df.orderBy(desc("excess"), "word").limit(limits.words).toArrow()
    )
    return top_words["word"].to_numpy()[
        np.cumsum(top_words["texts"].to_numpy()) <= limits.entries
    ]


def _build_examples(
    rows: DataFrame, vocabulary: np.ndarray
) -> Iterator[SparseExamples]:
    """Yield the positive examples, then the unlabelled ones, in an order that does not depend on partitioning."""

    @arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        examples = _featurize_texts(texts, vocabulary)
        offsets = sizes_to_offsets(np.bincount(examples.rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), examples.features.astype(np.int32)
        )

    features_df = rows.select(
        "digest", "positive", features(_valid_text()).alias("features")
    ).distinct()
    table = features_df.toArrow().sort_by("digest")
    for mask in (table["positive"], pc.invert(table["positive"])):
        feature_lists = table["features"].filter(mask).combine_chunks()
        yield SparseExamples(
            len(feature_lists),
            pc.list_parent_indices(feature_lists).to_numpy(),
            feature_lists.flatten().to_numpy().astype(np.intp),
        )


def _featurize_texts(texts: pa.Array, vocabulary: np.ndarray) -> SparseExamples:
    """Encode the texts as sparse binary bag-of-words features over ``vocabulary``."""
    text_indices, hashes = _hash_words(texts)
    feature_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return _examples_from_pairs(
        len(texts),
        text_indices[feature_indices >= 0],
        feature_indices[feature_indices >= 0],
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, where a word is a lowercased run of letters and digits."""
    word_counts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.int64)]
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        words = WordArray.of(
            pc.replace_substring_regex(
                pc.utf8_lower(chunk), _UNICODE_PUNCTUATION_PATTERN, " "
            ),
            _SEPARATORS,
        )
        word_counts.append(words.per_text)
        hashes.append(words.hashes().view(np.int64))
    return np.arange(len(texts)).repeat(np.concatenate(word_counts)), np.concatenate(
        hashes
    )


def _examples_from_pairs(
    count: int, text: np.ndarray, feature: np.ndarray
) -> SparseExamples:
    pairs = np.sort(text << 32 | feature)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return SparseExamples(count, pairs >> 32, pairs & 0xFFFFFFFF)
