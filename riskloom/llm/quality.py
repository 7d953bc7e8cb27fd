"""Quality filtering with adaptive thresholds per language and source, using only DataFrame functions.

Text metrics are computed once. Documents that pass two base rules feed a quantile sketch per language, source and
signal. Outlier bounds (Tukey fences) are derived from the quartiles and joined back to evaluate every document. The
fences lie far outside the quartiles, so unlike a percentile cutoff they drop nothing from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    greatest,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm import sketches
from riskloom.llm.frames import (
    MaterializedTable,
    group_key,
    join_side,
    store,
    unique_column_name,
    text_or_empty,
)
from riskloom.llm.lookups import LookupTable
from riskloom.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_GROUP_COLUMNS = ["lang", "source"]
_GROUPING_LEVELS = ["signal"], ["lang", "signal"], [*_GROUP_COLUMNS, "signal"]


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text metrics, flagged when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a lower bound on the interquartile range. Without it, a source in which most documents have
    no symbols would reject a document for containing just one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(col(self.numerator), col(self.denominator))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.075),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Outlier detection settings. Fences lie ``spreads`` interquartile ranges outside the quartiles.

    Each source's sketch is smoothed with its language's sketch, and each language's with the corpus sketch. At both
    levels the parent counts as ``parent_weight`` extra documents, so a small group cannot set its own thresholds.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    spreads: float = 4.0
    parent_weight: float = 50.0


def evaluate_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``broken_rules`` for each input row.

    The base rules fail a text with fewer than 50 words, or with over half of its words in repeated trigrams. Null
    and empty texts have no words and therefore fail. A null language or source forms its own group. Duplicate rows
    are each counted and get the same result; a value exactly on a fence is kept. Other columns are ignored, texts
    are not truncated, and empty input gives an empty result.
    """
    return _apply_quality_rules(documents, policy).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    join_key = unique_column_name(documents, "rejected")
    rejected_df = (
        _apply_quality_rules(documents, policy)
        .filter(~col("kept"))
        .select(col("identity").alias(join_key))
        .distinct()
    )
    return LookupTable(MaterializedTable.of(rejected_df, 40), join_key).join(
        documents, _identity(), "left_anti"
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Compute the metrics used by the rules, with each row's ``doc_id``, ``lang``, ``source`` and ``identity``."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    key_columns = ["doc_id", "lang", "source"]
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        documents.select(
            *key_columns, _identity().alias("identity"), text_or_empty().alias("text")
        )
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn("windows", _sorted_trigrams(words))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .select(
            *key_columns,
            "identity",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
    )


def sketch_signals(
    metrics_df: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal``. Sketches from separate batches can be unioned."""
    signal_map = create_map(
        *(
            part
            for signal in policy.signals
            for part in (lit(signal.name), signal.value())
        )
    )
    values_df = metrics_df.filter(~col("base_failed")).select(
        "lang", "source", explode(signal_map).alias("signal", "value")
    )
    return sketches.build_sketch(values_df, ["lang", "source", "signal"], "value")


def fences(
    signal_sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``fences``, a map from signal to ``low`` and ``high`` bounds, per language and source ``group``."""
    sketches_df = store(signal_sketches, length(group_key(_GROUP_COLUMNS)) + 32)
    blended_df = sketches.merge(sketches_df, _GROUPING_LEVELS[0])
    for parent_columns, group_columns in pairwise(_GROUPING_LEVELS):
        blended_df = sketches.blend_with_parents(
            sketches_df, group_columns, blended_df, parent_columns, policy.parent_weight
        )
    quartiles_df = sketches.estimate_quantiles(
        blended_df, _GROUPING_LEVELS[-1], {"lower": 0.25, "upper": 0.75}
    )

    def compute_bounds(signal: QualitySignal) -> Column:
        margin = policy.spreads * greatest(
            col("upper") - col("lower"), lit(signal.least_spread)
        )
        low = col("lower") - margin if signal.two_sided else lit(0.0)
        high = col("upper") + margin
        return when(
            col("signal") == signal.name, struct(low.alias("low"), high.alias("high"))
        )

    entry = struct("signal", coalesce(*map(compute_bounds, policy.signals)))
    grouped = quartiles_df.groupBy(group_key(_GROUP_COLUMNS).alias("group"))
    return grouped.agg(map_from_entries(collect_list(entry)).alias("fences"))


def _apply_quality_rules(documents: DataFrame, policy: QualityPolicy) -> DataFrame:
    metrics_df = checkpoint(compute_text_metrics(documents))
    fences_df = join_side(
        fences(sketch_signals(metrics_df, policy), policy),
        length("group") + 64 * len(policy.signals),
    )
    metrics_df = metrics_df.join(
        fences_df, group_key(_GROUP_COLUMNS) == col("group"), "left"
    )

    def flag_violation(signal: QualitySignal) -> Column:
        bounds = col("fences")[signal.name]
        return when(~signal.value().between(bounds.low, bounds.high), signal.name)

    evaluated_df = metrics_df.withColumn(
        "broken_rules", concat_ws(",", *map(flag_violation, policy.signals))
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (col("broken_rules") == "")
    )


def _identity() -> Column:
    """Build a composite key that distinguishes rows even when their ids are null or duplicated."""
    return struct(
        "doc_id", xxhash64("text", group_key(["lang", "source"])).alias("content")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram with its start position, sorted so that equal trigrams are adjacent."""
    num_trigrams = size(words) - 2
    word_slices = [
        F.slice(words, shift, num_trigrams).alias(f"word{shift}") for shift in (1, 2, 3)
    ]
    return when(
        num_trigrams > 1,
        sort_array(
            arrays_zip(*word_slices, sequence(lit(1), num_trigrams).alias("start"))
        ),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current = trigrams[index]
        previous = trigrams[index - 1]
        return (
            (current.word3 == previous.word3)
            & (current.word2 == previous.word2)
            & (current.word1 == previous.word1)
        )

    def covered_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index - lag].start + shift
                for lag in (0, 1)
                for shift in range(3)
            )
        )

    duplicate_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    return when(trigrams.isNull(), 0).otherwise(
        size(array_distinct(flatten(transform(duplicate_indices, covered_positions))))
    )
