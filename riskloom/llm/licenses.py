"""Licence detection using the Dice coefficient over word bigrams, implemented with DataFrame functions only.

A licence may be a whole file, a header or one line, so the full text, each paragraph and each line are compared
with the templates. Sets of ``a`` and ``b`` bigrams score at most ``2 * min(a, b) / (a + b)``, so a passage is only
intersected with templates of similar size. A licence may also span paragraphs or share a line with other words, so
a template with enough bigrams in the text is also compared with a sliding window of the template's length, using
running counts. The scan is a single projection and requires no shuffle.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.functions.columns import constant_array
from riskloom.llm.frames import bind, text_or_empty
from riskloom.llm.license_templates import TEMPLATES
from riskloom.llm.sliding import (
    group_consecutive,
    count_distinct_per_window,
    positions_by_value,
)

MAX_TEMPLATE_CHARS = 8 << 20

_TEMPLATE_SCHEMA = "struct<license: string, bigrams: array<string>, span: int, anchors: array<string>, version: array<string>>"
_VERSION_PATTERN = re.compile(r"(?:version|\d+) \d+")
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_WORD_START_PATTERN = r"(?<![\p{L}\p{N}])"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"

# URLs and copyright notices vary between copies of the same licence, so they are stripped before matching.
_URL_PATTERN = r"https?://\S+"
_COPYRIGHT_PATTERN = rf"copyright(?: \(c\)| ©)? \d{{4}}[^\n]*?(?={_WORD_START_PATTERN}(?:all rights|licensed|released) |\n|\z)"


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
    output: str = "licenses",
) -> DataFrame:
    """Add the licences detected in each ``text`` as an array of ``(license, dice)`` structs, best match first.

    ``templates`` maps each licence to its text variants. They are embedded in the query plan, so their total size is
    limited to ``MAX_TEMPLATE_CHARS``. A passage matches only its closest licence, provided the score reaches
    ``min_dice``. Among overlapping windows, the highest score wins, then the longest window. Remaining ties are broken
    by licence name in code point order. A template with a version number only matches passages with the same version.
    Texts are never truncated; null and empty texts yield an empty array. All rows are preserved, including duplicates,
    and empty input gives an empty result. Other columns pass through, but an existing ``output`` column is replaced.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared = _prepare_templates(documents.sparkSession, templates)
    for template in prepared:
        template["anchors"] = _select_anchor_bigrams(template["bigrams"], min_dice)
        template["version"] = list(
            filter(_VERSION_PATTERN.fullmatch, template["bigrams"])
        )
    template_array = constant_array(prepared, _TEMPLATE_SCHEMA)
    anchors = sorted(
        {bigram for template in prepared for bigram in template["anchors"]}
    )
    all_bigrams = constant_array(
        sorted({bigram for template in prepared for bigram in template["bigrams"]}),
        "string",
    )
    all_anchors = constant_array(anchors, "string")

    def scan_text(text: Column) -> Column:
        passages = array_distinct(
            concat(
                array(text), split(text, _PARAGRAPH_BREAK_PATTERN), split(text, "\n")
            )
        )
        anchored_passages = F.filter(
            transform(passages, _distinct_bigrams),
            lambda bigrams: arrays_overlap(bigrams, all_anchors),
        )
        passage_matches = transform(
            anchored_passages,
            lambda bigrams: _best_template_match(bigrams, template_array, min_dice),
        )
        # A copyright holder's name has no end delimiter, so also run the window search with those lines left in.
        variants = transform(
            array_distinct(array(text, _normalise_text(text_or_empty(), _URL_PATTERN))),
            _ordered_bigrams,
        )
        anchored_variants = F.filter(
            variants, lambda bigrams: arrays_overlap(bigrams, all_anchors)
        )
        window_matches = transform(
            anchored_variants,
            lambda bigrams: _suppress_overlaps(
                _matching_windows(bigrams, template_array, all_bigrams, min_dice)
            ),
        )
        return bind(
            sort_array(flatten(concat(passage_matches, window_matches))),
            _best_match_per_license,
        )

    # Prefilter on the longer word of each anchor: most texts contain none of them and can skip bigram extraction.
    may_match = _may_contain_any(
        text_or_empty(), sorted(set(map(_longer_word, anchors)))
    )
    return documents.withColumn(
        output,
        when(may_match, bind(_normalise_text(text_or_empty()), scan_text)).otherwise(
            array()
        ),
    )


def _fold_case_and_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _normalise_text(
    text: Column, strip_pattern: str = f"{_URL_PATTERN}|{_COPYRIGHT_PATTERN}"
) -> Column:
    return regexp_replace(
        regexp_replace(_fold_case_and_spelling(text), r"\r\n?", "\n"),
        f"{_WORD_START_PATTERN}(?:{strip_pattern})",
        " ",
    )


def _may_contain_any(text: Column, words: Sequence[str]) -> Column:
    """Check for ``words`` using only long enough runs of their characters, which is much cheaper than tokenising."""
    if not words:
        return lit(False)
    run_pattern = f"[{''.join(sorted(set(''.join(words))))}]{{{min(map(len, words))},}}"
    return arrays_overlap(
        regexp_extract_all(_fold_case_and_spelling(text), lit(run_pattern), 0),
        constant_array(words, "string"),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _ordered_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words, lambda next_word, index: concat_ws(" ", words[index], next_word)
        )

    return bind(_extract_words(text), to_bigrams)


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(_ordered_bigrams(text))


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions that are applied to the documents."""
    variants = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    if sum(len(variant["text"]) for variant in variants) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"expected at most {MAX_TEMPLATE_CHARS} characters of templates"
        )
    variant_array = constant_array(variants, "struct<license: string, text: string>")
    variants_df = spark.range(1, numPartitions=1).select(inline(variant_array))
    bigrams = _ordered_bigrams(_normalise_text(col("text")))
    rows = variants_df.select(
        "license", array_distinct(bigrams).alias("bigrams"), size(bigrams).alias("span")
    ).collect()
    return [row.asDict() for row in rows if row.bigrams]


def _select_anchor_bigrams(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """Select just enough bigrams that any match must contain one, preferring long words because they are rare."""
    min_shared = math.ceil(len(bigrams) * min_dice / (2 - min_dice) - 1e-9)
    return sorted(bigrams, key=lambda bigram: -len(_longer_word(bigram)))[
        : len(bigrams) - min_shared + 1
    ]


def _longer_word(bigram: str) -> str:
    return max(bigram.split(" "), key=len)


def _dice_coefficient(bigrams: Column, template: Column) -> Column:
    """Return the Dice coefficient, or 0 if the template's version is missing, as some licences differ only in that."""
    num_shared = size(array_intersect(bigrams, template.bigrams))
    same_version = forall(
        template.version, lambda bigram: array_contains(bigrams, bigram)
    )
    return when(
        same_version, 2 * num_shared / (size(bigrams) + size(template.bigrams))
    ).otherwise(0.0)


def _best_template_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return the passage's best match as an array of at most one element. ``rank`` is negated to sort best first."""

    def within_size_bounds(template: Column) -> Column:
        passage_size = size(bigrams)
        template_size = size(template.bigrams)
        return (
            2 * least(passage_size, template_size) / (passage_size + template_size)
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        return struct(
            (-_dice_coefficient(bigrams, template)).alias("rank"),
            template.license.alias("license"),
        )

    scored = transform(F.filter(templates, within_size_bounds), score_template)
    return F.slice(
        sort_array(F.filter(scored, lambda match: -match.rank >= min_dice)), 1, 1
    )


def _matching_windows(
    text_bigrams: Column, templates: Column, all_bigrams: Column, min_dice: float
) -> Column:
    """Return the sliding windows that match a template of the same length. They sort best first, then longest."""

    def select_candidates(present_bigrams: Column) -> Column:
        def has_enough_bigrams(template: Column) -> Column:
            return size(array_except(template.bigrams, present_bigrams)) < size(
                template.anchors
            )

        return F.filter(
            templates,
            lambda template: arrays_overlap(template.anchors, present_bigrams)
            & has_enough_bigrams(template),
        )

    def match_template(positions: Column, template: Column) -> Column:
        def filter_positions(bigrams: Column) -> Column:
            return F.filter(
                positions,
                lambda occurrences: array_contains(
                    bigrams, text_bigrams[occurrences[0]]
                ),
            )

        def score_window(sizes: Column, start: Column) -> Column:
            num_distinct, num_shared, num_version = (
                sizes[str(field)] for field in range(3)
            )
            score = 2 * num_shared / (num_distinct + size(template.bigrams))
            sort_keys = (
                (-score).alias("rank"),
                (-template.span).alias("shortness"),
                template.license.alias("license"),
            )
            window = struct(
                *sort_keys, start.alias("start"), (start + template.span).alias("stop")
            )
            return when(
                (score >= min_dice) & (num_version == size(template.version)), window
            )

        num_windows = greatest(size(text_bigrams) - template.span, lit(0)) + 1
        position_groups = array(
            positions,
            filter_positions(template.bigrams),
            filter_positions(template.version),
        )
        counts = transform(
            position_groups,
            lambda group: count_distinct_per_window(group, template.span, num_windows),
        )
        counts_by_window = bind(
            counts, lambda sizes: arrays_zip(sizes[0], sizes[1], sizes[2])
        )
        return F.filter(transform(counts_by_window, score_window), isnotnull)

    def match_candidates(candidates: Column) -> Column:
        matches = bind(
            positions_by_value(text_bigrams),
            lambda positions: transform(
                candidates, lambda template: match_template(positions, template)
            ),
        )
        return when(size(candidates) > 0, flatten(matches)).otherwise(array())

    return bind(
        bind(array_intersect(text_bigrams, all_bigrams), select_candidates),
        match_candidates,
    )


def _suppress_overlaps(windows: Column) -> Column:
    """Return ``(rank, license)`` per window after non-maximum suppression, as related licences share most words."""

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        overlaps = exists(
            acc, lambda other: (other.start < window.stop) & (window.start < other.stop)
        )
        return when(overlaps, acc).otherwise(concat(acc, array(window)))

    def select_non_overlapping(group: Column) -> Column:
        return aggregate(sort_array(group), F.slice(group, 1, 0), append_if_disjoint)

    selected = flatten(
        transform(_group_overlapping_windows(windows), select_non_overlapping)
    )
    return transform(
        selected,
        lambda window: struct(
            window.rank.alias("rank"), window.license.alias("license")
        ),
    )


def _group_overlapping_windows(windows: Column) -> Column:
    """Group transitively overlapping windows, so that multiple notices in one text are resolved independently.

    With starts and stops sorted separately, a group ends wherever a stop is at or before the next start.
    """

    def split_groups(sorted_windows: Column) -> Column:
        def is_group_end(stop: Column, index: Column) -> Column:
            return coalesce(stop <= get(sorted_windows, index + 1).start, lit(True))

        is_last = transform(sort_array(sorted_windows.window.stop), is_group_end)
        return group_consecutive(is_last, lambda index: sorted_windows[index].window)

    by_start = transform(
        windows,
        lambda window: struct(window.start.alias("start"), window.alias("window")),
    )
    return bind(sort_array(by_start), split_groups)


def _best_match_per_license(ranked: Column) -> Column:
    def get_best_match(names: Column, name: Column) -> Column:
        return struct(
            name.alias("license"),
            (-ranked[array_position(names, name) - 1].rank).alias("dice"),
        )

    return bind(
        ranked.license,
        lambda names: transform(
            array_distinct(names), lambda name: get_best_match(names, name)
        ),
    )
