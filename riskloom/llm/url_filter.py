"""URL filtering based on the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is the difference
between its per-character log-likelihoods. Scores are then calibrated with a logistic curve fitted on a holdout set,
so the threshold is a probability and has the same meaning regardless of the training data.

N-grams are never pruned, whatever the model size. Small count tables are shipped to every task; larger ones stay in
a DataFrame that is joined with the n-grams of the URLs.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.batches import BoundedCache
from riskloom.llm.frames import MaterializedTable, join_side, store, unique_column_name
from riskloom.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    extract_host,
    extract_path,
)
from riskloom.runtime import checkpoint

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_HOLDOUT_MODULUS = 5

# Standard Witten-Bell uses a weight of 1, which overfits to the random IDs in URLs and lets noise dominate the score.
_ESCAPE_WEIGHT = 32


class MarkovModel:
    """Character n-gram model with Witten-Bell interpolation from the empty context to the longest observed one."""

    def __init__(self, counts: Iterable[tuple[str, int]]):
        self.counts = dict(counts)
        self.totals: dict[str, int] = defaultdict(int)
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def probability(self, ngram: str) -> float:
        """Return the conditional probability of the last character given the preceding ones."""
        probability = _UNSEEN_CHAR_PROBABILITY
        for start in reversed(range(len(ngram))):
            context = ngram[start:-1]
            if not (escape := _ESCAPE_WEIGHT * self.followers[context]):
                break
            count = self.counts.get(ngram[start:], 0)
            probability = (count + escape * probability) / (
                self.totals[context] + escape
            )
        return probability


@dataclass(frozen=True)
class InMemoryModels:
    """The accepted and rejected language models, used when they are small enough to ship to every task."""

    accepted: MarkovModel
    rejected: MarkovModel
    order: int

    def with_scores(self, df: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def url_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            log_ratios = BoundedCache(
                lambda ngram: math.log(
                    self.rejected.probability(ngram) / self.accepted.probability(ngram)
                )
            )
            for urls in batches:
                scores = [
                    fmean(log_ratios[ngram] for ngram in _char_ngrams(url, self.order))
                    for url in urls.to_pylist()
                ]
                yield pa.array(scores, pa.float64())

        return df.withColumn("url_score", url_score(_normalise_url(col("url"))))


@dataclass(frozen=True)
class DistributedModels:
    """Both language models as a DataFrame of ``rejected``, ``gram`` and ``n``, partitioned across tasks."""

    counts: DataFrame
    order: int

    def with_scores(self, df: DataFrame) -> DataFrame:
        order = self.order
        url = _normalise_url(col("url"))
        digest_col = unique_column_name(df, "url_digest")
        score_col = unique_column_name(df, "joined_score")

        def extract_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                urls = zip(batch[0].to_pylist(), batch[1].to_pylist())
                if rows := [
                    (key, *pair)
                    for key, text in urls
                    for pair in Counter(_char_ngrams(text, order)).items()
                ]:
                    yield pa.record_batch(
                        [*map(list, zip(*rows))], ["digest", "gram", "n"]
                    )

        distinct_urls = df.select(
            unhex(md5(url)).alias("digest"), url.alias("url")
        ).distinct()
        ngrams = store(
            distinct_urls.mapInArrow(
                extract_ngrams, "digest binary, gram string, n bigint"
            ),
            24 + order,
        )
        log_ratios = join_side(
            self._log_ratios(ngrams.select("gram")), 8 + octet_length("gram")
        )
        # Decimal sums are exact, so the score is deterministic regardless of aggregation order.
        total = F.sum((col("n") * col("log_ratio")).cast("decimal(32, 18)")).cast(
            "double"
        )
        scores = (
            ngrams.join(log_ratios, "gram")
            .groupBy("digest")
            .agg(total / F.sum("n"))
            .toDF(digest_col, score_col)
        )
        joined = df.join(
            join_side(scores, 24), unhex(md5(url)) == col(digest_col), "left"
        )
        return joined.withColumn("url_score", col(score_col)).drop(
            digest_col, score_col
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Return the ``log_ratio`` of each distinct ``gram``, interpolated as in :meth:`MarkovModel.probability`."""
        label_filters = {"accepted": ~col("rejected"), "rejected": col("rejected")}
        suffix = col("ending")
        row_bytes = 48 + octet_length("ending")
        counts = self.counts.withColumnRenamed("gram", "ending")
        context = left(suffix, length(suffix) - 1).alias("context")

        def agg_by_label(agg_fn: Callable[[Column], Column], name: str) -> list[Column]:
            return [
                agg_fn(when(condition, col("n"))).alias(f"{label}_{name}")
                for label, condition in label_filters.items()
            ]

        def probability(label: str) -> Column:
            def interpolate(lower_order: Column, step: Column) -> Column:
                escape = _ESCAPE_WEIGHT * step[f"{label}_followers"]
                count = coalesce(step[f"{label}_seen"], lit(0))
                interpolated = (count + escape * lower_order) / (
                    step[f"{label}_total"] + escape
                )
                return when(escape > 0, interpolated).otherwise(lower_order)

            return aggregate("steps", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

        suffix_counts = join_side(
            counts.groupBy(suffix).agg(*agg_by_label(F.sum, "seen")), row_bytes
        )
        context_stats = counts.groupBy(context).agg(
            *agg_by_label(F.sum, "total"), *agg_by_label(F.count, "followers")
        )
        suffixes = store(
            ngrams.distinct().withColumn(
                "ending", explode(_ngram_suffixes(self.order))
            ),
            row_bytes,
        )
        with_counts = store(
            suffixes.join(suffix_counts, "ending", "left").select("*", context),
            row_bytes,
        )
        steps = with_counts.join(
            join_side(context_stats, 32 + octet_length("context")), "context", "left"
        )
        step = struct(
            length(suffix).alias("length"),
            *steps.drop("gram", "ending", "context").columns,
        )
        steps_by_ngram = steps.groupBy("gram").agg(
            sort_array(collect_list(step)).alias("steps")
        )
        return steps_by_ngram.select(
            "gram",
            log(probability("rejected") / probability("accepted")).alias("log_ratio"),
        )


@dataclass(frozen=True)
class UrlModel:
    """Both language models and the logistic calibration that maps their score to a rejection probability."""

    models: InMemoryModels | DistributedModels
    slope: float = 1.0
    intercept: float = 0.0

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``url_score``, the per-character log-likelihood ratio of ``url`` (rejected over accepted)."""
        return self.models.with_scores(df)

    def rejection_probability(self, score: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))


def fit_url_model(examples: DataFrame, order: int = 5) -> UrlModel:
    """Fit a model on ``url`` and ``rejected``, using 80% of the rows for n-gram counts and 20% for calibration.

    Contexts are up to ``order - 1`` characters long, and n-grams are not pruned. Unlabelled rows are ignored.
    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows each count and fall in the same
    split. If either class has no training examples, as with empty input, every score is zero.
    """
    labelled = checkpoint(
        examples.filter(col("rejected").isNotNull()).select("url", "rejected")
    )
    is_holdout = pmod(xxhash64(_normalise_url(col("url"))), lit(_HOLDOUT_MODULUS)) == 0
    ngrams = _count_ngrams(labelled.filter(~is_holdout), order)
    counts = MaterializedTable.of(
        ngrams, 9 + octet_length("gram"), rejected=count_if("rejected")
    )
    if not 0 < (counts.measures["rejected"] or 0) < counts.count:
        return UrlModel(InMemoryModels(MarkovModel([]), MarkovModel([]), order))
    if counts.fits_broadcast:
        count_rows = counts.rows.collect()
        accepted = MarkovModel(
            (row.gram, row.n) for row in count_rows if not row.rejected
        )
        rejected = MarkovModel((row.gram, row.n) for row in count_rows if row.rejected)
        models = InMemoryModels(accepted, rejected, order)
    else:
        models = DistributedModels(counts.rows, order)
    return _calibrate(UrlModel(models), labelled.filter(is_holdout))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``url_score``, ``block_probability`` and ``verdict`` for each full ``url``.

    A matching rule takes precedence over the model; a probability of exactly ``block_above`` is allowed.
    If ``model`` is omitted, one is trained on the URLs labelled by the rules, which generalises the rules to similar
    URLs. Null URLs are treated as empty. All rows are preserved, including duplicates, and other columns pass through
    unless they share a name with an output column. Empty input returns an empty result.
    """
    url = col("url")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    rule = longest_matching_rule(col("host"), col("path"), rules)
    model = model or fit_url_model(
        parsed.select(url, (rule["verdict"] == BLOCK).alias("rejected"))
    )
    model_verdict = when(col("block_probability") > block_above, BLOCK).otherwise(ALLOW)
    return (
        model.with_scores(parsed.withColumn("rule", rule["name"]))
        .withColumn("block_probability", model.rejection_probability(col("url_score")))
        .withColumn("verdict", coalesce(rule["verdict"], model_verdict))
    )


def _normalise_url(url: Column) -> Column:
    return regexp_replace(lower(coalesce(url, lit(""))), "^[a-z]+://", "")


def _char_ngrams(url: str, order: int) -> Iterator[str]:
    """Yield the padded n-gram ending at each character of the URL and at the end marker."""
    padded = _START * (order - 1) + url + _END
    return (padded[start : start + order] for start in range(len(url) + 1))


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return ``rejected``, ``gram`` and ``n`` for all orders, counting lower orders as suffixes of the highest."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch[0].to_pylist(), batch[1].to_pylist())
            counts = Counter(
                (rejected, ngram)
                for url, rejected in rows
                for ngram in _char_ngrams(url, order)
            )
            if counts:
                yield pa.record_batch(
                    [*map(list, zip(*counts)), list(counts.values())],
                    ["rejected", "gram", "n"],
                )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("rejected", "gram").agg(F.sum("n").alias("n"))

    normalised = examples.select(_normalise_url(col("url")).alias("url"), "rejected")
    max_order_counts = sum_counts(
        normalised.mapInArrow(count_batches, "rejected boolean, gram string, n bigint")
    )
    return sum_counts(
        max_order_counts.withColumn("gram", explode(_ngram_suffixes(order)))
    )


def _ngram_suffixes(order: int) -> Column:
    return array(*(substring("gram", start, order) for start in range(1, order + 1)))


def _calibrate(model: UrlModel, holdout: DataFrame) -> UrlModel:
    """Fit Platt scaling on a histogram of the holdout scores. Skipped unless both classes are present."""
    scores = model.with_scores(holdout).select(
        F.round("url_score", 2).alias("score"), "rejected"
    )
    score, rejected, weight = (
        np.array(sorted(scores.groupBy("score", "rejected").count().collect()))
        .reshape(-1, 3)
        .T
    )
    positives = weight @ rejected
    negatives = weight @ (1 - rejected)
    if not positives or not negatives:
        return model
    target = np.where(rejected, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design, coefficients = np.stack([score, np.ones_like(score)], axis=1), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        margin = design @ candidate
        return weight @ (np.logaddexp(0, margin) - target * margin)

    for _ in range(50):
        fitted = np.exp(-np.logaddexp(0, -design @ coefficients))
        hessian = design.T @ (
            design * (weight * fitted * (1 - fitted))[:, None]
        ) + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design.T @ (weight * (target - fitted)))
        coefficients = min(
            (coefficients + newton_step / 2**halvings for halvings in range(12)),
            key=log_loss,
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )
