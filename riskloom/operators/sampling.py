"""Exact-size sampling, train/validation/test splits and cross-validation folds.

Rows are ordered pseudorandomly by a hash of their key. Hash cutoffs are computed from histograms, so the input table
is never sorted or shuffled: every assignment reduces to comparing the hash with a constant.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN, SEED
from riskloom.functions.draws import draw, uniform_hash
from riskloom.runtime import collect_bounded

_MAX_STRATA = 64
_HISTOGRAM_BITS = 12
_HISTOGRAM_SIZE = 1 << _HISTOGRAM_BITS


@dataclass
class _CutoffSearchState:
    """Radix selection state for one cutoff: the ``rank``-th smallest of the ``size`` hashes starting with ``prefix``."""

    stratum: Hashable
    rank: int
    prefix: int = 0
    size: int = 0

    def narrow(self, histogram: Sequence[tuple[int, int]]) -> None:
        for prefix, size in histogram:
            if self.rank <= size:
                self.prefix, self.size = prefix, size
                return
            self.rank -= size


class StratifiedRandomOrder:
    """Deterministic pseudorandom ordering of the rows in each stratum. ``keys`` must uniquely identify a row.

    Computing cutoffs takes two scans of the key and stratum columns for up to 16 million rows, plus one scan for each
    additional factor of 4096.
    """

    def __init__(
        self,
        rows: DataFrame,
        salt: str,
        stratum_col: str | None = None,
        keys: Sequence[str] = (ID_COLUMN,),
        seed: int = SEED,
    ):
        self._draw = draw(keys, salt, seed)
        self._stratum = col(stratum_col) if stratum_col else lit(None).cast("int")
        self._draws = rows.select(
            self._stratum.alias("stratum"), self._draw.alias("draw")
        )
        self._coarse = self._histogram(self._draws, 64 - _HISTOGRAM_BITS, _MAX_STRATA)
        self.sizes = Counter(
            {
                stratum: sum(size for _, size in bins)
                for stratum, bins in self._coarse.items()
            }
        )

    def piece(self, boundaries: Mapping[Hashable, Sequence[int]]) -> Column:
        """Return each row's zero-based bucket index, splitting each stratum at the given cumulative row counts."""
        interior_ranks = {
            (stratum, rank)
            for stratum, ranks in boundaries.items()
            for rank in ranks
            if 0 < rank < self.sizes[stratum]
        }
        cutoffs = self._draws_at(interior_ranks)

        def exceeds_cutoff(stratum: Hashable, rank: int) -> Column:
            exceeds = (
                self._draw > cutoffs[stratum, rank]
                if (stratum, rank) in interior_ranks
                else lit(rank <= 0)
            )
            return exceeds.cast("int")

        bucket = lit(None).cast("int")
        for stratum, ranks in boundaries.items():
            num_exceeded = reduce(
                add, (exceeds_cutoff(stratum, rank) for rank in ranks)
            )
            bucket = when(self._stratum.eqNullSafe(stratum), num_exceeded).otherwise(
                bucket
            )
        return bucket

    def _draws_at(
        self, ranks: set[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        searches = {rank: _CutoffSearchState(*rank) for rank in ranks}
        for search in searches.values():
            search.narrow(self._coarse[search.stratum])
        shift = 64 - _HISTOGRAM_BITS
        while searches and shift:
            fits_in_histogram = (
                max(search.size for search in searches.values()) <= _HISTOGRAM_SIZE
            )
            next_shift = 0 if fits_in_histogram else max(shift - _HISTOGRAM_BITS, 0)
            prefix_filters = (
                col("stratum").eqNullSafe(search.stratum)
                & (shiftright("draw", shift) == search.prefix)
                for search in searches.values()
            )
            bins = self._histogram(
                self._draws.filter(reduce(or_, prefix_filters)),
                next_shift,
                len(searches),
            )
            for search in searches.values():
                search.narrow(
                    [
                        hist_bin
                        for hist_bin in bins[search.stratum]
                        if hist_bin[0] >> (shift - next_shift) == search.prefix
                    ]
                )
            shift = next_shift
        return {rank: search.prefix for rank, search in searches.items()}

    @staticmethod
    def _histogram(
        hashes: DataFrame, shift: int, max_histograms: int
    ) -> dict[Hashable, list[tuple[int, int]]]:
        counts = hashes.groupBy(
            "stratum", shiftright("draw", shift).alias("prefix")
        ).count()
        bins_by_stratum = defaultdict(list)
        for row in collect_bounded(
            counts, max_histograms * _HISTOGRAM_SIZE, "histogram cells over all strata"
        ):
            bins_by_stratum[row["stratum"]].append((row["prefix"], row["count"]))
        return {stratum: sorted(bins) for stratum, bins in bins_by_stratum.items()}


def flag_exact_sample(
    rows: DataFrame,
    fraction: float | None,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Add an ``in_sample`` flag that is true for exactly ``fraction`` of the rows, rounding the count half to even.

    All rows are flagged if ``fraction`` is not strictly between 0 and 1.
    """
    if not _is_proper_fraction(fraction):
        return rows.withColumn("in_sample", lit(True))
    order = StratifiedRandomOrder(rows, "sample", keys=keys, seed=seed)
    return rows.withColumn(
        "in_sample",
        order.piece({None: [round(_to_exact_fraction(fraction) * order.sizes.total())]})
        == 0,
    )


def flag_bernoulli_sample(
    rows: DataFrame,
    fraction: float | None,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Add an ``in_sample`` flag that is true with probability ``fraction``. Flags are stable as the table grows."""
    return rows.withColumn(
        "in_sample",
        (
            uniform_hash(keys, "sample", seed) < fraction
            if _is_proper_fraction(fraction)
            else lit(True)
        ),
    )


def sample_fraction(
    rows: DataFrame,
    fraction: float | None,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Return the rows selected by :func:`flag_exact_sample`."""
    return (
        flag_exact_sample(rows, fraction, keys, seed)
        .filter("in_sample")
        .drop("in_sample")
    )


def flag_explanation_samples(
    rows: DataFrame,
    max_explained: int = 1000,
    background: int = 100,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Flag up to ``max_explained`` rows as ``to_explain``, and up to ``background`` of those as ``in_background``."""
    bucket = StratifiedRandomOrder(rows, "explain", keys=keys, seed=seed).piece(
        {None: [min(background, max_explained), max_explained]}
    )
    return rows.withColumns({"to_explain": bucket <= 1, "in_background": bucket == 0})


def sample_rows(
    rows: DataFrame, size: int, keys: Sequence[str] = (ID_COLUMN,), seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. Smaller samples are subsets of larger ones."""
    return rows.filter(
        StratifiedRandomOrder(rows, "explain", keys=keys, seed=seed).piece(
            {None: [size]}
        )
        == 0
    )


def sample_strata(
    rows: DataFrame,
    stratum_col: str,
    sizes: Mapping[Hashable, int],
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``sizes[stratum]`` rows from each stratum listed in ``sizes``."""
    order = StratifiedRandomOrder(rows, "snapshot", stratum_col, keys, seed)
    return rows.filter(
        order.piece({stratum: [size] for stratum, size in sizes.items()}) == 0
    )


def compute_split_sizes(
    negatives: int,
    positives: int,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
) -> dict[str, tuple[int, int]]:
    """Return the ``(negatives, positives)`` counts for each split. Both fractions are relative to the full table.

    The test split is allocated first, then validation from the remainder. For both, the split size is rounded up and
    the positive count is rounded half up.
    """
    test = _to_exact_fraction(test_fraction)
    validation = _to_exact_fraction(validation_fraction)
    if test < 0 or validation < 0 or test + validation >= 1:
        raise ValueError("the test and validation shares must leave rows to train on")
    sizes = {}
    for split, fraction in (("test", test), ("validation", validation / (1 - test))):
        remaining = negatives + positives
        size = math.ceil(remaining * fraction)
        split_positives = math.floor(
            Fraction(size * positives, max(remaining, 1)) + Fraction(1, 2)
        )
        sizes[split] = (size - split_positives, split_positives)
        negatives = negatives - (size - split_positives)
        positives = positives - split_positives
    return {**sizes, "train": (negatives, positives)}


def stratified_split(
    rows: DataFrame,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    label: str = LABEL_COLUMN,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (``train``, ``validation`` or ``test``) with exact sizes from :func:`compute_split_sizes`."""
    order = StratifiedRandomOrder(rows, "split", label, keys, seed)
    _validate_binary_labels(order.sizes, label)
    sizes = compute_split_sizes(
        order.sizes[0], order.sizes[1], test_fraction, validation_fraction
    )
    split_index = order.piece(
        {
            c: [sizes["test"][c], sizes["test"][c] + sizes["validation"][c]]
            for c in (0, 1)
        }
    )
    return rows.withColumn("split", lit(["test", "validation", "train"])[split_index])


def build_fold_column(
    rows: DataFrame,
    num_folds: int = 3,
    label: str = LABEL_COLUMN,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> Column:
    """Return each row's zero-based fold index. Within each class, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    order = StratifiedRandomOrder(rows, "fold", label, keys, seed)
    _validate_binary_labels(order.sizes, label)
    return order.piece(
        {
            c: [size * fold // num_folds for fold in range(1, num_folds)]
            for c, size in order.sizes.items()
        }
    )


def assign_stratified_folds(
    rows: DataFrame,
    num_folds: int = 3,
    label: str = LABEL_COLUMN,
    keys: Sequence[str] = (ID_COLUMN,),
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fold`` column computed by :func:`build_fold_column`."""
    return rows.withColumn(
        "fold", build_fold_column(rows, num_folds, label, keys, seed)
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(fraction))


def _is_proper_fraction(fraction: float | None) -> bool:
    return fraction is not None and 0 < fraction < 1


def _validate_binary_labels(class_counts: Mapping[Hashable, int], label: str) -> None:
    if not set(class_counts) <= {0, 1}:
        raise ValueError(f"{label} must be 0 or 1 in every row")
