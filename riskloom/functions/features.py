"""Features derived from an application's day offsets and amounts, and ordinal encoding of categories."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, pmod, try_divide, when

from riskloom.functions.columns import constant_array, nan_to_null

# Sentinels for missing numeric and categorical values.
MISSING_NUMBER = -999
MISSING_TEXT = "UNK"

DAYS_PER_YEAR = 365
MAX_EMPLOYMENT_YEARS = 100


def whole_years(days: Column) -> Column:
    """Convert a day offset (negative for past dates) to elapsed years, truncated toward zero."""
    return (nan_to_null(days) / -DAYS_PER_YEAR).try_cast("bigint")


def years_employed(days: Column, no_job_days: int | None = None) -> Column:
    """Return whole years of employment, replacing implausibly large values with ``MISSING_NUMBER``.

    The check applies after conversion to years, so a positive "no job" sentinel such as 365243 gives -1000 unless
    it is passed as ``no_job_days``.
    """
    years = whole_years(days)
    is_invalid = years > MAX_EMPLOYMENT_YEARS
    if no_job_days is not None:
        is_invalid |= days == no_job_days
    return when(is_invalid, MISSING_NUMBER).otherwise(years)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts, returning null if either is missing or the denominator is zero."""
    return nan_to_null(try_divide(numerator.cast("double"), denominator))


def ordinal_encode(category: Column, levels: Sequence[str | None]) -> Column:
    """Return the 0-based index of ``category`` in ``levels``, or ``len(levels)`` for an unseen category."""
    return pmod(
        array_position(constant_array(levels, "string"), category) - 1, len(levels) + 1
    ).cast("int")


class DerivedFeature(NamedTuple):
    """A feature's formula and the source columns it is computed from."""

    formula: Callable[..., Column]
    sources: tuple[str, ...]

    def column(self) -> Column:
        return self.formula(*map(col, self.sources))


TENURE_FEATURES = {
    "age": DerivedFeature(whole_years, ("days_birth",)),
    "years_employed": DerivedFeature(years_employed, ("days_employed",)),
    "years_registration": DerivedFeature(whole_years, ("days_registration",)),
    "years_id_publish": DerivedFeature(whole_years, ("days_id_publish",)),
}
AFFORDABILITY_FEATURES = {
    "credit_income_ratio": DerivedFeature(ratio, ("amt_credit", "amt_income_total")),
    "annuity_income_ratio": DerivedFeature(ratio, ("amt_annuity", "amt_income_total")),
    "goods_credit_ratio": DerivedFeature(ratio, ("amt_goods_price", "amt_credit")),
}
DERIVED_FEATURES = TENURE_FEATURES | AFFORDABILITY_FEATURES
