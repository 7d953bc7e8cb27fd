"""General-purpose helpers for column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit, nanvl, rint, try_divide


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array constant that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def nan_to_null(col: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(col.cast("double"), lit(None))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_sort_key(col: Column | str) -> Column:
    """Return a rounded sort key so that values differing only by floating-point noise compare equal."""
    return rint((F.col(col) if isinstance(col, str) else col) * 1e9)
