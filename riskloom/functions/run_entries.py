"""Read a tracked run's parameters and metrics. Both are arrays in logging order; the last entry per name is used."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat_ws,
    lit,
    reverse,
    size,
    sort_array,
    transform,
    trim,
    try_element_at,
)

from riskloom.functions.columns import nan_to_null
from riskloom.functions.text_fields import parse_as


def _last_value(entries_col: str, name: str) -> Column:
    return try_element_at(
        F.filter(entries_col, lambda entry: entry["name"] == name), lit(-1)
    )["value"]


def metric(name: str) -> Column:
    """Return a run's metric, or null if it is missing or NaN."""
    return nan_to_null(_last_value("metrics", name))


def parameter(name: str) -> Column:
    """Return a run's parameter as a string, or null if it is missing."""
    return _last_value("params", name)


def numeric_parameter(name: str) -> Column:
    """Return a run's parameter as a double, or null if it is missing or non-numeric."""
    return parse_as(trim(parameter(name)), "double")


def format_params(params: Column) -> Column:
    """Format each parameter's latest value as a ``name=value`` string, sorted by name. Null values are omitted."""
    reversed_names = reverse(params["name"])

    def is_effective(entry: Column, index: Column) -> Column:
        is_last = array_position(reversed_names, entry["name"]) == size(params) - index
        return is_last & entry["value"].isNotNull()

    effective_params = sort_array(F.filter(params, is_effective))
    return coalesce(
        transform(
            effective_params,
            lambda entry: concat_ws("=", entry["name"], entry["value"]),
        ),
        array(),
    )
