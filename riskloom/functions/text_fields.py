"""Column expressions for parsing CSV fields and numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when

# Strings treated as null in input files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

# Matches one field and its trailing comma; the group captures the field without its enclosing quotes.
_FIELD_PATTERN = r'\G"?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def split_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields without enclosing quotes. Inner quotes remain escaped.

    Spark's CSV reader pads or truncates records to fit the schema, which hides missing or extra fields.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a CSV field."""
    return replace(field, lit('""'), lit('"'))


def field_value(field: Column) -> Column:
    """Return the unescaped field, or null if it is missing or a null marker."""
    return when(~field.isin(*NULL_MARKERS), unescape(field))


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number, with optional sign and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as ``string``, ``double``, ``int`` or ``bigint``, returning null if it is invalid for that type.

    Stricter than a cast, which also accepts surrounding whitespace, ``Infinity`` and suffixes such as ``1d``.
    """
    if type_name == "string":
        return text
    return when(
        text.rlike(_NUMBER_PATTERN if type_name == "double" else _INTEGER_PATTERN),
        text.try_cast(type_name),
    )
