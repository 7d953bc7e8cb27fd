"""Missing value imputation and feature derivation. Columns are selected from the schema, and no shuffle is needed."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.functions.columns import named, quoted
from riskloom.functions.features import (
    DERIVED_FEATURES,
    MISSING_NUMBER,
    MISSING_TEXT,
    DerivedFeature,
)


def get_columns_by_type(
    df: DataFrame,
    data_type: type[DataType] | tuple[type[DataType], ...],
    skip: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns of a given type, in schema order. ``skip`` is case-insensitive, like Spark."""
    skipped_columns = {name.lower() for name in skip}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name.lower() not in skipped_columns
    ]


def get_numeric_columns(df: DataFrame, skip: Collection[str] = ()) -> list[str]:
    return get_columns_by_type(df, NumericType, skip)


def get_string_columns(df: DataFrame, skip: Collection[str] = ()) -> list[str]:
    return get_columns_by_type(df, StringType, skip)


def widen_integers(df: DataFrame, skip: Collection[str] = (ID_COLUMN,)) -> DataFrame:
    """Cast integer columns to double, so that a model's input schema does not depend on the observed values."""
    return df.withColumns(
        {
            name: named(name).cast("double")
            for name in get_columns_by_type(df, IntegralType, skip)
        }
    )


def fill_missing_numeric(
    df: DataFrame, value: float = MISSING_NUMBER, skip: Collection[str] = ()
) -> DataFrame:
    """Replace null and NaN in numeric columns. If ``value`` is fractional, integer columns are cast to double."""
    if not float(value).is_integer():
        df = widen_integers(df, skip)
    return _fill_columns(df, value, get_numeric_columns(df, skip))


def fill_missing_strings(
    df: DataFrame, value: str = MISSING_TEXT, skip: Collection[str] = ()
) -> DataFrame:
    """Replace nulls in string columns with a placeholder category. Empty strings are preserved."""
    return _fill_columns(df, value, get_string_columns(df, skip))


def fill_missing(
    df: DataFrame, numeric_value: float = MISSING_NUMBER, skip: Collection[str] = ()
) -> DataFrame:
    """Fill missing values in both numeric and string columns."""
    return fill_missing_strings(
        fill_missing_numeric(df, numeric_value, skip), skip=skip
    )


def get_derivable_features(
    df: DataFrame, features: Mapping[str, DerivedFeature] = DERIVED_FEATURES
) -> dict[str, DerivedFeature]:
    """Return the ``features`` that are not yet in the DataFrame and whose source columns all exist."""
    existing_columns = {name.lower() for name in df.columns}
    return {
        name: feature
        for name, feature in features.items()
        if name not in existing_columns and existing_columns.issuperset(feature.sources)
    }


def derive_features(
    df: DataFrame, features: Mapping[str, DerivedFeature] = DERIVED_FEATURES
) -> DataFrame:
    """Add the derived features whose source columns exist. A missing source value yields null."""
    return df.withColumns(
        {
            name: feature.column()
            for name, feature in get_derivable_features(df, features).items()
        }
    )


def fill_and_derive_features(
    df: DataFrame, skip: Collection[str] = (ID_COLUMN, LABEL_COLUMN)
) -> DataFrame:
    """Impute missing values, then derive features from the imputed columns.

    No missing values remain in numeric or string columns outside ``skip``. String columns are not encoded.
    """
    derived_df = derive_features(fill_missing(df, skip=skip))
    return _fill_columns(derived_df, MISSING_NUMBER, get_derivable_features(df))


def _fill_columns(
    df: DataFrame, value: float | str, columns: Collection[str]
) -> DataFrame:
    return df.fillna(value, [quoted(name) for name in columns]) if columns else df
