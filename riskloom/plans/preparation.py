"""Imputation, feature engineering, profiling and encoding jobs for the application tables."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.functions.features import (
    AFFORDABILITY_FEATURES,
    MISSING_NUMBER,
    TENURE_FEATURES,
)
from riskloom.operators import cleaning, encoding
from riskloom.operators.balance import with_class_weights
from riskloom.operators.encoding import MAX_CATEGORIES
from riskloom.operators.preparation import Preprocessor
from riskloom.operators.sampling import sample_fraction
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table

PREPARATION_FILE = "preparation.json"


def fill_missing_values(
    spark: SparkSession, data_dir: str, fill_value: float = MISSING_NUMBER
) -> DataFrame:
    """Fill missing application values with ``fill_value`` in numeric columns and ``UNK`` in string columns."""
    return cleaning.fill_missing(
        read_table(spark, data_dir, "application_train"),
        fill_value,
        skip=(ID_COLUMN, LABEL_COLUMN),
    )


def tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert day offsets to whole years of age, employment, registration and document age."""
    applications_df = read_table(spark, data_dir, "application_train")
    return cleaning.derive_features(applications_df, TENURE_FEATURES).select(
        ID_COLUMN, *TENURE_FEATURES
    )


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit-to-income, annuity-to-income and goods-price-to-credit ratios."""
    applications_df = read_table(spark, data_dir, "application_train")
    return cleaning.derive_features(applications_df, AFFORDABILITY_FEATURES).select(
        ID_COLUMN, *AFFORDABILITY_FEATURES
    )


def widen_integers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the integer features of new applications to double to match the model input schema, and save the schema."""
    widened_df = cleaning.widen_integers(
        read_table(spark, data_dir, "application_test")
    )
    Output(spark, output_dir).document("input_schema", widened_df.schema.jsonValue())
    return widened_df


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights so that defaulted and repaid loans have equal total weight."""
    return with_class_weights(
        read_table(spark, data_dir, "application_train").select(ID_COLUMN, LABEL_COLUMN)
    )


def category_profile(
    spark: SparkSession, data_dir: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Count and rank the values of each string column, and flag low-cardinality columns that can be fully encoded."""
    applications_df = read_table(spark, data_dir, "application_train")
    return encoding.profile_categories(
        applications_df, cleaning.get_string_columns(applications_df), max_categories
    )


def frequent_categories_approx(
    spark: SparkSession, data_dir: str, top: int = MAX_CATEGORIES - 1
) -> DataFrame:
    """Estimate each string column's cardinality and most frequent values with sketches, to preview its encoding."""
    applications_df = cleaning.fill_missing_strings(
        read_table(spark, data_dir, "application_train")
    )
    return encoding.sketch_categories(
        applications_df, cleaning.get_string_columns(applications_df), top
    )


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode and unpivot low-cardinality string columns. Each code is the value's index in sorted order."""
    return _build_encoded_values(spark, data_dir, output_dir, narrow=True)


def topk_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Top-k encode and unpivot high-cardinality string columns. Values outside the top k share a single code."""
    return _build_encoded_values(spark, data_dir, output_dir, narrow=False)


def onehot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one-hot encodings for low-cardinality columns and apply them to new applications, ignoring unseen values."""
    output = Output(spark, output_dir)
    preprocessor = _fit_and_save_preprocessor(
        read_table(spark, data_dir, "application_train"), output, method="onehot"
    )
    encoders = [encoder for encoder in preprocessor.codings if encoder.narrow]
    output.document(
        "indicator_names",
        list(chain.from_iterable(encoder.indicator_names() for encoder in encoders)),
    )
    test_df = cleaning.fill_missing_strings(
        read_table(spark, data_dir, "application_test")
    )
    return test_df.select(ID_COLUMN, *encoding.build_onehot_arrays(encoders))


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "label",
    sample_share: float | None = None,
) -> DataFrame:
    """Build the modelling table (ID, label and one double column per feature) and save the fitted preprocessor."""
    applications_df = sample_fraction(
        read_table(spark, data_dir, "application_train"), sample_share
    )
    return _fit_and_save_preprocessor(
        applications_df, Output(spark, output_dir), method=method
    ).transform(applications_df)


def prepare_dataset_onehot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the modelling table with one feature array per application, one-hot encoding low-cardinality columns."""
    applications_df = read_table(spark, data_dir, "application_train")
    return _fit_and_save_preprocessor(
        applications_df, Output(spark, output_dir), method="onehot"
    ).assemble(applications_df)


def prepare_unlabelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor on the labelled applications, then reload it and transform the new applications."""
    output = Output(spark, output_dir)
    _fit_and_save_preprocessor(read_table(spark, data_dir, "application_train"), output)
    preprocessor = Preprocessor.load(spark, output.path(PREPARATION_FILE))
    return preprocessor.transform(read_table(spark, data_dir, "application_test"))


def prepare_side_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "previous_application",
) -> DataFrame:
    """Impute, derive and encode the features available in an auxiliary table, preserving IDs and column types."""
    df = read_table(spark, data_dir, table)
    excluded_columns = [
        LABEL_COLUMN,
        *(name for name in df.columns if name.lower().startswith("sk_id_")),
    ]
    encoders = _fit_and_save_preprocessor(
        df, Output(spark, output_dir), skip=excluded_columns
    ).codings
    return encoding.encode_categories(
        cleaning.fill_and_derive_features(df, excluded_columns), encoders
    )


def _fit_and_save_preprocessor(
    df: DataFrame, output: Output, **options
) -> Preprocessor:
    preprocessor = Preprocessor.fit(df, **options)
    preprocessor.save(output.spark, output.path(PREPARATION_FILE))
    return preprocessor


def _build_encoded_values(
    spark: SparkSession, data_dir: str, output_dir: str | None, narrow: bool
) -> DataFrame:
    applications_df = read_table(spark, data_dir, "application_train")
    encoders = [
        encoder
        for encoder in _fit_and_save_preprocessor(
            applications_df, Output(spark, output_dir)
        ).codings
        if encoder.narrow == narrow
    ]
    return encoding.unpivot_encoded_values(
        cleaning.fill_missing_strings(applications_df), encoders, ID_COLUMN
    )
