"""Preprocess applications for modelling: fill missing values, derive features and encode categories."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, expr
from pyspark.sql.types import NumericType, StringType

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.functions.columns import quoted
from riskloom.operators.cleaning import (
    get_columns_by_type,
    get_derivable_features,
    fill_missing_strings,
    get_string_columns,
    widen_integers,
    fill_and_derive_features,
)
from riskloom.operators.encoding import (
    MAX_CATEGORIES,
    CategoryEncoding,
    encode_categories,
    fit_encodings,
)
from riskloom.sources import files

ENCODING_METHODS = ("label", "onehot")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state that can be applied to any table with the same schema as the training data.

    The transform is a plain projection, so it also works on streams. The ``label`` method label-encodes every string
    column. With ``onehot``, low-cardinality columns are one-hot encoded instead and placed after all other features.
    """

    columns: tuple[str, ...]
    codings: tuple[CategoryEncoding, ...]
    method: str
    input_schema: str

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        method: str = "label",
        max_categories: int = MAX_CATEGORIES,
        skip: Sequence[str] = (ID_COLUMN, LABEL_COLUMN),
    ) -> Self:
        """Fit on the numeric and string columns of ``rows``, excluding those in ``skip``."""
        if method not in ENCODING_METHODS:
            raise ValueError(
                f"unknown encoding method {method!r}; use one of {ENCODING_METHODS}"
            )
        input_df = rows.select(
            *map(quoted, get_columns_by_type(rows, (NumericType, StringType), skip))
        )
        encodings = fit_encodings(
            fill_missing_strings(input_df), get_string_columns(input_df), max_categories
        )
        input_schema = widen_integers(input_df, skip=()).schema.json()
        return cls(
            (*input_df.columns, *get_derivable_features(input_df)),
            tuple(encodings),
            method,
            input_schema,
        )

    @property
    def feature_names(self) -> list[str]:
        """Feature names in model input order."""
        return self._plain_columns + [
            name for encoding in self._expanded for name in encoding.indicator_names()
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return the non-feature columns unchanged, followed by one double column per feature."""
        passthrough_columns, encoded_df = self._encode(rows)
        indicators = (
            f"{quoted(encoding.column)}[{index}] AS {quoted(name)}"
            for encoding in self._expanded
            for index, name in enumerate(encoding.indicator_names())
        )
        return encoded_df.selectExpr(
            *passthrough_columns, *map(quoted, self._plain_columns), *indicators
        )

    def assemble(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`transform`, but assemble all features into a single ``features`` array column."""
        passthrough_columns, encoded_df = self._encode(rows)
        feature_arrays = [
            array(*map(quoted, self._plain_columns)),
            *(quoted(encoding.column) for encoding in self._expanded),
        ]
        return encoded_df.select(
            *passthrough_columns, concat(*feature_arrays).alias("features")
        )

    def to_document(self) -> dict:
        """Return the category encodings, input schema and ordered feature names as a JSON-serializable dict."""
        return {**asdict(self), "feature_names": self.feature_names}

    @classmethod
    def from_document(cls, document: Mapping) -> Self:
        encodings = tuple(
            CategoryEncoding(c["column"], tuple(c["levels"]), c["narrow"])
            for c in document["codings"]
        )
        return cls(
            tuple(document["columns"]),
            encodings,
            document["method"],
            document["input_schema"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json_file(spark, path, self.to_document())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_document(files.read_json_file(spark, path))

    @property
    def _expanded(self) -> list[CategoryEncoding]:
        return [
            encoding
            for encoding in self.codings
            if encoding.narrow and self.method == "onehot"
        ]

    @property
    def _plain_columns(self) -> list[str]:
        onehot_columns = {encoding.column for encoding in self._expanded}
        return [name for name in self.columns if name not in onehot_columns]

    def _encode(self, rows: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the quoted passthrough column names, and ``rows`` with each feature as a double or one-hot array."""
        feature_columns = {name.lower() for name in self.columns}
        passthrough_columns = [
            name for name in rows.columns if name.lower() not in feature_columns
        ]
        onehot_encodings = self._expanded
        encoded_df = encode_categories(
            fill_and_derive_features(rows, skip=passthrough_columns),
            [c for c in self.codings if c not in onehot_encodings],
        )
        double_columns = (
            expr(f"double({quoted(name)}) AS {quoted(name)}")
            for name in self._plain_columns
        )
        passthrough_columns = [quoted(name) for name in passthrough_columns]
        return passthrough_columns, encoded_df.select(
            *passthrough_columns,
            *double_columns,
            *(c.indicators().alias(c.column) for c in onehot_encodings),
        )
