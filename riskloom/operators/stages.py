"""Feature preprocessing as a Spark ML stage, for use in a ``Pipeline`` before any MLlib estimator."""

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.operators.encoding import MAX_CATEGORIES
from riskloom.operators.preparation import Preprocessor


class FeaturePreparerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the raw application columns with a ``features`` vector."""

    preparation = Param(
        Params._dummy(),
        "preparation",
        "the learned preparation, as JSON",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preprocessor = Preprocessor.from_document(
            json.loads(self.getOrDefault(self.preparation))
        )
        return preprocessor.assemble(dataset).withColumn(
            "features", array_to_vector(col("features"))
        )


class FeaturePreparer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a :class:`Preprocessor`. Inside a ``CrossValidator``, it is fitted on each fold's training rows only."""

    method = Param(
        Params._dummy(), "method", "label or onehot", TypeConverters.toString
    )
    maxCategories = Param(
        Params._dummy(),
        "maxCategories",
        "the most values of a narrow column",
        TypeConverters.toInt,
    )
    skipCols = Param(
        Params._dummy(),
        "skipCols",
        "columns that are not features",
        TypeConverters.toListString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            method="label",
            maxCategories=MAX_CATEGORIES,
            skipCols=[ID_COLUMN, LABEL_COLUMN],
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        fit_args = map(
            self.getOrDefault, (self.method, self.maxCategories, self.skipCols)
        )
        model = FeaturePreparerModel()
        model.set(
            model.preparation,
            json.dumps(Preprocessor.fit(dataset, *fit_args).to_document()),
        )
        return model
