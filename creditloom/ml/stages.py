"""Pre- and post-processing stages that let a model be saved as a standard ``PipelineModel``."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.categories import Vocabulary
from creditloom.ml.inputs import build_input_vector
from creditloom.operators.encoding import build_feature_array
from creditloom.operators.features import FeatureSet


class FeatureAssembler(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Assembles ``inputCols``, matched by name, into a ``features`` vector. A missing column raises an error.

    Also stores the ``feature_set`` that must be used to build those columns.
    """

    keepMissing = Param(
        Params._dummy(),
        "keepMissing",
        "whether null is NaN and not 0",
        TypeConverters.toBoolean,
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "the category lists, as JSON",
        TypeConverters.toString,
    )
    featureOptions = Param(
        Params._dummy(),
        "featureOptions",
        "the other options, as JSON",
        TypeConverters.toString,
    )

    @classmethod
    def of(
        cls, features: Sequence[str], feature_set: FeatureSet, keep_missing: bool
    ) -> "FeatureAssembler":
        """Create an assembler for an ordered subset of a feature set's features."""
        options = asdict(feature_set)
        json_params = {
            "categories": json.dumps(options.pop("vocabulary")),
            "featureOptions": json.dumps(options),
        }
        return cls()._set(
            inputCols=list(features), keepMissing=keep_missing, **json_params
        )

    @property
    def feature_set(self) -> FeatureSet:
        """The categories and options that the model was trained with."""
        categories, options = map(
            self.getOrDefault, (self.categories, self.featureOptions)
        )
        return FeatureSet(Vocabulary.from_json(categories), **json.loads(options))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        array_df = dataset.withColumn(
            "features", build_feature_array(dataset, self.getInputCols(), fill=None)
        )
        return array_df.withColumn(
            "features", build_input_vector(self.getOrDefault(self.keepMissing))
        )


class ProbabilityColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces a classifier's input and output columns with ``probability_0`` and ``probability_1``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive_probability = vector_to_array(F.col("probability"))[1]
        scored_df = dataset.withColumns(
            {
                "probability_0": 1 - positive_probability,
                "probability_1": positive_probability,
            }
        )
        return scored_df.drop("features", "rawPrediction", "probability", "prediction")
