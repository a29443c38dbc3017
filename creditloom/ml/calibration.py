"""Calibrate model scores to default rates.

Class weights improve a model's ranking, but they also inflate its predicted probabilities.
"""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.versions import resolve_current_version
from creditloom.validation import require_columns

MAPPING_DIR = "mapping"


@dataclass(frozen=True)
class Calibration:
    """Isotonic calibration of ``probability_1``: linear between fitted scores and constant outside their range."""

    mapping: IsotonicRegressionModel

    @classmethod
    def fit(cls, scores_df: DataFrame) -> "Calibration":
        """Fit a least-squares isotonic regression of ``target`` on the scores, without binning or rounding them.

        Rows are first aggregated by score. Score ranges are then pooled in parallel, and only the resulting
        breakpoints are collected for the final merge.
        """
        require_columns(scores_df, ["probability_1", "target"])
        rates_df = scores_df.groupBy("probability_1").agg(
            F.avg("target").alias("rate"), F.count("*").alias("rows")
        )
        isotonic = IsotonicRegression(
            featuresCol="probability_1",
            labelCol="rate",
            weightCol="rows",
            predictionCol="calibrated_probability",
        )
        return cls(isotonic.fit(rates_df))

    def apply(self, scores_df: DataFrame) -> DataFrame:
        """Add the ``calibrated_probability`` column."""
        return self.mapping.transform(scores_df)

    def write_into(self, version_dir: str) -> None:
        """Save the mapping to a version directory. The caller is responsible for publishing the version."""
        self.mapping.save(f"{version_dir}/{MAPPING_DIR}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        """Load the latest complete calibration under ``path``, or the specific version that ``path`` points to."""
        return cls(
            IsotonicRegressionModel.load(
                f"{resolve_current_version(spark, path)}/{MAPPING_DIR}"
            )
        )
