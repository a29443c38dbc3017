"""Split datasets and evaluate scores and features without fitting a model."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.categories import CONTRACT_TYPES
from creditloom.concurrency import map_concurrently
from creditloom.operators import correlation, monitoring, sampling
from creditloom.operators.features import FEATURE_NAMES
from creditloom.operators.rollups import compute_late_month_share
from creditloom.plans import REPORTING_DATE
from creditloom.plans.features.queries import (
    feature_table,
    model_matrix,
    training_feature_table,
)
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_records, read_table

# Holdout configurations as (percentage, seed) pairs.
HOLDOUTS = ((30, 42), (20, 42), (20, 7))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled applications, with their membership of each reproducible holdout."""
    holdout_flags = {
        f"holdout_{percent}_seed_{seed}": sampling.is_in_holdout(percent / 100, seed)
        for percent, seed in HOLDOUTS
    }
    return _examples(spark, data_dir).withColumns(holdout_flags)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled applications in five shuffled folds that keep the class ratio."""
    return sampling.with_folds(_examples(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled applications, weighted to offset the rarity of defaults."""
    return sampling.with_class_weights(_examples(spark, data_dir))


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and highly correlated model features."""
    return correlation.correlated_features(model_matrix(spark, data_dir), FEATURE_NAMES)


def cleaning_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew caused by cleaning only the training data."""
    return monitoring.compute_training_serving_skew(
        read_records(spark, data_dir), REPORTING_DATE
    )


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.get_labelled_applications(read_table(spark, data_dir, "flags"))


def _score_by_late_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = compute_late_month_share(read_table(spark, data_dir, "accounts"))
    return (
        _examples(spark, data_dir).join(scores_df, "uid", "left").fillna(0.0, ["score"])
    )
