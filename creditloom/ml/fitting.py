"""Fit a model config on a feature matrix, and score a matrix with the fitted model."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.ml.adaboost import AdaBoostModel
from creditloom.ml.binned_forests import MAX_BINS, BinnedForestModel, fit_binned_forest
from creditloom.ml.families import (
    BoostedTrees,
    RandomForest,
    SecondOrderTrees,
    ModelConfig,
)
from creditloom.ml.inputs import (
    IN_FLOAT32_RANGE_SQL,
    MAX_FLOAT32,
    build_input_values,
    build_input_vector,
)
from creditloom.ml.second_order import SecondOrderModel
from creditloom.ml.stages import ProbabilityColumns
from creditloom.schemas import APPLICATION_COLUMNS
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_dataframe
from creditloom.validation import NoTrainingDataError

# Training an ensemble takes hundreds of passes, so partitions must amortize task overhead yet fit in memory.
# As the data grows, partitions first increase in number up to TARGET_PARTITIONS, then in size, then in number again.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 500_000
TARGET_PARTITIONS = 64

# From this row count on, data passes rather than job overhead dominate fit time, so binned training beats MLlib.
MIN_BINNED_ROWS = 100_000

# Tells MLlib the number of classes, which it would otherwise infer with an extra pass over the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_log = logging.getLogger(__name__)


def supports_missing_values(config_or_model: ModelConfig | Model) -> bool:
    """Return whether a config or model distinguishes a null feature value from 0."""
    return isinstance(config_or_model, SecondOrderTrees | SecondOrderModel)


def repartition_for_training(
    matrix_df: DataFrame, rows: int | None = None, precision: str = "float"
) -> DataFrame:
    """Repartition a stored feature matrix evenly, sort within partitions and checkpoint it for repeated passes.

    MLlib samples by partition and row position. Both depend only on the data here, so sampling is reproducible
    across reruns, task retries and cluster sizes. Pass the row count as ``rows``, if known, to skip the count.
    """
    rows = matrix_df.count() if rows is None else rows
    num_partitions = max(
        1,
        min(rows // MIN_PARTITION_ROWS, TARGET_PARTITIONS),
        math.ceil(rows / MAX_PARTITION_ROWS),
    )
    cast_df = matrix_df.withColumn(
        "features", F.col("features").cast(f"array<{precision}>")
    )
    return checkpoint(
        cast_df.repartition(num_partitions, *APPLICATION_COLUMNS).sortWithinPartitions(
            *APPLICATION_COLUMNS
        )
    )


def count_examples_by_class(train_df: DataFrame) -> tuple[int, int]:
    """Return the row counts for target 0 and target 1. Log a warning if any feature exceeds the float32 range."""
    count_exprs = (
        "count_if(target = 0)",
        "count_if(target = 1)",
        f"count_if(NOT {IN_FLOAT32_RANGE_SQL})",
    )
    negatives, positives, clipped = train_df.selectExpr(*count_exprs).first()
    if not negatives + positives:
        raise NoTrainingDataError(
            "There are no labelled applications to fit a model on"
        )
    if clipped:
        _log.warning(
            "%d examples have a feature beyond %g, which counts as that much",
            clipped,
            MAX_FLOAT32,
        )
    return negatives, positives


def add_weight_column(setting: ModelConfig, train_df: DataFrame) -> DataFrame:
    """Add the config's class ``weight`` column, based on the class counts of ``train_df``."""
    return train_df.withColumn(
        "weight", setting.weight(*count_examples_by_class(train_df))
    )


def fit(setting: ModelConfig, train_df: DataFrame) -> Model:
    """Fit on the output of ``repartition_for_training``, using the config's class weights if ``weight`` is absent."""
    if "weight" not in train_df.columns:
        return _fit_with_class_weights(
            setting, train_df, count_examples_by_class(train_df)
        )
    return setting.estimator().fit(
        to_mllib_vectors(
            train_df.select("features", "target", "weight"),
            supports_missing_values(setting),
        )
    )


def should_use_binned_fit(rows: int) -> bool:
    """Return whether the row count is large enough for binned training, provided the config supports it."""
    return rows >= MIN_BINNED_ROWS


def fit_rates(
    setting: BoostedTrees, learning_rates: Sequence[float], train_df: DataFrame
) -> list[Model]:
    """Fit one model per learning rate for a config without subsampling. Binned fits share their data passes."""
    if "weight" in train_df.columns or not should_use_binned_fit(
        sum(class_counts := count_examples_by_class(train_df))
    ):
        return [
            fit(replace(setting, learning_rate=rate), train_df)
            for rate in learning_rates
        ]
    values_df = train_df.select(
        build_input_values().alias("values"),
        "target",
        setting.weight(*class_counts).alias("weight"),
    )
    return setting.fit_rates(values_df, learning_rates)


def fit_matrix(setting: ModelConfig, matrix_df: DataFrame) -> Model:
    """Repartition a stored feature matrix and fit on it, reusing one count for partitioning and class weights."""
    class_counts = count_examples_by_class(matrix_df)
    train_df = repartition_for_training(
        matrix_df,
        sum(class_counts),
        "double" if supports_missing_values(setting) else "float",
    )
    return _fit_with_class_weights(setting, train_df, class_counts)


def _fit_with_class_weights(
    setting: ModelConfig, train_df: DataFrame, class_counts: tuple[int, int]
) -> Model:
    train_df = train_df.withColumn("weight", setting.weight(*class_counts))
    if should_use_binned_fit(sum(class_counts)):
        values_df = train_df.select(
            build_input_values(supports_missing_values(setting)).alias("values"),
            "target",
            "weight",
        )
        match setting:
            case SecondOrderTrees() | BoostedTrees(row_share=1, feature_share=1):
                return setting.fit_values(values_df)
            case RandomForest() if setting.bins <= MAX_BINS:
                return fit_binned_forest(
                    setting.as_fitted(),
                    values_df,
                    class_counts,
                    checkpoint(to_mllib_vectors(train_df.limit(1))),
                )
    return fit(setting, train_df)


def to_mllib_vectors(df: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Convert ``features`` to an MLlib vector and attach binary label metadata to ``target``."""
    return df.withColumn("features", build_input_vector(keep_missing)).withMetadata(
        "target", _BINARY_LABEL_METADATA
    )


def predict(model: Model, matrix_df: DataFrame) -> DataFrame:
    """Score the matrix, replacing ``features`` with the class probabilities ``probability_0`` and ``probability_1``."""
    if isinstance(model, BinnedForestModel):
        risk = model.risk(build_input_values())
        return matrix_df.withColumns(
            {"probability_0": 1 - risk, "probability_1": risk}
        ).drop("features")
    vectors_df = matrix_df.withColumn(
        "features", build_input_vector(supports_missing_values(model))
    )
    return ProbabilityColumns().transform(model.transform(vectors_df))


def create_empty_predictions(matrix_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of ``predict``, for an empty matrix on which no model can be fitted."""
    null_columns = dict.fromkeys(
        ("probability_0", "probability_1"), F.lit(None).cast("double")
    )
    return matrix_df.limit(0).drop("features").withColumns(null_columns)


def build_importance_table(
    spark: SparkSession, model: Model | None, names: Sequence[str]
) -> DataFrame:
    """Rank features by impurity-based importance, breaking ties by name. Without a model, all importances are 0."""
    importances = (
        model.featureImportances.toArray().tolist() if model else [0.0] * len(names)
    )
    ranked = sorted(zip(names, importances), key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def build_stump_table(
    spark: SparkSession, model: AdaBoostModel | None, names: Sequence[str]
) -> DataFrame:
    """Return one row per stump of an AdaBoost model. ``alpha`` is the stump's weight in discrete AdaBoost."""
    rows = [
        (
            round_number,
            names[stump.feature],
            stump.threshold,
            stump.left_probability,
            stump.right_probability,
            int(stump.left_probability > 0.5),
            int(stump.right_probability > 0.5),
            stump.error,
            2 * abs(stump.left_vote),
        )
        for round_number, stump in enumerate(model.stumps if model else [], start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "round_number int, feature string, threshold double, left_probability double, right_probability double, "
        "left_class int, right_class int, error double, alpha double",
    )


def build_tree_table(
    spark: SparkSession, model: SecondOrderModel | None, names: Sequence[str]
) -> DataFrame:
    """Return one row per node of a second-order model. The children of node n are 2n and 2n + 1."""
    rows = []
    get_feature_name = dict(enumerate(names)).get
    for tree_number, tree in enumerate(model.trees if model else [], start=1):
        candidates = list(map(get_feature_name, tree.candidates))
        rows += [
            (
                tree_number,
                node_id,
                candidates,
                get_feature_name(node.feature),
                node.threshold,
                node.missing_left,
                node.value,
            )
            for node_id, node in tree.nodes.items()
        ]
    return create_local_dataframe(
        spark,
        rows,
        "tree_number int, node int, candidates array<string>, "
        "feature string, threshold double, missing_left boolean, leaf_value double",
    )
