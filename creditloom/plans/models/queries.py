"""Fit, tune, save and apply models.

Without labelled applications, no model can be fitted. Queries with one row per labelled application or per stump
are then empty. Queries that score other applications or rank features by elimination raise ``NoTrainingDataError``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.jobs import training
from creditloom.jobs.promotion import DEFAULT_Z_THRESHOLD, challenge
from creditloom.jobs.recalibration import recalibrate
from creditloom.jobs.scoring import score_parsed_batch, score_records
from creditloom.ml.families import (
    COMPARISON_GRID,
    PRUNING_GRID,
    TRAINING_GRID,
    BoostedStumps,
    BoostedTrees,
    RandomForest,
    SecondOrderTrees,
    ModelConfig,
)
from creditloom.ml.fitting import (
    fit_matrix,
    build_importance_table,
    predict,
    build_stump_table,
    build_tree_table,
    create_empty_predictions,
)
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.shapley import DEFAULT_NUM_REASONS
from creditloom.operators.encoding import build_feature_array
from creditloom.operators.features import (
    FEATURE_NAMES,
    STANDARD_FEATURES,
    FeatureSet,
    build_scoring_feature_table,
)
from creditloom.plans import REPORTING_DATE
from creditloom.plans.features.queries import feature_table
from creditloom.schemas import APPLICATION_COLUMNS, APPLICATION_KEY
from creditloom.sources.deliveries import Delivery
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_records, create_local_dataframe
from creditloom.validation import NoTrainingDataError

DEFAULT_FOREST = RandomForest(trees=100, depth=10, min_leaf=1)
SCORING_MODEL_CONFIG = BoostedTrees(trees=100, depth=3, learning_rate=0.1)
MISSING_AWARE_MODEL_CONFIG = SecondOrderTrees(
    trees=100, depth=3, learning_rate=0.1, feature_share=0.7
)
REBALANCED_FOREST = RandomForest(
    trees=100, depth=10, min_split=10, weighting="balanced_subsample"
)

_SCORES_SCHEMA = "uid string, name_contract_type string, target int, is_holdout boolean, probability_1 double"
_BEST_MODEL_SCHEMA = "learning_rate double, holdout_auc double"
_SELECTED_SCORES_SCHEMA = f"selection_rule string, {_SCORES_SCHEMA}, feature_count int, mean_aucs array<double>, {_BEST_MODEL_SCHEMA}"


def random_forest(
    spark: SparkSession, data_dir: str, setting: RandomForest = DEFAULT_FOREST
) -> DataFrame:
    """Score the training and holdout applications with a class-weighted random forest."""
    _, scores_df = _fit_and_score(spark, data_dir, setting)
    return scores_df


def rebalanced_forest(
    spark: SparkSession, data_dir: str, setting: RandomForest = REBALANCED_FOREST
) -> DataFrame:
    """Run ``random_forest`` with class weights per bootstrap sample and a minimum of ten rows to split a node."""
    return random_forest(spark, data_dir, setting)


def boosted_trees(
    spark: SparkSession, data_dir: str, setting: BoostedTrees = SCORING_MODEL_CONFIG
) -> DataFrame:
    """Fit and save the gradient-boosted scoring model, and return its training and holdout scores."""
    model, scores_df = _fit_and_score(spark, data_dir, setting)
    if model:
        model.save(spark, create_scoped_temp_dir(spark, "model"))
    return scores_df


def missing_aware_boosting_job(
    spark: SparkSession,
    data_dir: str,
    setting: SecondOrderTrees = MISSING_AWARE_MODEL_CONFIG,
) -> DataFrame:
    """Second-order trees on all labelled applications, node by node. They tell "no history" from a history of zeros.

    The model is saved, and every stored application is scored with it as reloaded.
    """
    records = read_records(spark, data_dir)
    model_path = create_scoped_temp_dir(spark, "model")
    try:
        model = training.fit_on_all(records, model_path, REPORTING_DATE, setting)
    except NoTrainingDataError:
        return build_tree_table(spark, None, FEATURE_NAMES)
    score_records(
        records,
        model_path,
        create_scoped_temp_dir(spark, "predictions"),
        REPORTING_DATE,
    )
    return build_tree_table(spark, model.classifier, model.features)


def adaboost_discrete(
    spark: SparkSession, data_dir: str, stumps: int = 50, learning_rate: float = 1.0
) -> DataFrame:
    """Discrete AdaBoost on all labelled applications, stump by stump."""
    stumps_df = _fit_stump_table(
        spark, data_dir, BoostedStumps(stumps, learning_rate, "discrete")
    )
    return stumps_df.select(
        "round_number",
        "feature",
        "threshold",
        "left_class",
        "right_class",
        "error",
        "alpha",
    )


def adaboost_real(
    spark: SparkSession, data_dir: str, stumps: int = 50, learning_rate: float = 1.0
) -> DataFrame:
    """Real-valued AdaBoost on all labelled applications, stump by stump."""
    stumps_df = _fit_stump_table(
        spark, data_dir, BoostedStumps(stumps, learning_rate, "real")
    )
    return stumps_df.select(
        "round_number", "feature", "threshold", "left_probability", "right_probability"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, setting: RandomForest = DEFAULT_FOREST
) -> DataFrame:
    """Return the random forest's feature importances. All are 0 if there are no labelled applications."""
    matrix = _matrix(spark, data_dir)
    forest = None if matrix.isEmpty() else training.fit_on_train_split(matrix, setting)
    return build_importance_table(spark, forest, FEATURE_NAMES)


def grid_search_cv(
    spark: SparkSession, data_dir: str, grid: Sequence[ModelConfig] = COMPARISON_GRID
) -> DataFrame:
    """Compare model configurations by cross-validated ROC AUC. The default grid has two per model family."""
    records = read_records(spark, data_dir)
    output_path = create_scoped_temp_dir(spark, "trials")
    trials_df = training.compare_settings(records, output_path, REPORTING_DATE, grid)
    return trials_df.drop("parameters", "requested", "is_alias")


def forest_pruning_search(
    spark: SparkSession, data_dir: str, grid: Sequence[RandomForest] = PRUNING_GRID
) -> DataFrame:
    """Compare forest sizes and pruning parameters by cross-validated ROC AUC, using one fit per fold."""
    records = read_records(spark, data_dir)
    output_path = create_scoped_temp_dir(spark, "trials")
    trials_df = training.compare_settings(records, output_path, REPORTING_DATE, grid)
    parsed_trials_df = trials_df.withColumn(
        "cut", F.from_json("parameters", "trees int, depth int, min_split int")
    )
    return parsed_trials_df.select(
        "setting", "cut.*", "fold_aucs", "mean_auc", "is_best"
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, setting: BoostedTrees = SCORING_MODEL_CONFIG
) -> DataFrame:
    """Score every application with the boosted model before and after saving and reloading it.

    The reloaded model receives the feature columns in reverse order to verify that it resolves them by name.
    """
    fitted_model = fit_scoring_model(spark, data_dir, setting)
    reloaded_model = RiskModel.load(
        spark, fitted_model.save(spark, create_scoped_temp_dir(spark, "model"))
    )
    scored_df = fitted_model.score(feature_table(spark, data_dir)).selectExpr(
        *APPLICATION_COLUMNS,
        "probability_1 AS probability_before",
        *reversed(FEATURE_NAMES),
    )
    rescored_df = reloaded_model.score(scored_df)
    return rescored_df.selectExpr(
        *APPLICATION_COLUMNS, "probability_before", "probability_1 AS probability_after"
    )


def training_job(
    spark: SparkSession, data_dir: str, grid: Sequence[BoostedTrees] = TRAINING_GRID
) -> DataFrame:
    """Tune and save a model using the labelled files, and return its scores on that data."""
    delivery = Delivery.from_tables(spark, data_dir, "train")
    try:
        run = training.train(
            delivery, create_scoped_temp_dir(spark, "model"), REPORTING_DATE, grid
        )
    except NoTrainingDataError:
        return create_local_dataframe(
            spark, [], f"{_SCORES_SCHEMA}, {_BEST_MODEL_SCHEMA}"
        )
    return run.scores.select(
        *APPLICATION_COLUMNS,
        "is_holdout",
        "probability_1",
        F.lit(run.best.setting.learning_rate).alias("learning_rate"),
        F.lit(run.holdout_auc).cast("double").alias("holdout_auc"),
    )


def fit_scoring_model(
    spark: SparkSession,
    data_dir: str,
    setting: ModelConfig,
    feature_set: FeatureSet = STANDARD_FEATURES,
) -> RiskModel:
    """Fit a model on the training split, as ``boosted_trees`` does, and return it without saving."""
    classifier = training.fit_on_train_split(
        _matrix(spark, data_dir, feature_set), setting
    )
    return RiskModel(classifier, feature_set.names(), feature_set)


def _fit_and_save_model(
    spark: SparkSession,
    data_dir: str,
    setting: ModelConfig,
    feature_set: FeatureSet = STANDARD_FEATURES,
) -> str:
    return fit_scoring_model(spark, data_dir, setting, feature_set).save(
        spark, create_scoped_temp_dir(spark, "model")
    )


def _matrix(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    return training.build_training_matrix(
        read_records(spark, data_dir), REPORTING_DATE, feature_set
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, setting: ModelConfig
) -> tuple[RiskModel | None, DataFrame]:
    """Return the fitted model and its scores, or ``None`` and an empty DataFrame if there is no labelled data."""
    matrix = _matrix(spark, data_dir)
    model = (
        None
        if matrix.isEmpty()
        else RiskModel(training.fit_on_train_split(matrix, setting))
    )
    scores_df = (
        predict(model.classifier, matrix) if model else create_empty_predictions(matrix)
    )
    return model, scores_df.select(*APPLICATION_COLUMNS, "is_holdout", "probability_1")


def _fit_stump_table(
    spark: SparkSession, data_dir: str, setting: BoostedStumps
) -> DataFrame:
    matrix = _matrix(spark, data_dir)
    return build_stump_table(
        spark, None if matrix.isEmpty() else fit_matrix(setting, matrix), FEATURE_NAMES
    )
