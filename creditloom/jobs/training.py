"""Train, tune and save a model from labelled files or stored records."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import Model
from pyspark.sql import DataFrame

from creditloom.categories import Vocabulary
from creditloom.concurrency import map_concurrently
from creditloom.jobs.intake import take_in
from creditloom.jobs.selection import chi_square_ranking, labelled_table
from creditloom.jobs.shapes import build_observed_features
from creditloom.ml.families import TRAINING_GRID, ModelConfig
from creditloom.ml.fitting import fit, fit_matrix, predict
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.tuning import Folds, Trial, best_trial, search_grid, trial_table
from creditloom.operators.cleaning import clean_training_accounts
from creditloom.operators.encoding import build_model_matrix
from creditloom.operators.features import (
    STANDARD_FEATURES,
    FeatureSet,
    training_feature_table,
)
from creditloom.operators.metrics import roc_auc
from creditloom.operators.sampling import is_in_holdout
from creditloom.operators.screening import DEFAULT_LEVEL, kept_features
from creditloom.operators.vocabulary import build_category_vocabulary, to_vocabulary
from creditloom.sources.deliveries import Delivery
from creditloom.sources.filesystem import write_json
from creditloom.sources.scratch import scratch_scope, scratch_table
from creditloom.sources.sinks import write_tables
from creditloom.sources.tables import CreditRecords
from creditloom.sources.versions import new_version

HOLDOUT_FRACTION = 0.2

# Checkpoint directory, next to the published versions, that lets a rerun reuse completed fits.
JOURNAL_DIR = "journal"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run. ``scores`` contains every labelled application, with an ``is_holdout`` flag."""

    model: RiskModel
    folder: str
    trials: list[Trial]
    best: Trial
    scores: DataFrame
    holdout_auc: float | None


def build_training_vocabulary(records: CreditRecords, min_rows: int = 1) -> Vocabulary:
    """Build the category vocabulary from rows with a non-null ``uid``, after cleaning the accounts."""
    cleaned_records = replace(
        records, accounts=clean_training_accounts(records.accounts)
    )
    records_with_uid = CreditRecords(
        *(
            df.filter("uid IS NOT NULL")
            for df in cleaned_records.by_table_name().values()
        )
    )
    return to_vocabulary(build_category_vocabulary(records_with_uid, min_rows))


def build_training_matrix(
    records: CreditRecords,
    as_of: date,
    feature_set: FeatureSet = STANDARD_FEATURES,
    features: Sequence[str] | None = None,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Clean the records and materialise their model matrix, preserving nulls and adding an ``is_holdout`` flag."""
    features_df = training_feature_table(records, as_of, feature_set)
    return _materialize_matrix(
        features_df,
        feature_set.names() if features is None else features,
        holdout_fraction,
    )


def fit_on_train_split(matrix: DataFrame, setting: ModelConfig) -> Model:
    """Fit one configuration on a ``build_training_matrix`` result. The holdout affects neither weights nor model."""
    return fit_matrix(setting, matrix.filter("NOT is_holdout"))


def build_cv_folds(matrix: DataFrame, num_folds: int = 5) -> Folds:
    """Split a ``build_training_matrix`` result into stratified folds, excluding the holdout."""
    return Folds.deal(matrix.filter("NOT is_holdout"), num_folds)


@scratch_scope()
def train(
    delivery: Delivery,
    model_path: str,
    as_of: date,
    grid: Sequence[ModelConfig] = TRAINING_GRID,
    feature_set: FeatureSet = STANDARD_FEATURES,
    features: Sequence[str] | None = None,
    strict: bool = False,
) -> TrainingRun:
    """Search ``grid`` with five-fold cross-validation, then refit the best model, evaluate it on the holdout and save it.

    ``features`` restricts the model's inputs, for example to the output of a feature selection job. Writes the
    model, its ``scores``, the ``trials``, the per-step ``shapes`` and the rejected files and records to a new
    version under ``model_path``. Strict mode fails on any reject before writing output.
    """
    features = feature_set.names() if features is None else tuple(features)
    intake = take_in(delivery, as_of, strict)
    observed_features = build_observed_features(
        intake, as_of, feature_set, training=True
    )
    matrix = _materialize_matrix(observed_features.table, features, HOLDOUT_FRACTION)
    reports = {"shapes": observed_features.shapes(len(features)), **intake.rejects}
    return _tune_and_publish(
        matrix, model_path, as_of, grid, feature_set, features, reports
    )


@scratch_scope()
def select_tune_refit(
    records: CreditRecords,
    model_paths: Mapping[str, str],
    as_of: date,
    level: float = DEFAULT_LEVEL,
    grid: Sequence[ModelConfig] = TRAINING_GRID,
    feature_set: FeatureSet = STANDARD_FEATURES,
) -> dict[str, TrainingRun]:
    """Run chi-square feature selection on ``feature_set``, then tune, refit and save as ``train`` does.

    ``model_paths`` maps each selection rule to its model directory. All rules share the feature table,
    the holdout and the folds. Each model uses its features in rank order and is saved with the ``ranking``.
    A rule that selects no features produces no model and is omitted from the result.
    """
    labelled_df = labelled_table(records, as_of, feature_set)
    ranking = chi_square_ranking(labelled_df, feature_set.names(), level)
    features_by_rule = {
        rule: tuple(features)
        for rule in model_paths
        if (features := kept_features(ranking, rule))
    }

    def train_for_rule(rule: str) -> TrainingRun:
        matrix = build_model_matrix(
            labelled_df, features_by_rule[rule], fill=None
        ).withColumn("is_holdout", is_in_holdout(HOLDOUT_FRACTION))
        return _tune_and_publish(
            matrix,
            model_paths[rule],
            as_of,
            grid,
            feature_set,
            features_by_rule[rule],
            {"ranking": ranking},
        )

    return dict(
        zip(
            features_by_rule,
            map_concurrently(
                labelled_df.sparkSession, train_for_rule, features_by_rule
            ),
        )
    )


@scratch_scope()
def fit_on_all(
    records: CreditRecords,
    model_path: str,
    as_of: date,
    setting: ModelConfig,
    feature_set: FeatureSet = STANDARD_FEATURES,
) -> RiskModel:
    """Fit a fixed configuration without a holdout and publish the model as a new version under ``model_path``."""
    classifier = fit_matrix(setting, build_training_matrix(records, as_of, feature_set))
    model = RiskModel(classifier, feature_set.names(), feature_set)
    model.save(records.applications.sparkSession, model_path)
    return model


@scratch_scope()
def compare_settings(
    records: CreditRecords,
    output_path: str,
    as_of: date,
    grid: Sequence[ModelConfig],
    features: Sequence[str] | None = None,
    feature_set: FeatureSet = STANDARD_FEATURES,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Cross-validate a grid, excluding the holdout, and publish all ``trials`` and the best per family in ``best.json``.

    ``features`` restricts the models' inputs. ``max_fit_rows`` caps the rows per fit, which deep forests need
    on large datasets. Rerunning an interrupted job skips the completed fits.
    """
    spark = records.applications.sparkSession
    folds = build_cv_folds(
        build_training_matrix(records, as_of, feature_set, features)
    ).bounded(max_fit_rows)
    trials = search_grid(folds, grid, f"{output_path}/{JOURNAL_DIR}")
    families = dict.fromkeys(config.family for config in grid)
    with new_version(spark, output_path) as version_dir:
        written_tables = write_tables(
            {"trials": trial_table(spark, trials)}, version_dir
        )
        write_json(
            spark,
            f"{version_dir}/best.json",
            [best_trial(trials, family).summary() for family in families],
        )
    return written_tables["trials"]


def _materialize_matrix(
    features_df: DataFrame, features: Sequence[str], holdout_fraction: float
) -> DataFrame:
    matrix = build_model_matrix(features_df, features, fill=None)
    return scratch_table(
        matrix.withColumn("is_holdout", is_in_holdout(holdout_fraction)), "matrix"
    )


def _tune_and_publish(
    matrix: DataFrame,
    model_path: str,
    as_of: date,
    grid: Sequence[ModelConfig],
    feature_set: FeatureSet,
    features: tuple[str, ...],
    reports: Mapping[str, DataFrame],
) -> TrainingRun:
    spark = matrix.sparkSession
    folds = build_cv_folds(matrix)
    trials = search_grid(folds, grid, f"{model_path}/{JOURNAL_DIR}")
    best = best_trial(trials)
    for trial in trials:
        _log.info("%s%s", trial.summary(), " (best)" if trial is best else "")

    model = RiskModel(fit(best.setting, folds.examples), features, feature_set)
    tables = {
        "scores": predict(model.classifier, matrix),
        "trials": trial_table(spark, trials),
        **reports,
    }

    with new_version(spark, model_path) as version_dir:
        model.write_into(spark, version_dir)
        scores = write_tables(tables, version_dir)["scores"]
        holdout_auc = roc_auc(scores.filter("is_holdout"), "probability_1").first().auc
        write_json(
            spark,
            f"{version_dir}/summary.json",
            {**best.summary(), "holdout_auc": holdout_auc, "as_of": str(as_of)},
        )
    _log.info(
        "Published a model with holdout ROC AUC %s in %s", holdout_auc, version_dir
    )
    return TrainingRun(model, version_dir, trials, best, scores, holdout_auc)
