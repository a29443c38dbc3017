"""Check that the model queries meet quality thresholds on the supplied tables with their default hyperparameters.

Tests that need their own full-size boosting run are marked ``slow``; run them with ``pytest -m slow``.
"""

from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.jobs import training
from creditloom.ml.families import BoostedTrees, RandomForest
from creditloom.ml.fitting import predict
from creditloom.operators.features import FEATURE_NAMES
from creditloom.operators.rollups import PAYMENT_MEASURES
from creditloom.plans.models import queries as models
from creditloom.plans.statements import load_statement
from tests.support import assert_same_rows, connect_duckdb, pairwise_auc, collect_rows
from tests.test_second_order import verify_trees_and_get_log_odds

slow = pytest.mark.slow


def _memoize(func, key):
    """Wrap ``func`` to cache its results by ``key(*args)``."""
    results = {}

    def wrapper(*args):
        if (cache_key := key(*args)) not in results:
            results[cache_key] = func(*args)
        return results[cache_key]

    return wrapper


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def stated(folder):
    return cache(lambda name: connect_duckdb(folder).sql(load_statement(name)).df())


@pytest.mark.parametrize(
    "setting",
    [RandomForest(trees=5), BoostedTrees(trees=5)],
    ids=lambda setting: setting.family,
)
def test_holdout_labels_do_not_leak_into_scores(spark, folder, setting):
    matrix = models._matrix(spark, folder)
    flipped_matrix = matrix.withColumn(
        "target", F.expr("IF(is_holdout, 1 - target, target)")
    )
    assert_same_rows(
        *(
            predict(training.fit_on_train_split(df, setting), matrix)
            for df in (matrix, flipped_matrix)
        )
    )


@slow
def test_second_order_trees_match_reference_and_meet_training_auc_threshold(
    spark, folder, stated
):
    features_pdf = stated("training_feature_table").query(
        "uid.notna() and target in (0, 1)"
    )
    values = features_pdf[list(FEATURE_NAMES)].astype(float).to_numpy().round(6)
    targets = features_pdf.target.to_numpy(int)
    nodes = collect_rows(models.missing_aware_boosting_job(spark, folder))
    log_odds = verify_trees_and_get_log_odds(
        nodes, FEATURE_NAMES, values, targets, models.MISSING_AWARE_MODEL_CONFIG
    )
    assert pairwise_auc(log_odds, targets) >= 0.7


def test_second_order_trees_meet_holdout_auc_threshold(spark, folder):
    matrix = models._matrix(spark, folder)
    model = training.fit_on_train_split(
        matrix, replace(models.MISSING_AWARE_MODEL_CONFIG, trees=15)
    )
    scores = collect_rows(
        predict(model, matrix.filter("is_holdout")).select("probability_1", "target")
    )
    assert pairwise_auc(*zip(*scores)) >= 0.62
