"""Test the built-in queries that have no SQL equivalent, using a small loan dataset with a known signal."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from creditloom.ml.families import (
    BoostedStumps,
    BoostedTrees,
    RandomForest,
    SecondOrderTrees,
    build_param_grid,
)
from creditloom.operators.features import FEATURE_NAMES
from creditloom.operators.rollups import PAYMENT_MEASURES
from creditloom.plans.evaluation import queries as evaluation
from creditloom.plans.models import queries as models
from creditloom.plans.streams import queries as streams
from creditloom.schemas import APPLICATION_COLUMNS, APPLICATION_KEY
from tests.applicants import APPLICATIONS, IS_LATE, LABELLED_APPLICATIONS, write_tables
from tests.support import assert_same_rows, pairwise_auc

# A single split captures the synthetic signal, so small ensembles are enough.
BOOSTED = BoostedTrees(trees=3, depth=2)
FOREST = RandomForest(trees=5, depth=2, split_features="30")
SIGNAL_FEATURES = {measure.name for measure in PAYMENT_MEASURES}

QUERIES = {
    "grid_search_cv": partial(
        models.grid_search_cv, grid=[FOREST, BOOSTED, BoostedStumps(stumps=1)]
    ),
    "training_job": partial(
        models.training_job, grid=[BoostedTrees(1, 0.5, depth=0), BOOSTED]
    ),
    "missing_aware_boosting_job": partial(
        models.missing_aware_boosting_job, setting=SecondOrderTrees(2, depth=1)
    ),
    "forest_pruning_search": partial(
        models.forest_pruning_search,
        grid=build_param_grid(RandomForest, trees=[9], depth=(0, 2)),
    ),
    "rebalanced_forest": partial(
        models.rebalanced_forest, setting=replace(models.REBALANCED_FOREST, trees=5)
    ),
    "random_forest": partial(models.random_forest, setting=FOREST),
    "feature_importance": partial(models.feature_importance, setting=FOREST),
    "boosted_trees": partial(models.boosted_trees, setting=BOOSTED),
    "model_roundtrip": partial(models.model_roundtrip, setting=BOOSTED),
    "stream_scoring": partial(streams.stream_scoring, setting=BOOSTED),
    "adaboost_discrete": partial(models.adaboost_discrete, stumps=2),
    "adaboost_real": partial(models.adaboost_real, stumps=2),
    "correlated_features": evaluation.correlated_features,
}

EMPTY_WITHOUT_LABELS = (
    "random_forest",
    "boosted_trees",
    "adaboost_discrete",
    "adaboost_real",
    "training_job",
    "missing_aware_boosting_job",
)

LATE, TARGETS = np.array(
    [(IS_LATE.get(uid, False), target) for uid, _, target in LABELLED_APPLICATIONS]
).T


def _run_queries(spark, data_path, query_names):
    """Yield a function that returns a query's result as a pandas DataFrame.

    Small Spark jobs spend most of their time waiting, so the queries run concurrently.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_path).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        yield lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    yield from _run_queries(
        spark, write_tables(tmp_path_factory.mktemp("book")), QUERIES
    )


@pytest.mark.parametrize(
    "name", ["random_forest", "rebalanced_forest", "boosted_trees", "training_job"]
)
def test_models_meet_holdout_auc_threshold(result, name):
    scores = result(name)
    assert_same_rows(
        scores[list(APPLICATION_COLUMNS)].itertuples(index=False), LABELLED_APPLICATIONS
    )
    holdout = scores[scores.is_holdout]
    assert pairwise_auc(holdout.probability_1, holdout.target) > 0.75


def test_training_job_reports_best_model(result):
    holdout = result("training_job").query("is_holdout")
    assert set(holdout.learning_rate) == {BOOSTED.learning_rate}
    assert np.allclose(
        holdout.holdout_auc, pairwise_auc(holdout.probability_1, holdout.target)
    )


@pytest.mark.parametrize("name", ["stream_scoring"])
def test_saved_model_scores_match_across_queries(result, name):
    joined = result("model_roundtrip").merge(
        result(name), on=list(APPLICATION_KEY), how="outer"
    )
    assert len(joined) == len(APPLICATIONS)
    assert (
        list(joined.probability_before)
        == list(joined.probability_after)
        == list(joined.probability_1)
    )


def test_second_order_trees_and_pruned_forests_learn_signal(result):
    nodes = result("missing_aware_boosting_job")
    assert len(nodes) == 6 and set(nodes.feature.dropna()) <= SIGNAL_FEATURES
    unsplit, split = result("forest_pruning_search").sort_values("depth").itertuples()
    assert unsplit.mean_auc == 0.5 and split.mean_auc > 0.75 and split.is_best


def test_first_stump_splits_on_late_payments(result):
    discrete, real = (
        result(name).set_index("round_number").loc[1]
        for name in ("adaboost_discrete", "adaboost_real")
    )
    assert {discrete.feature, real.feature} <= SIGNAL_FEATURES
    assert discrete.error == pytest.approx(np.mean(LATE != TARGETS))
    leaf_probabilities = sorted([real.left_probability, real.right_probability])
    assert leaf_probabilities == pytest.approx(
        [TARGETS[LATE == 0].mean(), TARGETS[LATE == 1].mean()]
    )


def test_correlated_features_detects_duplicate_features(result):
    correlations = (
        result("correlated_features")
        .set_index(["feature_a", "feature_b"])
        .rank_correlation
    )
    assert [
        correlations[name, name.removesuffix("_x")]
        for name in FEATURE_NAMES
        if name.endswith("_x")
    ] == [1.0] * 6
