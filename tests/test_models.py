import json
import math
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from creditloom.categories import Vocabulary
from creditloom.ml.families import (
    FULL_GRID,
    BoostedStumps,
    BoostedTrees,
    RandomForest,
    SecondOrderTrees,
)
from creditloom.ml.fitting import (
    fit,
    build_importance_table,
    repartition_for_training,
    predict,
    build_stump_table,
)
from creditloom.ml.risk_model import RiskModel
from creditloom.operators.features import FeatureSet
from tests import other_cluster
from tests.support import (
    assert_same_rows,
    make_model_matrix,
    pairwise_auc,
    collect_rows,
)

FEATURE_NAMES = ("noise", "signal", "constant", "weak", "count")
SMALL_MODEL_CONFIGS = [
    RandomForest(trees=10, depth=3),
    BoostedTrees(trees=5, depth=2, row_share=0.7, feature_share=0.7),
    BoostedStumps(stumps=5, algorithm="real"),
    RandomForest(trees=6, depth=3, min_split=10, weighting="balanced_subsample"),
    SecondOrderTrees(trees=2, depth=2, row_share=0.7),
]


def _make_synthetic_data(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    values = np.column_stack(
        [
            rng.integers(0, 40, (num_rows, 2)) / 8,
            np.ones(num_rows),
            rng.poisson(2, (num_rows, 2)),
        ]
    )
    default_probs = 1 / (1 + np.exp(6.5 - 1.5 * values[:, 1] - 0.3 * values[:, 3]))
    return values, (rng.random(num_rows) < default_probs).astype(int)


@pytest.fixture(scope="module")
def training(spark):
    return repartition_for_training(
        make_model_matrix(spark, *_make_synthetic_data(600, seed=1))
    )


@pytest.mark.parametrize(
    "setting", SMALL_MODEL_CONFIGS, ids=lambda setting: setting.family
)
def test_every_family_learns_signal_and_round_trips_through_save_and_load(
    spark, training, setting, tmp_path
):
    test_df = make_model_matrix(spark, *_make_synthetic_data(400, seed=2))
    test_df = test_df.select(
        "uid",
        "target",
        *(F.get("features", i).alias(name) for i, name in enumerate(FEATURE_NAMES)),
    )
    model = RiskModel(
        fit(setting, training),
        FEATURE_NAMES,
        FeatureSet(Vocabulary(credit_type=("Prêt", "")), juneteenth=True),
    )

    scores = collect_rows(
        model.score(test_df).select("uid", "target", "probability_0", "probability_1")
    )
    _, targets, repayment_probs, default_probs = map(np.array, zip(*scores))
    assert pairwise_auc(default_probs, targets) > 0.8
    assert (
        np.allclose(repayment_probs + default_probs, 1)
        and 0 <= default_probs.min()
        and default_probs.max() <= 1
    )

    model.save(spark, str(tmp_path / "new" / "model"))
    loaded = RiskModel.load(spark, str(tmp_path / "new" / "model"))
    assert (loaded.features, loaded.feature_set) == (model.features, model.feature_set)
    rescored_df = loaded.score(test_df.select(*reversed(test_df.columns)))
    assert_same_rows(
        rescored_df.select("uid", "target", "probability_0", "probability_1"), scores
    )
    pipeline_model = PipelineModel.load(
        str(tmp_path / "new" / "model" / "v000001" / "pipeline")
    )
    assert_same_rows(pipeline_model.transform(test_df).drop(*FEATURE_NAMES), scores)
    for score_fn in (loaded.score, pipeline_model.transform):
        with pytest.raises(ValueError, match="weak"):
            score_fn(test_df.drop("weak"))


@pytest.mark.parametrize(
    "setting", SMALL_MODEL_CONFIGS, ids=lambda setting: setting.family
)
@pytest.mark.parametrize("target", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(training, setting, target):
    scores = predict(fit(setting, training.filter(f"target = {target}")), training)
    assert {
        round(score) for (score,) in collect_rows(scores.select("probability_1"))
    } == {target}


@pytest.mark.parametrize(
    "setting", SMALL_MODEL_CONFIGS, ids=lambda setting: setting.family
)
def test_extreme_values_are_logged_without_failing_fit_or_predict(
    spark, setting, caplog
):
    matrix = make_model_matrix(
        spark, [[-1e300], [0], [1e39], [math.inf]] * 10, [0, 0, 1, 1] * 10
    )
    scores = collect_rows(
        predict(fit(setting, repartition_for_training(matrix)), matrix).select(
            "probability_1", "target"
        )
    )
    assert (
        pairwise_auc(*zip(*scores)) == 1
        and "30 examples have a feature beyond" in caplog.text
    )


def test_fit_rejects_empty_input(training):
    with pytest.raises(ValueError, match="no labelled applications"):
        fit(BoostedTrees(), training.limit(0))


def test_forest_is_independent_of_input_order_and_ranks_signal_feature_first(
    spark, training
):
    config = RandomForest(trees=10, depth=4)
    model = fit(config, training)
    shuffled_model = fit(config, repartition_for_training(training.repartition(5)))
    assert_same_rows(predict(shuffled_model, training), predict(model, training))

    ranking = collect_rows(build_importance_table(spark, model, FEATURE_NAMES))
    assert (ranking[0][0], ranking[-1]) == ("signal", ("constant", 0.0, 5))
    assert sum(importance for _, importance, _ in ranking) == pytest.approx(1)


def test_models_are_independent_of_core_count(spark, tmp_path):
    command = [sys.executable, "-m", other_cluster.__name__, str(tmp_path)]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1]
    ) as single_core_process:
        probabilities = other_cluster.compute_probabilities(spark)
        assert single_core_process.wait(timeout=600) == 0
    assert probabilities == pytest.approx(
        json.loads((tmp_path / other_cluster.RESULT_FILE).read_text()), abs=1e-9
    )


def _gini(weights: np.ndarray, targets: np.ndarray, left_mask: np.ndarray) -> float:
    leaf_weights = [
        (weights[mask & (targets == 1)].sum(), weights[mask].sum())
        for mask in (left_mask, ~left_mask)
        if mask.any()
    ]
    return sum(
        positive * (total - positive) / total for positive, total in leaf_weights
    )


@pytest.mark.parametrize("algorithm", ["discrete", "real"])
@pytest.mark.parametrize(("rate", "partitions"), [(1.0, 3), (0.3, 17)])
def test_boosted_stumps_match_brute_force_reference(spark, algorithm, rate, partitions):
    values, targets = _make_synthetic_data(500, seed=4)
    examples = make_model_matrix(spark, values, targets).repartition(partitions)
    stumps = build_stump_table(
        spark, fit(BoostedStumps(8, rate, algorithm), examples), FEATURE_NAMES
    ).collect()
    assert [stump.round_number for stump in stumps] == list(range(1, 9))

    weights = np.ones(len(targets))
    for stump in stumps:
        left_mask = values[:, FEATURE_NAMES.index(stump.feature)] <= stump.threshold
        min_gini = min(
            _gini(weights, targets, column <= threshold)
            for column in values.T
            for threshold in np.unique(column)
        )
        assert _gini(weights, targets, left_mask) == pytest.approx(min_gini)

        leaf_probs = [
            np.average(targets[mask], weights=weights[mask])
            for mask in (left_mask, ~left_mask)
        ]
        assert [stump.left_probability, stump.right_probability] == pytest.approx(
            leaf_probs
        )
        if algorithm == "discrete":
            misclassified = (
                np.where(left_mask, stump.left_class, stump.right_class) != targets
            )
            error = np.average(misclassified, weights=weights)
            assert (stump.error, stump.alpha) == pytest.approx(
                (error, rate * math.log((1 - error) / error))
            )
            weights = weights * np.exp(stump.alpha * misclassified)
        else:
            probs = np.where(left_mask, stump.left_probability, stump.right_probability)
            weights = weights * np.exp(
                -rate * (2 * targets - 1) * np.log(probs / (1 - probs)) / 2
            )


def test_boosted_stumps_stop_early_on_perfect_or_uninformative_split(spark):
    def fit_stumps(values, targets, algorithm):
        model = fit(
            BoostedStumps(algorithm=algorithm),
            make_model_matrix(spark, values, targets),
        )
        return build_stump_table(spark, model, ["x"]).collect()

    (discrete,), (real,) = (
        fit_stumps([[1], [2], [3]], [0, 0, 1], algorithm)
        for algorithm in ("discrete", "real")
    )
    assert (discrete.error, discrete.alpha, round(discrete.threshold, 5)) == (0, 1, 2)
    assert (real.left_probability, real.right_probability) == (2.0**-52, 1 - 2.0**-52)
    assert (
        fit_stumps([[1], [1], [2], [2]], [0, 1, 0, 1], "discrete")
        == fit_stumps([[1], [1]], [0, 1], "real")
        == []
    )


def test_full_grid_covers_all_configs_and_deduplicates_equivalent_fits(spark):
    assert Counter(config.family for config in set(FULL_GRID)) == {
        "random_forest": 576,
        "second_order_trees": 576,
        "adaboost": 40,
    }
    assert (
        len(
            {
                config.as_fitted()
                for config in FULL_GRID
                if config.family == "random_forest"
            }
        )
        == 432
    )
    assert RandomForest(depth=100).estimator().getMaxDepth() == 30
