from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from creditloom.ml.families import RandomForest
from creditloom.ml.fitting import (
    to_mllib_vectors,
    fit,
    repartition_for_training,
    predict,
)
from creditloom.ml.forests import (
    SubforestSpec,
    draw_balanced_bootstrap_samples,
    score_subforests,
)
from creditloom.ml.trees import read_node_table, save_to_scratch
from tests.support import make_model_matrix, pairwise_auc, collect_rows

FOREST = RandomForest(trees=6, depth=12, split_features="2")

_RNG = np.random.default_rng(9)
FEATURE_VALUES = _RNG.integers(0, 24, (400, 4)) / 8
TARGETS = (_RNG.random(400) < 1 / (1 + np.exp(4 - 1.5 * FEATURE_VALUES[:, 0]))).astype(
    int
)


@pytest.fixture(scope="module")
def matrix(spark):
    return make_model_matrix(spark, FEATURE_VALUES, TARGETS)


@pytest.fixture(scope="module")
def examples(matrix):
    return repartition_for_training(matrix)


@pytest.fixture(scope="module")
def grown(examples):
    return fit(FOREST, examples)


def _trees(forest) -> dict[int, dict]:
    trees = defaultdict(dict)
    for node in read_node_table(save_to_scratch(forest)).collect():
        trees[node.tree][node.id] = node
    return trees


def _reference_scores(trees: dict[int, dict], spec: SubforestSpec) -> list[float]:
    """Score every row by traversing the trees in Python, within the spec's tree count, depth and min_split limits."""

    def predict_tree(nodes: dict, row: np.ndarray) -> float:
        node, depth = nodes[0], 0
        while (
            node.leftChild >= 0
            and node.rawCount >= spec.min_split
            and depth < spec.depth
        ):
            goes_left = (
                row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
            )
            node = nodes[node.leftChild if goes_left else node.rightChild]
            depth = depth + 1
        return node.impurityStats[1] / sum(node.impurityStats)

    return [
        np.mean([predict_tree(trees[tree_id], row) for tree_id in range(spec.trees)])
        for row in FEATURE_VALUES
    ]


def _predict_scores(forest, matrix) -> list[float]:
    return [
        score
        for (score,) in collect_rows(predict(forest, matrix).select("probability_1"))
    ]


def test_each_min_split_gives_distinct_forest_matching_reference_pruning(
    matrix, examples, grown
):
    trees = _trees(grown)
    configs = [replace(FOREST, min_split=min_split) for min_split in (2, 5, 10)]
    scores = [_predict_scores(fit(config, examples), matrix) for config in configs]
    assert scores == [
        pytest.approx(_reference_scores(trees, config.cut)) for config in configs
    ]
    assert len(set(map(tuple, scores))) == 3


def test_score_subforests_matches_reference_for_all_tree_counts_depths_and_min_splits(
    matrix, grown
):
    trees = _trees(grown)
    specs = [
        SubforestSpec(*params)
        for params in product((1, 4, 6), (0, 3, 12), (2, 10, 500))
    ]
    actual = {
        (i, uid): score
        for uid, *_, i, score in collect_rows(
            score_subforests(grown, to_mllib_vectors(matrix), specs)
        )
    }
    expected = {
        (i, f"U{row}"): score
        for i, spec in enumerate(specs)
        for row, score in enumerate(_reference_scores(trees, spec))
    }
    assert actual == pytest.approx(expected)


def test_bootstrap_samples_have_per_sample_class_weights(examples):
    positive_class_weights = set()
    for sample in draw_balanced_bootstrap_samples(examples, 4, seed=1):
        targets, draws, weights = np.array(
            collect_rows(sample.select("target", "draws", "weight"))
        ).T
        assert len(draws) == pytest.approx(
            400 * (1 - 1 / np.e), abs=30
        ) and draws.sum() == pytest.approx(400, abs=60)
        class_weights = draws.sum() / (2 * np.bincount(targets.astype(int), draws))
        assert weights == pytest.approx(draws * class_weights[targets.astype(int)])
        positive_class_weights.add(class_weights[1])
    assert len(positive_class_weights) == 4
    assert all(
        sample.count() == 1
        for sample in draw_balanced_bootstrap_samples(examples.limit(1), 6, seed=1)
    )


def test_only_rebalanced_forest_has_balanced_classes_in_every_tree(
    matrix, examples, grown
):
    def is_balanced_per_tree(forest) -> list[bool]:
        return [
            bool(np.isclose(*nodes[0].impurityStats))
            for nodes in _trees(forest).values()
        ]

    rebalanced = fit(replace(FOREST, depth=3, weighting="balanced_subsample"), examples)
    assert (
        is_balanced_per_tree(rebalanced) == [True] * 6
        and is_balanced_per_tree(grown) == [False] * 6
    )
    assert pairwise_auc(_predict_scores(rebalanced, matrix), TARGETS) > 0.75
