import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.ml.families import BoostedTrees, RandomForest, SecondOrderTrees
from creditloom.ml.fitting import fit_matrix
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.second_order import BoostedTree, SecondOrderModel
from creditloom.ml.shapley import explain
from creditloom.ml.trees import Node, log_odds_trees
from tests.support import make_model_matrix, table
from tests.test_second_order import FEATURE_NAMES, make_data_with_missing_values

VALUES, TARGETS = make_data_with_missing_values(500, seed=10)


def _coalition_value(
    tree: dict, row: np.ndarray, coalition: set[int], node_id: int = 1
) -> float:
    node = tree[node_id]
    children = (2 * node_id, 2 * node_id + 1)
    if node.feature is None:
        return node.value
    if node.feature not in coalition:
        return (
            sum(
                tree[child].weight * _coalition_value(tree, row, coalition, child)
                for child in children
            )
            / node.weight
        )
    goes_left = (
        node.missing_left
        if math.isnan(row[node.feature])
        else row[node.feature] < node.threshold
    )
    return _coalition_value(tree, row, coalition, children[not goes_left])


def _brute_force_shapley_values(trees: list[dict], row: np.ndarray) -> list[float]:
    num_features = len(row)
    subsets = [
        frozenset(subset)
        for size in range(num_features + 1)
        for subset in combinations(range(num_features), size)
    ]
    payoffs = {
        subset: sum(_coalition_value(tree, row, subset) for tree in trees)
        for subset in subsets
    }
    return [
        sum(
            (payoffs[subset | {i}] - payoffs[subset])
            / math.comb(num_features - 1, len(subset))
            for subset in subsets[:-1]
        )
        / num_features
        for i in range(num_features)
    ]


@pytest.fixture(scope="module")
def matrix(spark):
    return make_model_matrix(spark, VALUES, TARGETS)


@pytest.mark.parametrize(
    "setting",
    [BoostedTrees(trees=3, depth=5), SecondOrderTrees(trees=3, depth=5)],
    ids=lambda setting: setting.family,
)
def test_contributions_match_shapley_values_of_log_odds(matrix, setting):
    model = RiskModel(fit_matrix(setting, matrix), FEATURE_NAMES)
    if isinstance(setting, BoostedTrees):
        trees, values = log_odds_trees(model.classifier), np.nan_to_num(VALUES)
        assert [tree[1].weight for tree in trees] == pytest.approx(
            [2 * (TARGETS == 0).sum()] * 3
        )
    else:
        trees, values = [tree.nodes for tree in model.classifier.trees], VALUES

    explained_df = explain(
        model,
        matrix.select(
            *(F.get("features", i).alias(name) for i, name in enumerate(FEATURE_NAMES))
        ),
        2,
    )
    for row_index, row in enumerate(explained_df.collect()):
        assert row.base_value + sum(row.contributions) == pytest.approx(
            math.log(row.probability_1 / row.probability_0)
        )
        adverse_factors = sorted(
            (-value, i) for i, value in enumerate(row.contributions) if value > 0
        )
        assert row.reasons == [
            FEATURE_NAMES[i] for _, i in adverse_factors[:2]
        ] and row.contributions[4:] == [0, 0]
        if row_index < 40:
            assert row.contributions == pytest.approx(
                _brute_force_shapley_values(trees, values[row_index]), abs=1e-9
            )


def test_reasons_include_only_adverse_features_and_break_ties_by_feature_order(spark):
    stumps = [
        BoostedTree(
            [i], {1: Node(4, None, i, 1, True), 2: Node(3, 0.0), 3: Node(1, 1.0)}
        )
        for i in range(3)
    ]
    model = RiskModel(SecondOrderModel().with_trees(stumps), ("c", "b", "a"))
    applications = table(
        spark, "a double, b double, c double", [(5.0, None, 5.0), (0.0, 0.0, 0.0)]
    )
    high_risk, low_risk = explain(model, applications).collect()
    assert (high_risk.base_value, high_risk.contributions, high_risk.reasons) == (
        0.75,
        [0.75, -0.25, 0.75],
        ["c", "a"],
    )
    assert (
        low_risk.reasons == [] and explain(model, applications.limit(0)).collect() == []
    )


def test_explain_rejects_random_forest(matrix):
    with pytest.raises(ValueError, match="Only boosted trees"):
        explain(
            RiskModel(
                fit_matrix(RandomForest(trees=1, depth=1), matrix), FEATURE_NAMES
            ),
            matrix,
        )
