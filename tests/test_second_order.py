from dataclasses import replace

import numpy as np
import pytest

from creditloom.ml import second_order
from creditloom.ml.families import BoostedTrees, SecondOrderTrees
from creditloom.ml.fitting import fit, fit_matrix, predict, build_tree_table
from tests.support import make_model_matrix, pairwise_auc, collect_rows

FEATURE_NAMES = (
    "missing_is_safe",
    "missing_is_risky",
    "complete",
    "noise",
    "constant",
    "absent",
)


def make_data_with_missing_values(
    num_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate data where risk rises with the first three features. NaN masks low values in the first, high in the second."""
    rng = np.random.default_rng(seed)
    values = np.column_stack(
        [
            rng.integers(0, 16, (num_rows, 4)) / 8,
            np.ones(num_rows),
            np.full(num_rows, np.nan),
        ]
    )
    targets = (
        rng.random(num_rows) < 1 / (1 + np.exp(6 - values[:, :3] @ [2, 2, 1]))
    ).astype(int)
    values[(values[:, 0] < 0.6) & (rng.random(num_rows) < 0.7), 0] = np.nan
    values[(values[:, 1] > 1.4) & (rng.random(num_rows) < 0.7), 1] = np.nan
    return values, targets


def verify_trees_and_get_log_odds(
    nodes: list,
    feature_names,
    values,
    targets,
    setting: SecondOrderTrees,
    is_best=False,
) -> np.ndarray:
    """Verify each node from ``build_tree_table`` against gradient and Hessian sums, and return the log-odds.

    If ``is_best`` is set, also check by exhaustive search that each split is optimal.
    """
    weights = np.where(targets, (targets == 0).sum() / targets.sum(), 1)
    log_odds = np.zeros(len(targets))

    def node_score(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + setting.penalty)

    def split_score(
        mask: np.ndarray, column: np.ndarray, threshold: float, missing_left: bool
    ) -> float:
        left = np.where(np.isnan(column), missing_left, column < threshold)
        is_allowed = (
            min(hessians[mask & side].sum() for side in (left, ~left))
            >= setting.min_child_weight - 1e-9
        )
        return node_score(mask & left) + node_score(mask & ~left) if is_allowed else 0

    for _, node_id, candidates, feature, threshold, missing_left, leaf_value in sorted(
        nodes
    ):
        if node_id == 1:
            probabilities = 1 / (1 + np.exp(-log_odds))
            node_masks = {1: np.ones(len(targets), bool)}
            gradients, hessians = weights * (
                probabilities - targets
            ), weights * probabilities * (1 - probabilities)
        mask, score = node_masks[node_id], node_score(node_masks[node_id])
        if feature is None:
            expected = (
                -setting.learning_rate
                * gradients[mask].sum()
                / (hessians[mask].sum() + setting.penalty)
            )
            assert leaf_value == pytest.approx(expected, abs=1e-9) and node_id < 2 ** (
                setting.depth + 1
            )
            log_odds[mask] += leaf_value
        else:
            column = values[:, feature_names.index(feature)]
            score, flipped_score = (
                split_score(mask, column, threshold, side)
                for side in (missing_left, not missing_left)
            )
            assert (
                feature in candidates
                and score > node_score(mask)
                and score >= flipped_score - 1e-9
            )
            left = np.where(np.isnan(column), missing_left, column < threshold)
            node_masks |= {2 * node_id: mask & left, 2 * node_id + 1: mask & ~left}
        if is_best and node_id < 2**setting.depth:
            columns = [values[:, feature_names.index(name)] for name in candidates]
            splits = [
                (column, cutoff, side)
                for column in columns
                for cutoff in np.unique(column)
                for side in (True, False)
            ]
            assert score >= max(split_score(mask, *split) for split in splits) - 1e-9
    return log_odds


def _predict_probabilities(model, matrix) -> np.ndarray:
    return np.array(
        collect_rows(predict(model, matrix).select("probability_1"))
    ).ravel()


@pytest.mark.parametrize(
    ("setting", "partitions"),
    [
        (
            SecondOrderTrees(
                trees=23, learning_rate=0.2, depth=2, feature_share=0.7, bins=128
            ),
            1,
        ),
        (
            SecondOrderTrees(
                trees=3,
                depth=4,
                feature_share=0.7,
                penalty=3.0,
                min_child_weight=4.0,
                bins=128,
            ),
            17,
        ),
    ],
    ids=["past a checkpoint", "on many partitions"],
)
def test_splits_are_optimal_and_leaf_values_match_reference(
    spark, monkeypatch, setting, partitions
):
    monkeypatch.setattr(second_order, "_NODES_PER_PASS", 5)
    values, targets = make_data_with_missing_values(600, seed=6)
    matrix = make_model_matrix(spark, values, targets)
    model = fit(setting, matrix.repartition(partitions))
    assert {len(tree.candidates) for tree in model.trees} == {4} and len(
        model.trees
    ) == setting.trees
    assert len({tuple(tree.candidates) for tree in model.trees}) > 1

    nodes = collect_rows(build_tree_table(spark, model, FEATURE_NAMES))
    log_odds = verify_trees_and_get_log_odds(
        nodes, FEATURE_NAMES, values, targets, setting, is_best=True
    )
    assert _predict_probabilities(model, matrix) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    holdout_values, holdout_targets = make_data_with_missing_values(400, seed=7)
    assert (
        pairwise_auc(
            _predict_probabilities(
                model, make_model_matrix(spark, holdout_values, holdout_targets)
            ),
            holdout_targets,
        )
        > 0.75
    )


def test_second_order_trees_distinguish_missing_values_from_zeros(spark):
    matrix = make_model_matrix(spark, [[np.nan], [0], [3]] * 30, [1, 0, 0] * 30)
    missing_prob, zero_prob, _ = _predict_probabilities(
        fit_matrix(SecondOrderTrees(trees=2, learning_rate=1), matrix), matrix
    )[:3]
    assert missing_prob > 0.9 and zero_prob < 0.1
    assert (
        len(
            set(
                _predict_probabilities(
                    fit_matrix(BoostedTrees(trees=2), matrix), matrix
                )[:2]
            )
        )
        == 1
    )


def test_row_subsampling_depends_on_seed_not_input_order(spark):
    matrix = make_model_matrix(spark, *make_data_with_missing_values(600, seed=8))
    setting = SecondOrderTrees(trees=2, depth=1, row_share=0.5)
    model = fit_matrix(setting, matrix)
    one_tree_setting = replace(setting, trees=1)
    refit_model = fit_matrix(one_tree_setting, matrix.repartition(5))
    assert _predict_probabilities(refit_model, matrix) == pytest.approx(
        _predict_probabilities(one_tree_setting.start_of(model), matrix)
    )

    def compute_root_weight(params: SecondOrderTrees) -> float:
        return fit_matrix(replace(params, depth=0), matrix).trees[0].nodes[1].weight

    half_weight = pytest.approx(
        compute_root_weight(SecondOrderTrees(trees=1)) / 2, rel=0.2
    )
    assert (
        compute_root_weight(replace(one_tree_setting, seed=1))
        != model.trees[0].nodes[1].weight
        == half_weight
    )


@pytest.mark.parametrize(
    "wrong", [{"row_share": 0}, {"feature_share": 1.5}, {"penalty": 0}, {"bins": 1}]
)
def test_invalid_hyperparameters_are_rejected(wrong):
    with pytest.raises(ValueError):
        SecondOrderTrees(**wrong)
