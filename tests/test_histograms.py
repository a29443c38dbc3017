import pickle

import numpy as np
import pytest

from creditloom.ml import histograms, inputs
from creditloom.ml.families import SecondOrderTrees
from creditloom.ml.fitting import fit, build_tree_table
from creditloom.ml.trees import ROOT_NODE_ID, Node
from tests.support import make_model_matrix, collect_rows, table, tasks_of
from tests.test_second_order import (
    FEATURE_NAMES,
    make_data_with_missing_values,
    verify_trees_and_get_log_odds,
)


def test_task_count_depends_on_row_count_and_does_not_change_trees(spark, monkeypatch):
    partitioned_df = (
        make_model_matrix(spark, *make_data_with_missing_values(600, seed=3))
        .repartition(12)
        .localCheckpoint()
    )
    config = SecondOrderTrees(trees=6, depth=2)
    with tasks_of(spark) as task_counts:
        single_task_model = fit(config, partitioned_df)
    assert task_counts[-12:] == [1] * 12

    monkeypatch.setattr(inputs, "MIN_PASS_ROWS", 200)
    for name, value in {
        "_MAX_UNMERGED_BYTES": 0,
        "_TREES_PER_UPDATE": 2,
        "_TREES_PER_CHECKPOINT": 4,
    }.items():
        monkeypatch.setattr(histograms, name, value)
    assert fit(config, partitioned_df).trees == single_task_model.trees


def test_large_tree_matches_reference_implementation(spark):
    values, targets = make_data_with_missing_values(3000, seed=4)
    config = SecondOrderTrees(trees=2, depth=11, min_child_weight=0.1, penalty=0.1)
    model = fit(config, make_model_matrix(spark, values, targets))
    assert len(model.trees[0].nodes) > 256
    verify_trees_and_get_log_odds(
        collect_rows(build_tree_table(spark, model, FEATURE_NAMES)),
        FEATURE_NAMES,
        values,
        targets,
        config,
    )


def test_correlated_features_are_stored_compactly_with_exact_histograms(spark):
    values_expr = "transform(sequence(1, 60), step -> double(id * step % 7)) AS values"
    df = spark.range(20_000).selectExpr(
        values_expr, "id % 2 AS target", "1 + id % 3 AS weight"
    )
    with histograms.BoostedRows(df, [np.arange(7.0)] * 60) as boosted_rows:
        tree_sample = histograms.TreeSample(list(range(60)))
        root = {ROOT_NODE_ID: Node(0.0, 0.0)}
        (sums,) = boosted_rows._sums(
            root, [ROOT_NODE_ID], lambda target, _: (target, 1.0), tree_sample
        )
        assert len(pickle.dumps(boosted_rows._blocks.collect())) < 15 * 20_000
    ids = np.arange(20_000)
    for step, actual in enumerate(sums, start=1):
        expected = [
            np.bincount(ids * step % 7 + 1, (1 + ids % 3) * factor, 8).tolist()
            for factor in (ids % 2, 1)
        ]
        assert actual.T.tolist() == expected


@pytest.mark.parametrize("rows_per_range", [10**6, 70])
def test_quantile_cuts_are_exact_for_any_number_of_ranges(
    spark, monkeypatch, rows_per_range
):
    monkeypatch.setattr(inputs, "_ROWS_PER_RANGE", rows_per_range)
    values, _ = make_data_with_missing_values(500, seed=5)
    values[:, 3] = np.random.default_rng(5).normal(size=500)
    cuts = inputs.compute_quantile_cuts(
        table(spark, "values array<double>", zip(values.tolist())).repartition(3), 7
    )
    assert list(cuts) == [0, 1, 2, 3]
    for feature, actual in cuts.items():
        non_missing = np.sort(values[~np.isnan(values[:, feature]), feature])
        ranks = [0, *(-(-step * len(non_missing) // 7) - 1 for step in range(1, 8))]
        assert actual.tolist() == sorted(set(non_missing[ranks]) - {non_missing[-1]})
