import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.ml import fitting
from creditloom.ml.families import BoostedTrees
from creditloom.ml.fitting import fit, repartition_for_training, predict
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.trees import log_odds_trees
from tests.support import collect_rows, tasks_of


def test_binned_training_matches_mllib_with_fewer_tasks(spark, monkeypatch, tmp_path):
    features_expr = "array(hash(id, 1) / 2e9, greatest(hash(id, 2) / 2e9, 0), pmod(hash(id, 3), 5), 0, nullif(id % 3, 1))"
    matrix = spark.range(30_000).selectExpr(
        "string(id) AS uid", "'' AS name_contract_type", f"{features_expr} AS features"
    )
    risk_expr = "features[0] + features[1] * features[2] / 2 + hash(uid) / 2e9"
    examples = repartition_for_training(
        matrix.selectExpr("*", f"int({risk_expr} > 1) AS target")
    )
    config = BoostedTrees(trees=12, depth=2)
    mllib_model = fit(config, examples)

    monkeypatch.setattr(fitting, "MIN_BINNED_ROWS", 30_000)
    with tasks_of(spark) as task_counts:
        binned_model = fit(config, examples)
    assert task_counts[-24:] == [1] * 24
    assert binned_model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=1e-7
    )

    reloaded = RiskModel.load(
        spark, RiskModel(binned_model, tuple("abcde")).save(spark, str(tmp_path))
    ).classifier
    for tree, expected in zip(
        log_odds_trees(reloaded), log_odds_trees(mllib_model), strict=True
    ):
        assert tree == {
            node_id: pytest.approx(tuple(node), abs=1e-5)
            for node_id, node in expected.items()
        }
    sample_df = examples.filter(F.length("uid") < 4)
    actual, expected = (
        np.array(collect_rows(predict(model, sample_df).select("probability_1")))
        for model in (binned_model, mllib_model)
    )
    assert actual == pytest.approx(expected, abs=1e-8)
