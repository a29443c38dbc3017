"""Test model maintenance: rescoring after a refresh and champion/challenger promotion."""

import json
from pathlib import Path

import numpy as np
import pytest

from creditloom import schemas
from creditloom.cli import main
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.second_order import BoostedTree, SecondOrderModel
from creditloom.ml.trees import Node
from tests.applicants import APPLICATIONS, LABELLED_APPLICATIONS, write_tables
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    table,
    write_stored_table,
)


def _make_stump_model(feature: str, threshold: float) -> RiskModel:
    """Build a stump with log-odds of 1 at or above the threshold, and -1 below it or when there is no credit history."""
    stump = {1: Node(2, None, 0, threshold, True), 2: Node(1, -1.0), 3: Node(1, 1.0)}
    other_features = [
        name for name in ("late_payments__sum", "loan_amount__sum") if name != feature
    ]
    features = (feature, *other_features, "name_contract_type_cash_loans")
    return RiskModel(SecondOrderModel().with_trees([BoostedTree([0], stump)]), features)


def _get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_challenger_replaces_constant_baseline_but_not_equivalent_champion(
    spark, tmp_path
):
    data_path = write_tables(tmp_path)
    models_dir = tmp_path / "models"
    write_stored_table(tmp_path / "flags.parquet", "flags", APPLICATIONS[:100])
    baseline_dir = Path(
        _make_stump_model("loan_amount__sum", 1e9).save(spark, str(models_dir))
    )
    baseline_files = {
        path: path.read_bytes() for path in baseline_dir.rglob("*") if path.is_file()
    }
    # Simulate an incomplete model version left by an interrupted run.
    (models_dir / "v000002" / "pipeline").mkdir(parents=True)

    for version, winner in (("v000003", "challenger"), ("v000004", "champion")):
        main(
            [
                "challenge",
                f"--data={data_path}",
                f"--model={models_dir}",
                f"--output={models_dir}",
                '--parameters={"trees": 2}',
            ]
        )
        decision = json.loads((models_dir / version / "decision.json").read_text())
        scores = spark.read.parquet(str(models_dir / version / "scores"))
        assert_same_rows(
            scores.select(*schemas.APPLICATION_COLUMNS), LABELLED_APPLICATIONS[100:]
        )
        holdout = scores.where("is_holdout").toArrow().to_pandas()
        assert decision["challenger_auc"] == pytest.approx(
            pairwise_auc(holdout.challenger_probability, holdout.target)
        )
        assert (
            decision["current"] == winner
            and RiskModel.load(spark, str(models_dir)).classifier.getNumTrees == 2
        )
    assert (
        RiskModel.load(spark, str(models_dir / version / "challenger")).features[0]
        == "loan_amount__sum"
    )
    assert baseline_files == {
        path: path.read_bytes() for path in baseline_dir.rglob("*") if path.is_file()
    }
