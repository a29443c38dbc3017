import numpy as np

from creditloom import schemas
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.second_order import BoostedTree, SecondOrderModel
from creditloom.ml.trees import Node
from creditloom.streaming import scoring
from tests.support import (
    AS_OF,
    StreamingTableSource,
    account_row,
    assert_same_rows,
    enquiry_row,
    collect_rows,
    table,
)


def test_streaming_scoring_caches_only_model_features_in_one_array(
    spark, tmp_path, monkeypatch
):
    stump = {1: Node(2, None, 2, 0.5, False), 2: Node(1, -1.0), 3: Node(1, 1.0)}
    feature_names = (
        "loan_amount__sum",
        "name_contract_type_cash_loans",
        "late_payments__sum",
    )
    model_path = RiskModel(
        SecondOrderModel().with_trees([BoostedTree([2], stump)]), feature_names
    ).save(spark, f"{tmp_path}/model")
    accounts_df = table(
        spark,
        schemas.ACCOUNTS_SCHEMA,
        [account_row("A", history="030"), account_row("B", amount=7.0)],
    )
    enquiries_df = table(
        spark, schemas.ENQUIRIES_SCHEMA, [enquiry_row("A"), enquiry_row("B")]
    )
    source = StreamingTableSource(spark, tmp_path, "flags")
    cached_rows = []
    original_scratch_table = scoring.scratch_table
    source.deliver([(uid, "Cash loans", None) for uid in "ABC"])
    monkeypatch.setattr(
        scoring,
        "scratch_table",
        lambda df, label: cached_rows.extend(collect_rows(df))
        or original_scratch_table(df, label),
    )

    scoring.score_applications(
        source.stream(), accounts_df, enquiries_df, model_path, f"{tmp_path}/out", AS_OF
    ).awaitTermination()
    low_score, high_score = 1 / (1 + np.exp([1, -1]))
    scores_df = scoring.read_scores(spark, f"{tmp_path}/out").select(
        "uid", "probability_1"
    )
    assert_same_rows(
        scores_df, [("A", high_score), ("B", low_score), ("C", high_score)]
    )
    assert sorted(cached_rows) == [("A", [100, 1]), ("B", [7, 0])]
