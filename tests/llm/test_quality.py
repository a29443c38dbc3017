import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm.quality import Condition, RuleEnsemble, RuleLearner
from creditloom.llm.text_statistics import STATISTIC_NAMES, text_statistics
from creditloom.llm.workspace import prepare_python_tasks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_by_key, table

LABELS_SCHEMA = "doc_id long, quality int"
UPPERCASE_RULE_MODEL = RuleEnsemble(
    2.0, {(Condition("capital_share", True, 0.5), Condition("words", False, 3.0)): -5.0}
)


def _generate_text(rng: random.Random, doc_id: int) -> str:
    """Generate synthetic text that is low quality for three out of every ten document IDs."""
    tokens = words(rng, rng.randint(20, 90))
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(sorted(tokens[:4] * 15)),
    ]
    return low_quality_texts[doc_id % 10] if doc_id % 10 < 3 else " ".join(tokens)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(10)
    return documents(
        spark, [(doc_id, _generate_text(rng, doc_id)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    return table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 10 >= 3)) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return RuleLearner().fit(docs, labels)


def test_text_statistics_match_hand_computed_values(spark):
    prepare_python_tasks(spark)
    texts_df = documents(
        spark, enumerate(["Go go go go\n12, é#", None, "", "Is 1.5 less? It is."])
    )
    stats_by_id = collect_by_key(
        texts_df.select("doc_id", text_statistics(F.col("text")).alias("of")), "doc_id"
    )
    byte_shares = [count / 19 for count in (1, 4, 2, 1, 1, 1, 2)]
    assert list(stats_by_id[0].of) == pytest.approx(
        [6, 19 / 6, 3 / 6, 1 / 4, 3 / 6, 0, *byte_shares]
    )
    assert stats_by_id[3].of.sentences_per_word == 2 / 5
    assert (
        list(stats_by_id[1].of) == list(stats_by_id[2].of) == [0] * len(STATISTIC_NAMES)
    )


def test_repeated_word_share_is_independent_of_text_length(spark):
    prepare_python_tasks(spark)
    rng = random.Random(21)
    vocabulary = words(rng, 2000)
    texts_df = documents(
        spark,
        [
            (count, " ".join(rng.choices(vocabulary, k=count)))
            for count in (400, 40_000)
        ],
    )
    short_row, long_row = texts_df.select(
        text_statistics(F.col("text"))["repeated_word_share"]
    ).collect()
    assert long_row[0] == pytest.approx(short_row[0], abs=0.03)


def test_sparse_model_classifies_held_out_documents(docs, model):
    assert 0 < len(model.weights) < 60 and max(map(len, model.weights)) <= 3
    retained_ids = {
        row.doc_id for row in model.keep_good(docs.filter("doc_id >= 200")).collect()
    }
    assert (
        len(retained_ids ^ {doc_id for doc_id in range(200, 400) if doc_id % 10 >= 3})
        <= 4
    )


def test_scores_match_numpy_and_weights_satisfy_lasso_optimality(docs, model):
    rows = (
        model.score(docs)
        .withColumn("of", text_statistics(F.col("text")))
        .orderBy("doc_id")
        .collect()
    )
    rule_matrix = np.array(
        [
            [
                all(
                    (row.of[name] > threshold) == above
                    for name, above, threshold in rule
                )
                for rule in model.weights
            ]
            for row in rows
        ]
    )
    weights = np.array(list(model.weights.values()))
    probabilities = 1 / (1 + np.exp(-model.intercept - rule_matrix @ weights))
    assert [row.score for row in rows] == pytest.approx(probabilities)

    # At the optimum, the log-loss gradient for each weight cancels the L1 penalty gradient (KKT conditions).
    residuals = (probabilities - (np.arange(400) % 10 >= 3))[:200]
    assert residuals.mean() == pytest.approx(0, abs=2e-4)
    assert residuals @ rule_matrix[:200] / 200 == pytest.approx(
        -RuleLearner.penalty * np.sign(weights), abs=2e-4
    )


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels, model
):
    invalid_labels = table(
        spark, LABELS_SCHEMA, [(None, 1), (300, None), (301, 7), (9999, 0)]
    )
    shuffled_df = with_conflicting_columns(
        docs.union(docs).repartition(5), "label", "statistics", "features"
    )
    refit_model = RuleLearner().fit(
        shuffled_df, labels.union(labels).union(invalid_labels).repartition(3)
    )
    assert refit_model.weights == pytest.approx(
        model.weights
    ) and refit_model.intercept == pytest.approx(model.intercept)


def test_model_json_round_trip(model):
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_score_is_sigmoid_of_matching_rule_weights(spark):
    rows = list(
        enumerate(["STOP NOW", "STOP NOW", "STOP IT RIGHT NOW", "stop now", None, ""])
    )
    scored_df = UPPERCASE_RULE_MODEL.score(
        with_conflicting_columns(documents(spark, rows), "score")
    )
    assert_same_rows(
        scored_df,
        [
            (*row, bool(row[1]) / (1 + math.exp(3 if row[0] < 2 else -2)))
            for row in rows
        ],
    )
    filtered_df = UPPERCASE_RULE_MODEL.keep_good(
        with_conflicting_columns(documents(spark, rows), "score")
    )
    assert_same_rows(filtered_df, [(*row, "clash") for row in rows[2:4]])


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(11)
    mostly_low_quality_text = f"{random_text(rng, 500)} {' '.join(f'{word.upper()}!!' for word in words(rng, 200_000))}"
    scores = [
        row.score
        for row in model.score(
            documents(spark, enumerate([*EDGE_CASE_TEXTS, mostly_low_quality_text]))
        ).collect()
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 < score < 1 for score in scores[3:])
        and scores[-1] < 0.5
    )


def test_fit_falls_back_to_smoothed_prior_without_both_classes(spark, docs, labels):
    assert RuleLearner().fit(documents(spark, []), labels) == RuleEnsemble(0.0, {})
    assert RuleLearner(max_rows=9).fit(
        docs, labels.filter("quality = 1")
    ) == RuleEnsemble(math.log(10), {})
    assert RuleEnsemble(0.0, {}).score(documents(spark, [])).isEmpty()
