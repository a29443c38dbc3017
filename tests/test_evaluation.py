import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from creditloom import schemas
from creditloom.operators import sampling
from creditloom.operators.correlation import correlated_features
from creditloom.operators.monitoring import compute_feature_drift
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_model_matrix,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def applications(spark):
    rows = [(f"U{i:05d}", "Cash loans", int(i % 4 == 0)) for i in range(4003)]
    return table(
        spark,
        schemas.APPLICATIONS_SCHEMA,
        [*rows, *rows[:50], ("U00001", None, 1), (None, "x", 1), ("U", "x", 9)],
    )


def test_holdouts_match_requested_fraction_and_are_independent_across_seeds(
    applications,
):
    in_holdout_a = sampling.is_in_holdout(0.2, 42)
    in_holdout_b = sampling.is_in_holdout(0.2, 7)
    labelled_df = sampling.get_labelled_applications(applications)
    assignments = set(
        collect_rows(
            labelled_df.select("uid", in_holdout_a.alias("a"), in_holdout_b.alias("b"))
        )
    )
    assert len(assignments) == 4003
    for fraction, count in (
        (0.2, sum(a for _, a, _ in assignments)),
        (0.04, sum(a and b for _, a, b in assignments)),
    ):
        assert abs(count - fraction * 4003) <= 1 + 4 * math.sqrt(
            4003 * fraction * (1 - fraction)
        )


def test_folds_are_stratified_shuffled_and_independent_of_row_order(
    applications, many_slices
):
    assignments = sorted(
        collect_rows(
            sampling.with_folds(sampling.get_labelled_applications(applications))
        ),
        key=str,
    )
    for target in (0, 1):
        folds = [fold for _, _, label, fold in assignments if label == target]
        fold_sizes = Counter(folds)
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
        assert 0.14 < np.mean([a == b for a, b in pairwise(folds)]) < 0.26
    assert_same_rows(
        sampling.with_folds(
            sampling.get_labelled_applications(applications).repartition(3)
        ),
        assignments,
    )


def test_class_weights(spark):
    labelled_df = table(spark, "target int", [(0,)] * 8 + [(1,)] * 2)
    assert set(collect_rows(sampling.with_class_weights(labelled_df))) == {
        (0, 8, 0.625, 1.0),
        (1, 2, 2.5, 4.0),
    }
    assert set(
        collect_rows(sampling.with_class_weights(labelled_df.where("target = 0")))
    ) == {(0, 8, 0.5, 1.0)}
    assert set(
        collect_rows(sampling.with_class_weights(labelled_df.where("target = 1")))
    ) == {(1, 2, 0.5, 0.0)}
    empty_df = spark.range(3).selectExpr("int(id) AS target").where("target > 5")
    assert collect_rows(sampling.with_class_weights(empty_df)) == []


@pytest.fixture(scope="module")
def sample() -> tuple[pd.DataFrame, np.ndarray]:
    """Return features and targets.

    The features are a base column with many ties, a copy that differs only beyond six decimal places,
    a negatively correlated column, a constant and random noise.
    """
    rng = np.random.default_rng(3)
    base = rng.poisson(1.0, 400) * rng.choice([0.1, 0.3, 1.0], 400)
    features_pdf = pd.DataFrame(
        {
            "base": base,
            "twin": base + rng.choice([0, 1e-9], 400),
            "mirror": 9 - base + rng.random(400) * 0.2,
            "zeros": 0.0,
            "noise": rng.random(400),
        }
    )
    return features_pdf, (rng.random(400) < 0.1 + 0.2 * base).astype(int)


@pytest.mark.parametrize("threshold", [0.9, 0.0])
def test_rank_correlation_matches_pandas_over_many_blocks(
    spark, sample, many_slices, threshold
):
    features_pdf, targets = sample
    expected = features_pdf.round(6).corr("spearman")
    assert_same_rows(
        correlated_features(
            make_model_matrix(spark, features_pdf.to_numpy(), targets),
            list(features_pdf),
            threshold,
            block_rows=37,
        ),
        [
            (a, b, float(expected[a][b]))
            for a, b in combinations(features_pdf, 2)
            if abs(expected[a][b]) >= threshold
        ],
    )


def test_drift_is_zero_for_unchanged_feature_and_null_for_empty_input(spark):
    baseline_df = table(
        spark, "same double, moved int", [(float(n), 0) for n in range(3)] + [(None, 1)]
    )
    current_df = baseline_df.selectExpr("same", "1 - moved AS moved")

    drift = collect_by_key(
        compute_feature_drift(baseline_df, current_df, ["same", "moved"]), "feature"
    )
    assert tuple(drift["same"]) == ("same", 0.0, 0.25, 0.25)
    assert drift["moved"].psi == pytest.approx(math.log(3))
    assert collect_rows(
        compute_feature_drift(baseline_df, current_df.limit(0), ["same"])
    ) == [("same", None, 0.25, None)]
