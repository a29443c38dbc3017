import math

import numpy as np
import pytest

from creditloom.llm.whitening import Whitening, compute_moments
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def _make_embeddings_df(spark, vectors: np.ndarray, ids=None):
    return table(
        spark, EMBEDDINGS_SCHEMA, zip(ids or range(len(vectors)), vectors.tolist())
    )


def _collect_sorted_by_id(embeddings_df) -> tuple[list[int], np.ndarray]:
    ids, vectors = zip(*sorted(collect_rows(embeddings_df)))
    return list(ids), np.array(vectors)


@pytest.mark.parametrize("block_bytes", [1000, 2**23])
def test_whitening_matches_svd_for_vectors_with_large_mean(spark, block_bytes):
    rng = np.random.default_rng(28)
    vectors = rng.normal(size=(600, 12)) @ rng.normal(size=(12, 12)) + 1e7
    vectors[200:400] = vectors[0]
    ids = [-(2**63), *range(-299, 299), 2**63 - 1]
    embeddings_df = _make_embeddings_df(spark, vectors, ids).repartition(7)

    whitening = Whitening.fit(embeddings_df, 5, block_bytes)
    actual_ids, actual = _collect_sorted_by_id(
        whitening.apply(embeddings_df, block_bytes)
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :5] * math.sqrt(600)
    assert actual_ids == ids and whitening.count == 600
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )
    assert whitening.explained == pytest.approx(
        singular_values[:5] ** 2 / (singular_values**2).sum()
    )


def test_whitened_covariance_is_identity_on_training_data_and_close_on_holdout(spark):
    rng = np.random.default_rng(29)
    train_df, holdout_df = (
        _make_embeddings_df(spark, split)
        for split in np.split(rng.normal(size=(8000, 6)) @ rng.normal(size=(6, 6)), 2)
    )
    whitening = Whitening.fit(train_df)
    count, mean, covariance = compute_moments(whitening.apply(train_df))
    assert (
        count == 4000
        and mean == pytest.approx(0, abs=1e-9)
        and covariance == pytest.approx(np.eye(6), abs=1e-9)
    )
    assert np.cov(
        _collect_sorted_by_id(whitening.apply(holdout_df))[1].T
    ) == pytest.approx(np.eye(6), abs=0.15)


def test_save_and_load_preserve_the_transform(spark, tmp_path):
    rng = np.random.default_rng(33)
    path = str(tmp_path)
    vectors = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 1e6
    fitted = Whitening.fit(_make_embeddings_df(spark, vectors[:50]), 3)
    first_version_path = fitted.save(spark, path)
    Whitening.fit(_make_embeddings_df(spark, vectors[:0])).save(spark, path)

    loaded = Whitening.load(spark, first_version_path)
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
    expected = (vectors[50:] - fitted.mean) @ fitted.axes / np.sqrt(fitted.variances)
    assert _collect_sorted_by_id(
        loaded.apply(_make_embeddings_df(spark, vectors[50:]))
    )[1] == pytest.approx(expected)
    assert Whitening.load(spark, path).axes.shape == (0, 0)


def test_ignores_invalid_rows_and_keeps_duplicates(spark):
    vectors = np.random.default_rng(30).normal(size=(40, 3))
    rows = [*enumerate(vectors.tolist()), (39, vectors[39].tolist())]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0],
        [1.0] * 5000,
    ]
    dirty_df = with_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*rows, *enumerate(invalid_vectors), (None, [9.0] * 3)],
        ),
        "block",
        "number",
    )

    assert compute_moments(dirty_df).covariance == pytest.approx(
        np.cov([row[1] for row in rows], rowvar=False, bias=True)
    )
    assert _collect_sorted_by_id(Whitening.fit(dirty_df).apply(dirty_df))[0] == [
        *range(40),
        39,
    ]


def test_drops_zero_variance_components(spark):
    rng = np.random.default_rng(31)
    low_rank_df = _make_embeddings_df(
        spark, rng.normal(size=(50, 2)) @ rng.normal(size=(2, 8)) + 1e6
    )
    whitening = Whitening.fit(low_rank_df, 5)
    assert np.cov(
        _collect_sorted_by_id(whitening.apply(low_rank_df))[1].T, bias=True
    ) == pytest.approx(np.eye(2), abs=1e-6)
    assert whitening.apply(low_rank_df.limit(0)).collect() == []


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_constant_vectors_produce_empty_output(spark, rows):
    constant_df = _make_embeddings_df(spark, np.tile([0.1, 1e6 / 3], (rows, 1)))
    whitening = Whitening.fit(constant_df)
    assert (
        whitening.count == rows
        and not len(whitening.explained)
        and whitening.apply(constant_df).isEmpty()
    )
