import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from creditloom.llm.bit_slices import top_inner_products
from creditloom.llm.neighbours import nearest_neighbours
from creditloom.llm.vector_tiles import TilingConfig, find_top_k_matches
from creditloom.llm.workspace import BATCH_BYTES_SETTING
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
TILINGS = [TilingConfig(), TilingConfig(queries=40, candidates=70)]


def _make_vectors(large_value: float) -> list[tuple]:
    """Build (id, vector) rows: a third are duplicates, many differ by less than a quantisation step, some are edge cases."""
    rng = np.random.default_rng(17)
    random_vectors = rng.normal(size=(120, 24)) * rng.choice(
        [0.01, 1, 300], size=(120, 1)
    )
    near_duplicates = random_vectors[0] + rng.normal(size=(80, 24)) * 1e-4
    vectors = np.float32(
        [*random_vectors, *near_duplicates, *[random_vectors[1]] * 100]
    ).tolist()
    vectors += np.float32(rng.normal(size=(6, 1500))).tolist()
    vectors += [
        None,
        [],
        [],
        [0.0] * 24,
        [1.0, None] * 12,
        [math.nan] * 24,
        [-math.inf] * 24,
    ] * 2
    vectors += [[1.0], [large_value] * 24] * 2
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors))


def _is_finite(vector) -> bool:
    return vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )


def _brute_force_top_k(vectors_by_id: dict, k: int, cost_fn) -> list[tuple]:
    matches = []
    for query_id, query in vectors_by_id.items():
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors_by_id.items()
            if len(vector) == len(query)
        ]
        top_k = sorted(
            (cost_fn(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        matches += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(top_k, start=1)
        ]
    return matches


def _make_dirty_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [*rows, *rows[:30], (None, rows[0][1])]),
        "score",
        "rank",
        "row",
        "id",
    )


@pytest.mark.parametrize("tiling", TILINGS)
def test_nearest_neighbours_match_brute_force(spark, tiling):
    rows = _make_vectors(2.0**100)
    valid_vectors = {
        vec_id: vector for vec_id, vector in rows if _is_finite(vector) and any(vector)
    }
    expected = _brute_force_top_k(
        valid_vectors,
        10,
        lambda a, b: float(np.sqrt(np.square(np.subtract(a, b)).sum())),
    )
    embeddings_df = _make_dirty_embeddings_df(spark, rows)
    assert_same_rows(
        nearest_neighbours(embeddings_df, embeddings_df, 10, tiling), expected
    )


@pytest.mark.parametrize("tiling", TILINGS)
def test_top_inner_products_match_brute_force(spark, tiling):
    rows = [*_make_vectors(2.0**21), (-1, [2.0**25] + [0.0] * 23)]
    quantised = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector in rows
        if _is_finite(vector)
    }
    expected = _brute_force_top_k(quantised, 5, lambda a, b: -math.sumprod(a, b))
    embeddings_df = _make_dirty_embeddings_df(spark, rows)
    result_df = top_inner_products(embeddings_df, embeddings_df, tiling=tiling)
    assert_same_rows(result_df, [(*row[:3], -row[3]) for row in expected])


def test_large_vectors_are_ranked_and_overflow_raises_only_within_top_k(spark):
    vectors = [[2e7, 0.0], [0.5, 0.5], [3.0, 2.0**100], [-(2.0**100), 0.0]]
    query_df = table(spark, EMBEDDINGS_SCHEMA, [(9, [1.0, 0.0])])
    candidates_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors))
    expected = [(9, 1, 0, 1_310_720_000_000), (9, 2, 2, 196_608), (9, 3, 1, 32_768)]
    for tiling in (TilingConfig(), TilingConfig(candidates=1)):
        assert_same_rows(
            top_inner_products(query_df, candidates_df, k=3, tiling=tiling), expected
        )
    with pytest.raises(SparkRuntimeException, match="vector 3 for query 9 overflows"):
        top_inner_products(query_df, candidates_df, k=4).collect()


def test_candidates_are_indexed_once_across_query_batches(spark, configure):
    configure(BATCH_BYTES_SETTING, 2000)
    indexed_count = spark.sparkContext.accumulator(0)
    batch_count = spark.sparkContext.accumulator(0)

    def build_index(candidates, k):
        indexed_count.add(len(candidates.ids))

        def search(queries):
            batch_count.add(1)
            for distances in np.abs(queries.vectors - candidates.vectors.T):
                yield np.argsort(distances)[:k], np.sort(distances)[:k]

        return search

    queries_df = spark.range(10_000).selectExpr(
        "id AS vec_id", "array(id % 300 + 0.25D) AS embedding"
    )
    candidates_df = spark.range(300).selectExpr(
        "id AS vec_id", "array(float(id)) AS embedding"
    )
    matches = find_top_k_matches(
        queries_df,
        candidates_df,
        1,
        build_index,
        "double",
        TilingConfig(candidates=100),
    ).collect()
    assert sorted(map(tuple, matches)) == [
        (query_id, 1, query_id % 300, 0.25) for query_id in range(10_000)
    ]
    assert indexed_count.value == 300 and batch_count.value > 30


def test_duplicate_ids_keep_first_vector_in_sort_order_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    min_id, max_id = -(2**63), 2**63 - 1
    rows = (
        [(min_id, [float(value)]) for value in (5, 1, 9, 1, 7)]
        + [(max_id, [4.0])] * 4
        + [(max_id - 1, [3.0])]
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows)
    expected = [
        (min_id, 1, max_id - 1, 2.0),
        (max_id - 1, 1, max_id, 1.0),
        (max_id, 1, max_id - 1, 1.0),
    ]
    expected += [
        (min_id, 2, max_id, 3.0),
        (max_id - 1, 2, min_id, 2.0),
        (max_id, 2, min_id, 3.0),
    ]
    assert sorted(
        map(tuple, nearest_neighbours(embeddings_df, embeddings_df).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_search_is_empty_without_other_vectors_and_rejects_zero_k(spark, search):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0])])
    for queries_df, candidates_df in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result_df = search(queries_df, candidates_df)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and not result_df.collect()
        )
    with pytest.raises(ValueError):
        search(single_row_df, single_row_df, k=0)
