"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Multiplying two blocks of codes gives the distances between the quantised vectors. By the triangle
inequality, the true distance differs by at most the sum of the two quantisation errors. A candidate whose
lower bound exceeds the upper bounds of ``k`` others cannot be in the top ``k`` and is pruned. Only the
few remaining candidates are reranked in double precision, with no loss of recall.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.vector_tiles import (
    VectorBlock,
    SearchFn,
    TilingConfig,
    find_top_k_matches,
    filter_finite_vectors,
)

_MAX_QUANTISED_VALUE = 127
_PAIRS_PER_MATMUL = 2**20

# Margin added to each error bound, relative to the vector's norm, to cover floating-point rounding.
_ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and other columns are ignored. The score is the
    Euclidean distance, with ties broken by the smaller id. A query never matches its own id or a vector of
    a different dimension. Duplicate rows count once. Rows without an id are dropped, as are vectors that are
    null, empty or zero or have a null or non-finite component. Empty input produces an empty result.
    """
    queries, candidates = (
        filter_finite_vectors(df).filter(
            F.exists("embedding", lambda component: component != 0)
        )
        for df in (queries, candidates)
    )
    return find_top_k_matches(
        queries, candidates, k, _build_index, "double", tiling
    ).withColumnRenamed("cost", "score")


class _QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scale * codes``, with squared norm ``square`` and distance error at most ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    square: np.ndarray
    error: np.ndarray


def _quantise(vectors: np.ndarray) -> _QuantisedVectors:
    scale = np.maximum(
        np.abs(vectors).max(axis=1).astype(np.float64) / _MAX_QUANTISED_VALUE,
        np.finfo(np.float64).tiny,
    )
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    dequantised = codes * scale[:, None]
    squared_norm = np.einsum("ij,ij->i", dequantised, dequantised)
    error = np.linalg.norm(
        dequantised - vectors, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norm)
    return _QuantisedVectors(codes, scale, squared_norm, error)


def _build_index(candidates: VectorBlock, k: int) -> SearchFn:
    quantised = _quantise(candidates.vectors)
    # NumPy has no fast integer matmul, but float matmul is exact as long as the sums fit in the mantissa.
    exact_dtype = (
        np.float32
        if quantised.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    return partial(
        _search_top_k,
        candidates,
        quantised._replace(codes=quantised.codes.astype(exact_dtype)),
        k,
    )


def _search_top_k(
    candidates: VectorBlock, offered: _QuantisedVectors, k: int, queries: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(1, _PAIRS_PER_MATMUL // len(candidates.ids))
    kth_index = min(k, len(candidates.ids)) - 1

    for start in range(0, len(queries.ids), batch_size):
        vectors = queries.vectors[start : start + batch_size].astype(np.float64)
        quantised_queries = _quantise(vectors)
        dot_products = (
            quantised_queries.codes.astype(offered.codes.dtype) @ offered.codes.T
        ) * np.outer(quantised_queries.scale, offered.scale)
        approx_distances = np.sqrt(
            np.maximum(
                np.add.outer(quantised_queries.square, offered.square)
                - 2 * dot_products,
                0,
            )
        )
        error_bounds = np.add.outer(quantised_queries.error, offered.error)

        is_self_match = queries.ids[start : start + batch_size, None] == candidates.ids
        cutoffs = np.partition(
            np.where(is_self_match, np.inf, approx_distances + error_bounds),
            kth_index,
            axis=1,
        )[:, kth_index, None]
        for vector, is_pruned in zip(
            vectors, is_self_match | (approx_distances - error_bounds > cutoffs)
        ):
            shortlist = np.flatnonzero(~is_pruned)
            exact_distances = np.sqrt(
                np.square(candidates.vectors[shortlist] - vector).sum(axis=1)
            )
            top_k = np.argsort(exact_distances, kind="stable")[:k]
            yield shortlist[top_k], exact_distances[top_k]
