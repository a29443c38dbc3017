"""Exact top-k search by integer inner product, using a bit-sliced index.

A *slice* is a bitmap holding one bit of one attribute for all candidates in a tile. A query's scores
are the weighted sum of the attributes, computed using only bitmap operations. The top rows are
selected by scanning the slices of that sum from most to least significant. See Rinfret, O'Neil and O'Neil,
"Bit-Sliced Index Arithmetic" (2001).
"""

from collections.abc import Iterator
from functools import partial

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

DEFAULT_SCALE = 256

# Tiles clamp scores to this magnitude, which overflows a long. A clamped score may still be outranked by other tiles.
_OVERFLOW_LIMIT = 10**19


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = DEFAULT_SCALE,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Each component is
    quantised to ``floor(scale * x)``, the score is the inner product, and ties go to the smaller id. A query
    never matches its own id or a vector of a different dimension. Duplicate rows count once. Rows with a null
    id, a null vector, or a null or non-finite component are dropped. Vectors of any magnitude are compared
    exactly, and the job fails only if a score in the result overflows 64 bits.
    An empty input produces an empty result.
    """
    valid_inputs = filter_finite_vectors(queries), filter_finite_vectors(candidates)
    matches = find_top_k_matches(
        *valid_inputs, k, partial(_build_index, scale), "decimal(20, 0)", tiling
    )
    overflow_error = F.raise_error(
        F.format_string(
            "The score of vector %d for query %d overflows", "vec_id", "query_id"
        )
    )
    return matches.withColumn(
        "score", F.coalesce(F.expr("try_cast(-cost AS long)"), overflow_error)
    ).drop("cost")


def _build_index(scale: int, candidates: VectorBlock, k: int) -> SearchFn:
    index = _BitSlicedIndex(_quantise_vectors(candidates.vectors, scale))

    def search(queries: VectorBlock) -> Iterator[tuple[np.ndarray, list[int]]]:
        for query_id, vector in zip(*queries):
            sum_slices, offset = index.weighted_sum(_quantise_vectors(vector, scale))
            rows = _select_top_k_rows(
                sum_slices, _pack_bitmaps(candidates.ids != query_id), k
            )
            yield rows, [
                max(-_OVERFLOW_LIMIT, min(-offset - value, _OVERFLOW_LIMIT))
                for value in _decode_row_sums(sum_slices, rows)
            ]

    return search


def _quantise_vectors(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Scale and floor vectors to int64, falling back to Python integers if their differences could overflow."""
    quantised = np.floor(vectors.astype(float) * scale)
    return (
        quantised.astype(np.int64)
        if np.abs(quantised).max(initial=0) < 2**62
        else np.frompyfunc(int, 1, 1)(quantised)
    )


class _BitSlicedIndex:
    """Stores the bit slices of each attribute after subtracting its minimum, along with their complements."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._minima = vectors.min(axis=0)
        deltas = (vectors - self._minima).T
        self._depth = max(1, int(deltas.max(initial=0)).bit_length())
        slices = np.stack(
            [_pack_bitmaps(deltas >> bit & 1) for bit in range(self._depth)], axis=1
        )
        self._slices = np.stack([slices, ~slices])

    def weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the sum's bit slices, least significant first, and the offset to add to get the inner product.

        Uses shift-and-add: each set bit of a weight adds the attribute's shifted slices. A negative weight adds
        their complements, which encode ``2**depth - 1 - delta``, so no subtraction is needed.
        """
        magnitudes = np.abs(weights)
        is_negative = (weights < 0).astype(np.intp)
        shift_count = int(magnitudes.max(initial=0)).bit_length()
        attributes, shifts = np.nonzero(
            magnitudes[:, None] >> np.arange(shift_count) & 1
        )

        sum_slices = []
        carries = np.empty((0, self._slices.shape[-1]), np.uint64)
        while len(carries) or len(sum_slices) < shift_count + self._depth:
            bit_positions = len(sum_slices) - shifts
            in_range = (bit_positions >= 0) & (bit_positions < self._depth)
            terms = self._slices[
                is_negative[attributes[in_range]],
                attributes[in_range],
                bit_positions[in_range],
            ]
            sum_slice, carries = _add_bitmaps(np.concatenate([terms, carries]))
            sum_slices.append(sum_slice)

        max_delta = 2**self._depth - 1
        pairs = zip(weights.tolist(), self._minima.tolist())
        return np.stack(sum_slices), sum(
            weight * (minimum + max_delta * (weight < 0)) for weight, minimum in pairs
        )


def _add_bitmaps(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of equal significance with a carry-save adder tree. Return the sum slice and the carries."""
    carries = [terms[:0]]
    while len(terms) > 2:
        num_adders = len(terms) // 3
        a = terms[:num_adders]
        b = terms[num_adders : 2 * num_adders]
        c = terms[2 * num_adders : 3 * num_adders]
        a_xor_b = a ^ b
        carries.append((a & b) | (a_xor_b & c))
        c ^= a_xor_b
        terms = terms[2 * num_adders :]
    if len(terms) == 2:
        carries.append(terms[:1] & terms[1:])
    return np.bitwise_xor.reduce(terms), np.concatenate(carries)


def _select_top_k_rows(
    sum_slices: np.ndarray, eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` eligible rows with the largest sums. Ties at the cutoff go to the lowest index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sum_slices[::-1]:
        higher = tied & bitmap
        count = int.from_bytes(higher).bit_count()
        if count > k:
            tied = higher
        else:
            selected = selected | higher
            tied = tied ^ higher
            k = k - count
    return np.concatenate([_bitmap_to_indices(selected), _bitmap_to_indices(tied)[:k]])


def _decode_row_sums(sum_slices: np.ndarray, rows: np.ndarray) -> list[int]:
    bits = sum_slices.view(np.uint8)[:, rows // 8] >> (rows % 8) & 1
    return [
        int.from_bytes(np.packbits(column, bitorder="little"), "little")
        for column in bits.T
    ]


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=-1, bitorder="little")
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
