"""Exhaustive top-k vector search over tiles of queries and candidates.

Queries and candidates are hash-partitioned into blocks, and a *tile* pairs one query block with one candidate
block. A task indexes a tile's candidates once and streams its queries against that index. Query blocks are never
held in memory, so they can be large: for up to a million queries, no candidate is shuffled or indexed twice.

Each tile emits only its top k matches per query, which are then merged with a per-query heap. A task holds at
most one index and one batch of queries, regardless of duplicate vectors, and nothing is broadcast.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.workspace import prepare_python_tasks
from creditloom.validation import require_columns

_RESULTS_PER_BATCH = 10_000

# Sort order of the vectors within each partition.
_SORT_KEYS = ("tile", "length", "is_query", "id")


@dataclass(frozen=True)
class TilingConfig:
    """Approximate number of queries and candidates per tile. Neither affects the result.

    ``candidates`` determines task memory. ``queries`` only affects task duration, and thus the cost of executor loss.
    """

    queries: int = 2**20
    candidates: int = 16384


class VectorBlock(NamedTuple):
    """Unique ids in ascending order, and a matrix with the corresponding vector in each row."""

    ids: np.ndarray
    vectors: np.ndarray


# Yields the row indices and costs of the best candidates for each query in a block, in order.
SearchFn = Callable[[VectorBlock], Iterator[tuple[np.ndarray, Sequence]]]

# Builds a top-k search function from a block of candidates and k.
IndexBuilder = Callable[[VectorBlock, int], SearchFn]


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows where either is null or a component is null or non-finite."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))

    require_columns(embeddings, ["vec_id", "embedding"])
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    build_index: IndexBuilder,
    cost_type: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Return the ``k`` lowest-cost candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``cost``.

    Ties are broken by the smaller id. Only vectors of equal length are compared. Vectors with the same id
    and length are deduplicated, keeping the one that sorts first.
    """
    if k < 1:
        raise ValueError(f"At least one match must be asked for, got {k}")
    prepare_python_tasks(queries.sparkSession)
    tile_schema = StructType.fromDDL(
        f"query_id long, ids array<long>, costs array<{cost_type}>"
    )
    result_schema = StructType.fromDDL(
        f"query_id long, rank int, vec_id long, cost {cost_type}"
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=to_arrow_schema(tile_schema))
            for columns in _search_tiles(batches, build_index, k)
        )

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(_merge_by_query(batches, k), _RESULTS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*results)), schema=to_arrow_schema(result_schema)
            )

    grid_rows = max(1, math.ceil(queries.count() / tiling.queries))
    grid_cols = max(1, math.ceil(candidates.count() / tiling.candidates))
    tiled_queries = _assign_tiles(
        queries,
        True,
        grid_rows,
        f"sequence(block * {grid_cols}, (block + 1) * {grid_cols} - 1)",
    )
    tiled_candidates = _assign_tiles(
        candidates,
        False,
        grid_cols,
        f"sequence(block, {grid_rows * grid_cols - 1}, {grid_cols})",
    )
    # Tiles are compute-heavy for their size, so assign them round-robin and avoid size-based partition coalescing.
    num_tasks = min(
        grid_rows * grid_cols,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiles = tiled_candidates.unionByName(tiled_queries).repartitionById(
        num_tasks, F.expr(f"int(tile % {num_tasks})")
    )
    tile_matches = tiles.sortWithinPartitions(*_SORT_KEYS, "vector").mapInArrow(
        search_tiles, tile_schema
    )
    return (
        tile_matches.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_matches, result_schema)
    )


def _assign_tiles(
    vectors: DataFrame, is_query: bool, num_blocks: int, tile_ids_expr: str
) -> DataFrame:
    """Hash each vector into a ``block`` and replicate it to one tile per block of the other side."""
    return vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    ).selectExpr(
        "vec_id AS id",
        "embedding AS vector",
        "size(embedding) AS length",
        f"{is_query} AS is_query",
        f"explode({tile_ids_expr}) AS tile",
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], build_index: IndexBuilder, k: int
) -> Iterator[list]:
    """Yield the query ids, top-k candidate ids and costs for each batch of queries in each tile."""
    for _, tile_blocks in groupby(_iter_vector_blocks(batches), itemgetter(0)):
        candidate_blocks, search = [], None
        for _, is_query, block in tile_blocks:
            if not is_query:
                candidate_blocks.append(block)
                continue
            if candidate_blocks:
                candidates = VectorBlock(*map(np.concatenate, zip(*candidate_blocks)))
                candidate_blocks = []
                search = build_index(candidates, k)
            if search:
                match_indices, costs = zip(*search(block))
                yield [
                    block.ids,
                    [candidates.ids[indices] for indices in match_indices],
                    list(costs),
                ]


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, VectorBlock]]:
    """Split sorted batches where ``tile``, ``length`` or ``is_query`` changes, keeping the first vector per id."""
    previous_key = np.full((1, len(_SORT_KEYS)), -1)
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in _SORT_KEYS]
        )
        key_changed = keys != np.concatenate([previous_key, keys[:-1]])
        previous_key = keys[-1:]
        unique_rows = np.flatnonzero(key_changed.any(axis=1))
        for rows in filter(
            len,
            np.split(
                unique_rows, np.flatnonzero(key_changed[unique_rows, :-1].any(axis=1))
            ),
        ):
            tile, length, is_query, _ = keys[rows[0]].tolist()
            vectors = (
                batch["vector"]
                .take(rows)
                .flatten()
                .to_numpy()
                .reshape(len(rows), length)
            )
            yield (tile, length), bool(is_query), VectorBlock(keys[rows, -1], vectors)


def _merge_by_query(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge per-tile results into each query's top ``k`` using a bounded heap. Input must be sorted by query."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for query_id, tile_results in groupby(rows, itemgetter(0)):
        top_k = heapq.nsmallest(
            k, (match for _, ids, costs in tile_results for match in zip(costs, ids))
        )
        yield from (
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(top_k, start=1)
        )
