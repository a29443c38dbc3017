"""Exact Spearman correlation between all features of a model matrix.

MLlib's implementation sorts every cell and sends equal values to one task, which causes skew because most
feature values here are 0. This module ranks each distinct value once instead. Rows are split into blocks of
bounded size, each block receives the ranks of only the values it contains, and the blocks' rank products are summed.

Each block's values are shuffled as sorted runs, grouped by feature and value range. The range bounds come from
a sample, which does not affect the result. The task functions are closures so that executors do not need this
package installed.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.encoding import get_name_at_position
from creditloom.sources.scratch import scratch_table
from creditloom.validation import require_columns

BLOCK_ROWS = 20_000

# Target size of a ranking task, in blocks of one feature, and values sampled per run to estimate range bounds.
_BLOCKS_PER_RANGE = 100
_SAMPLES_PER_RUN = 8


def correlated_features(
    matrix: DataFrame,
    feature_names: Sequence[str],
    threshold: float = 0.9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the feature pairs whose absolute rank correlation is at least ``threshold``.

    Values are rounded to six decimal places, and ties get their average rank. Constant features are excluded.
    """
    require_columns(matrix, ["features"])
    blocks = scratch_table(_dictionary_encode_blocks(matrix, block_rows), "ranking")
    ranks = scratch_table(
        _rank_within_ranges(blocks, _compute_range_bounds(blocks, len(feature_names))),
        "ranks",
    )

    products = (
        blocks.select("block", "position", "codes")
        .groupBy("block")
        .cogroup(ranks.groupBy("block"))
        .applyInArrow(
            _make_block_product_fn(_compute_rank_offsets(ranks), block_rows),
            "a long, b long, product double",
        )
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"))
    )
    sum_of_squares = F.max(F.expr("IF(a = b, product, NULL)"))
    denominator = F.sqrt(
        sum_of_squares.over(Window.partitionBy("a"))
        * sum_of_squares.over(Window.partitionBy("b"))
    )
    pairs = products.withColumn(
        "rank_correlation", F.try_divide("product", denominator)
    )
    return pairs.filter(
        (F.col("a") < F.col("b")) & (F.abs("rank_correlation") >= threshold)
    ).select(
        get_name_at_position(F.col("a"), feature_names).alias("feature_a"),
        get_name_at_position(F.col("b"), feature_names).alias("feature_b"),
        "rank_correlation",
    )


def _dictionary_encode_blocks(matrix: DataFrame, block_rows: int) -> DataFrame:
    """Encode each block and feature as sorted distinct values (``run``), ``counts`` and per-row indices (``codes``)."""

    def round_half_up(values: np.ndarray) -> np.ndarray:
        """Round to six decimal places, matching ``comparable``."""
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = values * 1e6
            is_unambiguous = (
                np.abs(scaled - np.rint(scaled)) < 0.5 - np.abs(scaled) * 2.0**-50
            )
        result = np.rint(scaled) / 1e6
        decimal_context = Context(400, ROUND_HALF_UP)
        for i in np.flatnonzero(~is_unambiguous & np.isfinite(values)):
            result[i] = float(
                decimal_context.quantize(Decimal(str(values[i])), Decimal("1e-6"))
            )
        return result + 0.0

    def encode_column(block_id: int, position: int, column: np.ndarray) -> dict:
        run, codes, counts = np.unique(
            round_half_up(column), return_inverse=True, return_counts=True
        )
        return {
            "block": block_id,
            "position": position,
            "sample": np.random.default_rng(block_id).choice(run, _SAMPLES_PER_RUN),
            "run": run.tobytes(),
            "counts": counts.astype(np.int32).tobytes(),
            "codes": codes.astype(np.min_scalar_type(block_rows)).tobytes(),
        }

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer = pa.concat_batches([buffer, batch]) if len(buffer) else batch
            while len(buffer) >= block_rows:
                yield buffer[:block_rows]
                buffer = buffer[block_rows:]
        if len(buffer):
            yield buffer

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            columns = np.ascontiguousarray(
                np.asarray(block["features"].flatten()).reshape(len(block), -1).T, float
            )
            yield pa.RecordBatch.from_pylist(
                [
                    encode_column(block_id, *indexed_column)
                    for indexed_column in enumerate(columns)
                ]
            )

    schema = "block long, position long, sample array<double>, run binary, counts binary, codes binary"
    return matrix.select("features").mapInArrow(encode_partition, schema)


def _compute_range_bounds(
    blocks: DataFrame, num_features: int
) -> dict[int, list[float]]:
    """Return, for each feature, the bounds that split its runs into ranges of roughly equal size."""
    num_ranges = math.ceil(blocks.count() / max(num_features, 1) / _BLOCKS_PER_RANGE)
    if num_ranges <= 1:
        return {}
    sample = blocks.selectExpr("position", "explode(sample) AS value")
    bounds = F.percentile_approx(
        "value", [i / num_ranges for i in range(1, num_ranges)]
    )
    return dict(sample.groupBy("position").agg(bounds).collect())  # one row per feature


def _rank_within_ranges(blocks: DataFrame, bounds: dict[int, list[float]]) -> DataFrame:
    """Split runs by range (``part``) and return their average ``ranks`` minus 0.5 among that range's ``rows``."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = []
            for row in batch.to_pylist():
                run, counts = np.frombuffer(row["run"]), np.frombuffer(
                    row["counts"], np.int32
                )
                slice_bounds = pairwise(
                    [
                        0,
                        *np.searchsorted(run, bounds.get(row["position"], [])),
                        len(run),
                    ]
                )
                parts += [
                    row
                    | {
                        "run": run[start:end].tobytes(),
                        "counts": counts[start:end].tobytes(),
                        "part": part,
                    }
                    for part, (start, end) in enumerate(slice_bounds)
                    if start < end
                ]
            yield pa.RecordBatch.from_pylist(parts)

    def rank_range(parts: pa.Table) -> pa.Table:
        runs = list(map(np.frombuffer, parts["run"].to_pylist()))
        _, inverse_indices = np.unique(np.concatenate(runs), return_inverse=True)
        counts = np.bincount(
            inverse_indices,
            np.frombuffer(b"".join(parts["counts"].to_pylist()), np.int32),
        )
        ranks = np.split(
            (np.cumsum(counts) - counts / 2)[inverse_indices],
            np.cumsum(list(map(len, runs)))[:-1],
        )
        rank_columns = {
            "ranks": [run_ranks.tobytes() for run_ranks in ranks],
            "rows": np.full(len(runs), int(counts.sum())),
        }
        return pa.table(
            {name: parts[name] for name in ("block", "position", "part")} | rank_columns
        )

    runs_df = blocks.select("block", "position", "run", "counts")
    grouped_parts = runs_df.mapInArrow(
        split_runs, f"{runs_df.schema.toDDL()}, part long"
    ).groupBy("position", "part")
    return grouped_parts.applyInArrow(
        rank_range, "block long, position long, part long, ranks binary, rows long"
    )


def _compute_rank_offsets(ranks: DataFrame) -> dict[tuple[int, int], float]:
    """Return the offset per feature and range that converts within-range ranks to mean-centred global ranks."""
    preceding_rows, totals = {}, Counter()
    for position, part, row_count in sorted(
        ranks.select("position", "part", "rows").distinct().collect()
    ):  # one row per range
        preceding_rows[position, part] = totals[position]
        totals[position] += row_count
    return {
        (position, part): row_count - totals[position] / 2
        for (position, part), row_count in preceding_rows.items()
    }


def _make_block_product_fn(
    offsets: dict[tuple[int, int], float], block_rows: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compute_products(encoded_columns: pa.Table, rank_parts: pa.Table) -> pa.Table:
        ranks = [[] for _ in range(len(encoded_columns))]
        for row in rank_parts.sort_by("part").to_pylist():
            ranks[row["position"]].append(
                np.frombuffer(row["ranks"]) + offsets[row["position"], row["part"]]
            )
        codes = encoded_columns.sort_by("position")["codes"].to_pylist()
        code_dtype = np.min_scalar_type(block_rows)
        rank_matrix = np.stack(
            [
                np.concatenate(chunks)[np.frombuffer(code_bytes, code_dtype)]
                for chunks, code_bytes in zip(ranks, codes)
            ]
        )
        a, b = np.triu_indices(len(rank_matrix))
        return pa.table(
            {"a": a, "b": b, "product": (rank_matrix @ rank_matrix.T)[a, b]}
        )

    return compute_products
