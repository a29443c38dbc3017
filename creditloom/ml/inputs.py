"""Model input preparation: feature vectors, quantile cut points, and per-bin aggregation."""

import math
from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.amounts import comparable

MAX_FLOAT32 = 3.4e38
IN_FLOAT32_RANGE_SQL = (
    f"greatest(array_max(features), -array_min(features)) <= {MAX_FLOAT32}"
)

# Above this partition count, partial sums are merged on the executors before they reach the driver.
_MAX_UNMERGED_PARTITIONS = 16
_CELL_SCHEMA = StructType().add("cell", "long").add("total", "double")

# An ensemble makes hundreds of passes, so a Python task must amortize its startup cost and still fit in memory.
MIN_PASS_ROWS = 200_000
MAX_ROWS_PER_TASK = 2_000_000

# Approximate number of feature values ranked per task, and rows sampled per range to choose the range bounds.
_ROWS_PER_RANGE = 2_000_000
_SAMPLES_PER_RANGE = 100
_BATCHES_PER_RUN = 4


def compute_task_count(rows: DataFrame, count: int, min_rows: int | None = None) -> int:
    """Return the task count for a pass over ``count`` rows: at most one per core, unless tasks would be too large."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            count // (min_rows or MIN_PASS_ROWS),
            cores * math.ceil(count / MAX_ROWS_PER_TASK / cores),
        ),
    )


def build_input_vector(keep_missing: bool = False) -> Column:
    """Return ``build_input_values`` as an ML vector."""
    return array_to_vector(build_input_values(keep_missing))


def build_input_values(keep_missing: bool = False) -> Column:
    """Return ``features`` as float32 with nulls as 0, or with ``keep_missing``, at six decimals with nulls as NaN.

    Both roundings remove floating-point noise caused by summation order. MLlib rejects infinity, so
    out-of-range values are clipped to the float32 range.
    """

    def clip(value: Column) -> Column:
        return F.greatest(F.least(value, F.lit(MAX_FLOAT32)), F.lit(-MAX_FLOAT32))

    def round_or_nan(value: Column) -> Column:
        is_integer = (F.rint(value) == value) & (F.abs(value) < MAX_FLOAT32)
        return (
            F.when(value.isNull(), math.nan)
            .when(is_integer, value + 0.0)
            .otherwise(comparable(clip(value)))
        )

    if keep_missing:
        return F.transform("features", round_or_nan)
    # With no match, array_contains returns null if the array has a null, so this check also catches nulls.
    # Most rows pass it and skip the per-element lambda.
    is_clean = F.expr(
        f"{IN_FLOAT32_RANGE_SQL} AND NOT array_contains(features, float('nan'))"
    )
    sanitized = F.transform("features", lambda value: clip(F.zeroifnull(value))).cast(
        "array<float>"
    )
    return F.when(is_clean, F.col("features").cast("array<float>")).otherwise(sanitized)


def compute_quantile_cuts(rows: DataFrame, num_quantiles: int) -> dict[int, np.ndarray]:
    """Return, per index of ``values``, the minimum and up to ``num_quantiles`` exact quantiles below the maximum.

    Missing values are ignored, and constant features are omitted. Values are shuffled as sorted runs with counts,
    grouped by feature and value range. The sample used to choose the range bounds does not affect the result.
    """
    count = rows.count()
    bounds = _compute_range_bounds(rows, count, math.ceil(count / _ROWS_PER_RANGE))

    # Defined as closures so that executors do not need this package installed.
    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(filter(len, batches), _BATCHES_PER_RUN):
            runs = []
            matrices = [
                batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
                for batch in chunk
            ]
            for feature, column in enumerate(map(np.concatenate, zip(*matrices))):
                values, counts = np.unique(
                    column[~np.isnan(column)].astype(float) + 0.0, return_counts=True
                )
                range_offsets = pairwise(
                    [0, *np.searchsorted(values, bounds.get(feature, [])), len(values)]
                )
                for range_id, (start, end) in enumerate(range_offsets):
                    serialized = (
                        values[start:end].tobytes(),
                        counts[start:end].astype(np.int32).tobytes(),
                    )
                    runs.append(
                        (
                            feature,
                            range_id,
                            int(counts[:start].sum()),
                            int(counts.sum()),
                            *serialized,
                        )
                    )
            yield pa.record_batch(
                list(map(list, zip(*runs))),
                ["feature", "part", "below", "total", "run", "counts"],
            )

    def select_cuts(runs: pa.Table) -> pa.Table:
        values, inverse = np.unique(
            np.frombuffer(b"".join(runs["run"].to_pylist())), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int32)
        ).astype(np.int64)
        cum_counts = runs["below"].to_numpy().sum() + np.cumsum(counts)
        total = max(1, runs["total"].to_numpy().sum())
        is_quantile = (cum_counts == counts) | (
            cum_counts * num_quantiles // total
            > (cum_counts - counts) * num_quantiles // total
        )
        cuts = values[is_quantile & (cum_counts < total)]
        return pa.table(
            {"feature": np.full(len(cuts), runs["feature"][0].as_py()), "cut": cuts}
        )

    schema = (
        "feature long, part long, below long, total long, run binary, counts binary"
    )
    grouped_runs = (
        rows.select("values")
        .mapInArrow(build_sorted_runs, schema)
        .groupBy("feature", "part")
    )
    cuts_table = grouped_runs.applyInArrow(
        select_cuts, "feature long, cut double"
    ).toArrow()
    features, cuts = (column.to_numpy() for column in cuts_table.columns)
    return {
        feature: np.sort(cuts[features == feature])
        for feature in np.unique(features).tolist()
    }


def _compute_range_bounds(
    rows: DataFrame, count: int, num_ranges: int
) -> dict[int, np.ndarray]:
    """Estimate the bounds that split each feature into ``num_ranges`` ranges with similar row counts."""
    if num_ranges <= 1:
        return {}
    sample = (
        rows.select("values")
        .sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / count), seed=0)
        .collect()
    )
    sorted_sample = np.sort(np.array([row["values"] for row in sample], float), axis=0)
    return dict(
        enumerate(sorted_sample[np.arange(1, num_ranges) * len(sample) // num_ranges].T)
    )


def sum_partition_arrays(
    blocks: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each partition and sum the resulting arrays, which must all have the given ``shape``."""

    def emit_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = aggregate_fn(batches).ravel()
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums[cells]})

    partial_sums_df = blocks.mapInArrow(emit_nonzero_cells, _CELL_SCHEMA)
    if blocks.rdd.getNumPartitions() > _MAX_UNMERGED_PARTITIONS:
        partial_sums_df = partial_sums_df.groupBy("cell").sum("total")
    cells, totals = (column.to_numpy() for column in partial_sums_df.toArrow().columns)
    return np.bincount(cells, totals, math.prod(shape)).reshape(shape)
