"""Exact running totals and quantiles over groups of any size.

An ordered window over a whole group runs in a single task. This module range-partitions the rows into
slices instead. Each slice is summed by its own task, and only the per-slice totals are brought together
to compute each slice's offset. Ranks, ROC curves, deciles, folds and exact quantiles all build on this.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.sources.scratch import checkpoint, scratch_scope, scratch_table

SLICE_COL = "_slice"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# At or above this count, a quantile sketch narrows down the values to rank. Its relative error is about 1 / accuracy.
_MIN_SKETCHED_VALUES = 100_000
_SKETCH_ACCURACY = 1000


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``, the group total.

    Rows that tie in ``order`` land in the same slice, so pre-aggregate frequent ties to avoid skew. The
    ``by`` columns must not be null.
    """
    if not by:
        return running_totals(
            df.withColumn("_group", F.lit(0)), order, weights, ["_group"]
        ).drop("_group")
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitioning.
    sliced_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumn(SLICE_COL, F.spark_partition_id())
    )
    num_slices = sliced_df.rdd.getNumPartitions()
    if num_slices <= 1:
        return _compute_slice_running_totals(sliced_df, order, weights, by).drop(
            SLICE_COL
        )
    # Hash partitioning so few slices would assign several to some tasks and none to others.
    local_totals_df = _compute_slice_running_totals(
        sliced_df.repartitionById(num_slices, SLICE_COL), order, weights, by
    )
    return _add_slice_offsets(local_totals_df, sliced_df, weights, by)


def compute_running_totals_by_slice(
    sliced_df: DataFrame,
    order: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` for rows that already have a ``SLICE_COL`` that is non-decreasing in ``order``.

    The number of groups and slices must not grow with the data.
    """
    return _add_slice_offsets(
        _compute_slice_running_totals(sliced_df, order, weights, by),
        sliced_df,
        weights,
        by,
    )


def _compute_slice_running_totals(
    sliced_df: DataFrame,
    order: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    return sliced_df.withColumns(
        _sums(Window.partitionBy(*by, SLICE_COL).orderBy(*order), weights)
    )


def _add_slice_offsets(
    local_totals_df: DataFrame,
    sliced_df: DataFrame,
    weights: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Convert the per-slice totals from ``_compute_slice_running_totals`` into group-wide totals."""
    slice_totals_df = sliced_df.groupBy(*by, SLICE_COL).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    cross_slice_sums = _sums(Window.partitionBy(*by).orderBy(SLICE_COL), weights)
    offsets_df = slice_totals_df.select(
        *by,
        SLICE_COL,
        F.count("*").over(Window.partitionBy(*by)).alias("_slices"),
        *(total.alias(f"_{name}") for name, total in cross_slice_sums.items()),
    )
    # Only groups that span slices need offsets. A range partition has at most two, so the broadcast stays small.
    joined_df = local_totals_df.join(
        F.broadcast(offsets_df.filter("_slices > 1")), [*by, SLICE_COL], "left"
    )
    before_cols = {
        f"{weight}_before": F.col(f"{weight}_before")
        + F.zeroifnull(f"_{weight}_before")
        for weight in weights
    }
    total_cols = {
        f"{weight}_total": F.coalesce(f"_{weight}_total", f"{weight}_total")
        for weight in weights
    }
    return joined_df.withColumns(before_cols | total_cols).select(
        *local_totals_df.drop(SLICE_COL).columns
    )


def _sums(window: WindowSpec, weights: Sequence[str]) -> dict[str, Column]:
    frame_ends = {"before": -1, "total": Window.unboundedFollowing}
    return {
        f"{weight}_{suffix}": F.zeroifnull(
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        )
        for suffix, frame_end in frame_ends.items()
        for weight in weights
    }


def rank_values(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and non-null ``value``, with its ``rows``, ``rows_before`` and ``rows_total``."""
    counts_df = df.groupBy(*by, value.alias("value")).agg(F.count("*").alias("rows"))
    return running_totals(
        counts_df.filter(F.col("value").isNotNull()), ["value"], ["rows"], by
    )


def compute_quantiles_from_ranks(
    ranked_df: DataFrame, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one quantile column per named level from the output of ``rank_values``."""

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("rows_before") <= position, F.col("value").cast("double"))
        )

    def interpolate_quantile(level: float) -> Column:
        position = (F.col("rows_total") - 1) * float(level)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(*by).agg(
        *(interpolate_quantile(level).alias(name) for name, level in levels.items())
    )


def compute_exact_quantiles(
    df: DataFrame, value: Column, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute quantiles of the non-null values, interpolated at zero-based position ``level * (n - 1)``."""
    return compute_quantiles_from_ranks(rank_values(df, value, by), levels, by)


@scratch_scope()
def find_quantiles(df: DataFrame, value: Column, levels: Mapping[str, float]) -> Row:
    """Collect ungrouped exact quantiles as a ``Row``. For large inputs, only values near a quantile are sorted."""
    values = scratch_table(
        df.select(value.cast("double").alias("value")).filter("value IS NOT NULL"),
        "values",
    )
    return compute_exact_quantiles(
        values, _collapse_non_quantile_ranges(values, levels.values()), levels
    ).first()


def _collapse_non_quantile_ranges(values: DataFrame, levels: Iterable[float]) -> Column:
    """Return ``value`` with each range that contains no requested quantile collapsed to a constant.

    A quantile sketch estimates the intervals to keep. They are used only if exact counts confirm that they
    contain the quantiles.
    """
    value, count, levels = F.col("value"), values.count(), list(map(float, levels))
    if count < _MIN_SKETCHED_VALUES:
        return value
    margin = 3 / _SKETCH_ACCURACY + 2 / count
    percentiles = [
        percentile
        for level in levels
        for percentile in (max(level - margin, 0.0), min(level + margin, 1.0))
    ]
    intervals = list(
        batched(
            values.select(
                F.percentile_approx(value, percentiles, _SKETCH_ACCURACY)
            ).first()[0],
            2,
        )
    )
    containment_checks = (
        (F.count_if(value < low) <= math.floor(position))
        & (F.count_if(value <= high) > math.ceil(position))
        for position, (low, high) in zip(
            ((count - 1) * level for level in levels), intervals
        )
    )
    if not all(values.agg(*containment_checks).first()):
        return value
    return F.greatest(
        F.lit(-math.inf),
        *(F.when(value >= low, F.least(value, F.lit(high))) for low, high in intervals),
    )
