"""Per-feature divergence between the distributions of two groups of rows.

The population stability index (stored vs. delivered rows) and the information value (repayments
vs. defaults) are the same sum over bins: ``(b - a) * ln(b / a)``, where a and b are the groups' shares.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.amounts import comparable
from creditloom.operators.ordered import running_totals

NULL_BIN = -1

# Lower bound on bin shares, so that an empty bin does not make the sum infinite.
_MIN_BIN_FRACTION = 0.0001

_BATCHES_PER_COUNT = 4


def compare_binned_distributions(df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return one row per feature ``position`` and non-empty ``bin``, given a ``features`` array and ``is_base`` flag.

    Bin edges are the exact quantiles of the base group, with values rounded to six decimal places.
    Nulls go to ``NULL_BIN``. Each row has the bin's ``lowest`` and ``highest`` value, each group's row count and
    share (``base_rows``, ``other_share``, ...), their ``log_ratio``, and the bin's ``divergence``. If a
    group is empty, its share, ``log_ratio`` and ``divergence`` are null.
    """
    counts_df = (
        compute_partial_counts(df)
        .groupBy("position", comparable(F.col("value")).alias("value"))
        .agg(F.expr("sum(base) AS base"), F.expr("sum(other) AS other"))
        .withColumn("known", F.expr("IF(value IS NULL, 0, base)"))
    )
    cumulative_df = running_totals(
        counts_df, ["value"], ["known", "base", "other"], by=["position"]
    )

    # Bin edge k is below a value if and only if at least k / num_bins of the base group's values are below it.
    bin_index_sql = f"int(least({num_bins - 1}, known_before * {num_bins} div greatest(known_total, 1)))"
    groups = ("base", "other")
    binned_df = cumulative_df.groupBy(
        "position", F.expr(f"IF(value IS NULL, {NULL_BIN}, {bin_index_sql}) AS bin")
    ).agg(
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
        *(F.expr(f"sum({group}) AS {group}_rows") for group in groups),
        *(
            F.expr(f"try_divide(sum({group}), max({group}_total)) AS {group}_share")
            for group in groups
        ),
    )
    base_share, other_share = (
        F.expr(f"IF({g}_share < {_MIN_BIN_FRACTION}, {_MIN_BIN_FRACTION}, {g}_share)")
        for g in groups
    )
    return binned_df.withColumns(
        {
            "log_ratio": F.log(other_share / base_share),
            "divergence": (other_share - base_share) * F.log(other_share / base_share),
        }
    )


def compute_partial_counts(df: DataFrame) -> DataFrame:
    """Count the ``base`` and ``other`` rows per feature ``position`` and ``value``, a few Arrow batches at a time.

    Most features have low cardinality, so this produces far fewer rows than exploding the feature arrays.
    """

    # Defined as a closure so that executors do not need this package installed.
    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.concat_batches, batched(filter(len, batches), _BATCHES_PER_COUNT)
        ):
            flat_values, is_base = chunk["features"].flatten(), np.asarray(
                chunk["is_base"]
            )
            columns_and_masks = (
                np.asarray(array).reshape(len(chunk), -1).T
                for array in (flat_values, flat_values.is_valid())
            )
            for position, (column, is_not_null) in enumerate(zip(*columns_and_masks)):
                values, total_counts = np.unique(
                    column[is_not_null], return_counts=True
                )
                base_counts = np.diff(
                    np.searchsorted(
                        np.sort(column[is_not_null & is_base]), values, "right"
                    ),
                    prepend=0,
                )
                base_counts = np.append(base_counts, is_base.sum() - base_counts.sum())
                total_counts = np.append(total_counts, len(chunk) - total_counts.sum())
                values_with_null = pa.concat_arrays(
                    [pa.array(values), pa.nulls(1, pa.float64())]
                )
                output_columns = {
                    "position": np.full(len(values_with_null), position, np.int32),
                    "value": values_with_null,
                    "base": base_counts,
                }
                yield pa.record_batch(
                    {**output_columns, "other": total_counts - base_counts}
                ).filter(total_counts > 0)

    return df.select("is_base", "features").mapInArrow(
        count_values, "position int, value double, base long, other long"
    )
