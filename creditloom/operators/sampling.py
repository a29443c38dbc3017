"""Holdout splits, cross-validation folds and class weights.

Sampling uses a hash of the seed and the row key instead of random numbers. Results are therefore
deterministic across reruns, repartitioning and task retries, and reproducible in any SQL engine with MD5.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.ordered import SLICE_COL, compute_running_totals_by_slice
from creditloom.schemas import APPLICATION_COLUMNS, APPLICATION_KEY
from creditloom.validation import require_columns

DEFAULT_SEED = 42

# Use enough hash-range slices per partition for hash partitioning to distribute them evenly.
_SLICES_PER_PARTITION = 16


def is_labelled() -> Column:
    """Return a predicate for applications with a non-null ``uid`` and a target of 0 or 1."""
    return F.col("uid").isNotNull() & F.col("target").isin(0, 1)


def get_labelled_applications(applications: DataFrame) -> DataFrame:
    """Return the deduplicated, labelled applications."""
    require_columns(applications, APPLICATION_COLUMNS)
    return applications.filter(is_labelled()).distinct()


def seeded_hash(seed: int, columns: Sequence[str]) -> Column:
    """Return the MD5 hash of the seed and the column values as 32 uniformly distributed hex digits."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *columns))


def is_in_holdout(fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate selecting about ``fraction`` of applicants. Rows with the same ``uid`` share a split."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A holdout share lies between 0 and 1, got {fraction}")
    return _hash_to_fraction(seeded_hash(seed, ["uid"])) < fraction


def with_folds(
    examples: DataFrame,
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = APPLICATION_KEY,
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin in hash order so per-class fold sizes differ by at most 1."""
    require_columns(examples, [*key, "target"])
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, got {num_folds}")
    num_slices = _SLICES_PER_PARTITION * int(
        examples.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed_df = examples.withColumn("_draw", seeded_hash(seed, key)).withColumns(
        {
            SLICE_COL: F.floor(_hash_to_fraction(F.col("_draw")) * num_slices),
            "_row": F.lit(1),
        }
    )
    ranked_df = compute_running_totals_by_slice(
        hashed_df, ["_draw", *key], ["_row"], by=["target"]
    )
    return ranked_df.select(
        *examples.columns, (F.col("_row_before") % num_folds).cast("int").alias("fold")
    )


def stratified_sample(
    examples: DataFrame, max_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``max_rows`` labelled examples, keeping the class ratio and at least one row per non-empty class."""
    if max_rows < 2:
        raise ValueError(
            f"A sample of two classes needs at least 2 rows, got {max_rows}"
        )
    num_negatives, num_positives = compute_class_sizes(examples)
    if num_negatives + num_positives <= max_rows:
        return examples
    positive_limit = min(
        math.ceil(max_rows * num_positives / (num_negatives + num_positives)),
        max_rows - min(num_negatives, 1),
    )
    sort_keys = [seeded_hash(seed, APPLICATION_KEY), *APPLICATION_KEY]
    negatives_df = (
        examples.filter("target = 0")
        .orderBy(*sort_keys)
        .limit(max_rows - positive_limit)
    )
    return negatives_df.unionByName(
        examples.filter("target = 1").orderBy(*sort_keys).limit(positive_limit)
    )


def compute_class_sizes(examples: DataFrame) -> tuple[int, int]:
    """Return the row counts for target 0 and target 1."""
    require_columns(examples, ["target"])
    return tuple(
        examples.agg(
            F.count_if(F.col("target") == 0), F.count_if(F.col("target") == 1)
        ).first()
    )


def balanced_weight(num_negatives: int, num_positives: int) -> Column:
    """Return the weight ``n / (2 * class size)``, which gives each class half of the total weight."""
    return F.try_divide(
        F.lit(num_negatives + num_positives),
        2 * _class_size_for_row(num_negatives, num_positives),
    )


def ratio_weight(num_negatives: int, num_positives: int) -> Column:
    """Return a weight of 1 for target 0 and ``num_negatives / num_positives`` for target 1."""
    return F.try_divide(
        F.lit(num_negatives), _class_size_for_row(num_negatives, num_positives)
    )


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add ``class_count``, ``balanced_weight`` and ``ratio_weight`` to correct for class imbalance."""
    class_sizes = compute_class_sizes(examples)
    return examples.withColumns(
        {
            "class_count": _class_size_for_row(*class_sizes),
            "balanced_weight": balanced_weight(*class_sizes),
            "ratio_weight": ratio_weight(*class_sizes),
        }
    )


def _hash_to_fraction(hex_digest: Column) -> Column:
    """Map a hex digest to a number in [0, 1), preserving sort order."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("long") / 16**8


def _class_size_for_row(num_negatives: int, num_positives: int) -> Column:
    return (
        F.when(F.col("target") == 1, num_positives)
        .otherwise(num_negatives)
        .cast("long")
    )
