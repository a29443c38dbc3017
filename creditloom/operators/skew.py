"""Data skew handling that avoids shuffling all rows of a hot key to a single partition.

A key is *hot* if it has more rows than ``spark.creditloom.maxGroupRows``. Detecting hot keys takes
one pass over the key column only, with map-side aggregation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.sources.scratch import scratch_table

MAX_GROUP_ROWS_SETTING = "spark.creditloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

# Spark sizes tasks by compressed bytes, but a hash table of the same rows is about 15 times larger.
TASK_ROWS_SETTING = "spark.creditloom.taskRows"
DEFAULT_TASK_ROWS = 150_000

# Maximum number of hot keys sent to tasks as a literal list. The most frequent keys take priority.
MAX_LISTED_KEYS = 500

# Joins broadcast salt counts per hash bucket, so the broadcast size is bounded for any number of hot keys.
_SALT_BUCKETS = 2**18

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class KeyCensus:
    """Hot keys with their ``_rows`` (``hot``), the top keys (``listed``) and a tracked column's max (``largest``)."""

    hot: DataFrame
    listed: list
    largest: object


def tasks_for(df: DataFrame) -> int:
    """Return the number of tasks needed to average at most ``spark.creditloom.taskRows`` rows per task."""
    return max(
        1,
        math.ceil(
            df.count()
            / int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        ),
    )


def compute_aggregation_task_count(*tables: DataFrame) -> int:
    """Return ``tasks_for`` of the largest table. Counts above 1 are rounded up to keep all cores busy."""
    tasks = max(map(tasks_for, tables))
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return tasks if tasks == 1 else cores * math.ceil(tasks / cores)


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each hot key with its row count in ``_rows``."""
    counts_df = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.expr("count(*) AS _rows"))
    )
    return counts_df.filter(F.col("_rows") > _get_max_group_rows(df))


def find_hot_keys(
    df: DataFrame, key: str, tracked_col: Column | None = None
) -> KeyCensus:
    """Find the hot keys and, in the same pass, the maximum of ``tracked_col`` over all rows, including null keys."""
    max_expr = F.max(F.lit(0) if tracked_col is None else tracked_col).alias("_largest")
    counts_df = df.groupBy(key).agg(F.expr("count(*) AS _rows"), max_expr)
    # Non-hot keys are grouped under null, so the collected groups cover every row unless the limit is reached.
    hot_key_or_null = F.when(
        F.col("_rows") > _get_max_group_rows(df), F.col(key)
    ).alias("key")
    groups_df = counts_df.groupBy(hot_key_or_null).agg(
        F.max("_rows").alias("rows"), F.max("_largest").alias("largest")
    )
    top_groups = groups_df.orderBy(F.desc("rows")).take(MAX_LISTED_KEYS)
    top_keys = [group.key for group in top_groups if group.key is not None]
    if tracked_col is not None and len(top_groups) == MAX_LISTED_KEYS:
        top_groups = groups_df.orderBy(F.desc("largest")).take(1)
    max_values = [group.largest for group in top_groups if group.largest is not None]
    return KeyCensus(hot_keys(df, key), top_keys, max(max_values, default=None))


def split_hot_keys(
    df: DataFrame, key: str, census: KeyCensus | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-hot-key rows and hot-key rows (``None`` if there are none). Null keys are dropped.

    To avoid recounting, pass precomputed statistics for ``df`` or a superset of its rows as ``census``.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    census = census or find_hot_keys(non_null_df, key)
    if not census.listed:
        return non_null_df, None

    is_top_key = F.col(key).isin(census.listed)
    remaining_df = non_null_df.filter(~is_top_key)
    top_key_rows_df = non_null_df.filter(is_top_key)
    if len(census.listed) < MAX_LISTED_KEYS:
        return remaining_df, top_key_rows_df
    # The key list may be truncated, so use a join to find any remaining hot keys.
    hot_keys_df = scratch_table(census.hot.select(key), "hot-keys")
    return remaining_df.join(
        hot_keys_df, key, "left_anti"
    ), top_key_rows_df.unionByName(remaining_df.join(hot_keys_df, key, "left_semi"))


def summarise_by_key(
    df: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    tasks: int = 1,
) -> DataFrame:
    """Run steps whose grouping columns all include ``key``, such as deduplication and then a sum, in one shuffle.

    Hot keys skip the repartition and are distributed by each step's own shuffle. Rows with a null key are dropped.
    A ``tasks`` value above 1 overrides the session's shuffle partition count.
    """
    non_hot_df, hot_df = split_hot_keys(df, key)
    result_df = aggregate_fn(
        non_hot_df.repartition(tasks, key) if tasks > 1 else non_hot_df.repartition(key)
    )
    # Rebalance so the union does not report an output partitioning by key, which Spark 4.1 does not always honour.
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(aggregate_fn(hot_df).hint("rebalance"))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key, salting each hot key in proportion to its row count.

    ``how`` must be a left join variant or ``inner``. Pass ``hot_keys_df`` to reuse the ``hot_keys`` of ``df``.
    """
    bucket = F.pmod(
        F.xxhash64(F.col(key).cast(df.schema[key].dataType)), F.lit(_SALT_BUCKETS)
    )
    num_salts = F.ceil(F.max("_rows") / _get_max_group_rows(df)).alias("_salts")
    salt_counts_df = (
        (hot_keys(df, key) if hot_keys_df is None else hot_keys_df)
        .groupBy(bucket.alias("_bucket"))
        .agg(num_salts)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = input_df.withColumn("_bucket", bucket).join(
            F.broadcast(salt_counts_df), "_bucket", "left"
        )  # Bounded: one row per bucket
        return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_salts")

    salted_df = add_salt(df, F.expr("IF(_salts IS NULL, 0, pmod(xxhash64(*), _salts))"))
    replicated_lookup_df = add_salt(
        lookup_df, F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return salted_df.join(replicated_lookup_df, [key, "_salt"], how).drop("_salt")


def build_key_prefilter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free Bloom filter transform that keeps all rows whose key is in ``keys_df``, including null.

    False positives are possible, so follow it with an exact join. The key must have the same type in both tables.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bloom_filter_df = scratch_table(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        ),
        "sieve",
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return lambda df: df.join(
        F.broadcast(bloom_filter_df), might_contain, "left_semi"
    )  # Bounded: one row per word


def _get_max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
