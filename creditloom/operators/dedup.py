"""Full-row deduplication.

NaN and infinite amounts are treated as null, nulls compare equal, and strings must match exactly. Duplicates are
partially aggregated before the shuffle, so even a row that makes up most of a table does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.amounts import nullify_non_finite_amounts

TASK_COL = "_task"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Return the input with duplicate rows removed."""
    return nullify_non_finite_amounts(df).distinct()


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``copies``."""
    return (
        nullify_non_finite_amounts(df)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )


def count_duplicates_partitioned(df: DataFrame, num_tasks: int) -> DataFrame:
    """Like ``count_duplicates``, but in ``num_tasks`` balanced partitions, with each row's partition ID in ``TASK_COL``.

    Only skewed partitions, which contain many duplicates of one row, are pre-aggregated before the shuffle.
    """
    keyed_df = with_task_id(nullify_non_finite_amounts(df), df.columns, num_tasks)
    rows_per_task = dict(
        keyed_df.groupBy(TASK_COL).count().collect()
    )  # one row per task
    skew_threshold = 2 * sum(rows_per_task.values()) / num_tasks
    counts_df = keyed_df.withColumn("copies", F.lit(1).cast("long"))
    if skewed_tasks := [
        task_id
        for task_id, row_count in rows_per_task.items()
        if row_count > skew_threshold
    ]:
        is_skewed = F.col(TASK_COL).isin(skewed_tasks)
        counts_df = counts_df.filter(~is_skewed).unionByName(
            count_duplicates(keyed_df.filter(is_skewed))
        )
    return (
        counts_df.repartitionById(num_tasks, TASK_COL)
        .groupBy(*keyed_df.columns)
        .agg(F.sum("copies").alias("copies"))
    )


def with_task_id(df: DataFrame, columns: Sequence[str], num_tasks: int) -> DataFrame:
    """Add ``TASK_COL``, a hash partition ID shared by rows with equal values in ``columns``."""
    return df.withColumn(TASK_COL, F.pmod(F.hash(*columns), F.lit(num_tasks)))
