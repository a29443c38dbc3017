"""Exact profiling of the input tables: shapes, null counts, cardinalities, histograms and box plots.

Every metric except ``raw_rows`` is computed on deduplicated rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditloom.functions.amounts import log_amount
from creditloom.functions.names import quoted
from creditloom.operators.cleaning import compute_iqr_fences
from creditloom.operators.dedup import (
    TASK_COL,
    count_duplicates,
    count_duplicates_partitioned,
    distinct_rows,
    with_task_id,
)
from creditloom.operators.ordered import (
    QUARTILES,
    compute_quantiles_from_ranks,
    running_totals,
)
from creditloom.operators.skew import tasks_for
from creditloom.sources.tables import create_local_dataframe

# A numeric column with fewer distinct values than this is classified as discrete.
MAX_DISCRETE_VALUES = 25

AmountColumns = Sequence[tuple[DataFrame, Sequence[str]]]

_AMOUNT_KEY_COLUMNS = ("measure", "value")


def build_column_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of schema metadata per table column. ``column_id`` matches ``unpivot_tables``."""
    columns = [
        (
            name.lower(),
            field.name.lower(),
            len(table.columns),
            isinstance(field.dataType, NumericType),
        )
        for name, table in tables.items()
        for field in table.schema
    ]
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession,
        ((column_id, *column) for column_id, column in enumerate(columns)),
        "column_id int, table_name string, column_name string, column_count int, is_numeric boolean",
    )


def unpivot_tables(tables: Sequence[DataFrame], carry: Sequence[str] = ()) -> DataFrame:
    """Unpivot the tables into rows of ``column_id`` and string ``value``, passing the ``carry`` columns through."""
    unpivoted_dfs, id_offset = [], 0
    for table in tables:
        value_exprs = [
            f"string({quoted(name)})" for name in table.columns if name not in carry
        ]
        exploded_df = table.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (position, value)", *carry
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(
                f"position + {id_offset} AS column_id", "value", *carry
            )
        )
        id_offset += len(value_exprs)
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def compute_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the value counts shared by all profiling reports, so each table is read and deduplicated once.

    Numeric columns get one row per distinct ``number``, and other columns get one row per task. Each row has
    ``column_id``, ``raw_rows``, ``distinct_rows``, ``null_count`` and ``distinct_values``.
    """
    id_offsets = accumulate(
        (len(table.columns) for table in tables.values()), initial=0
    )
    count_dfs = (
        _compute_table_value_counts(table).withColumn(
            "column_id", F.col("column_id") + id_offset
        )
        for table, id_offset in zip(tables.values(), id_offsets)
    )
    return reduce(DataFrame.unionByName, count_dfs)


def _compute_table_value_counts(table: DataFrame) -> DataFrame:
    """Compute one table's value counts, partitioning a large table's rows and values to keep hash tables small."""
    key_cols = ["column_id", "value"]
    num_tasks = tasks_for(table)
    sum_exprs = F.sum("copies").alias("copies"), F.sum("rows").alias("rows")
    partition_cols = [TASK_COL] if num_tasks > 1 else []
    deduplicated_df = (
        count_duplicates_partitioned(table, num_tasks)
        if partition_cols
        else count_duplicates(table)
    )
    unpivoted_df = unpivot_tables(
        [deduplicated_df], carry=["copies", *partition_cols]
    ).withColumn("rows", F.lit(1))
    values_df = unpivoted_df.groupBy(*partition_cols, *key_cols).agg(*sum_exprs)
    if partition_cols:
        values_df = (
            with_task_id(values_df, key_cols, num_tasks)
            .repartitionById(num_tasks, TASK_COL)
            .groupBy(TASK_COL, *key_cols)
            .agg(*sum_exprs)
        )

    numeric_column_ids = [
        column_id
        for column_id, field in enumerate(table.schema)
        if isinstance(field.dataType, NumericType)
    ]
    numeric_value = F.when(
        F.col("column_id").isin(numeric_column_ids), F.col("value").cast("double")
    ).alias("number")
    value_counts_df = values_df.groupBy(
        *partition_cols, "column_id", numeric_value
    ).agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("rows").alias("distinct_rows"),
        F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
        F.count("*").alias("distinct_values"),
    )
    return value_counts_df.drop(TASK_COL)


def profile_columns(
    tables: Mapping[str, DataFrame], value_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per column, with its table's shape, null count, cardinality and ``kind``.

    ``distinct_values`` counts null as a value. Non-numeric columns are ``categorical``; numeric ones are ``discrete``
    or ``continuous``. Pass the output of ``compute_value_counts`` as ``value_counts_df`` to avoid recomputing it.
    """
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("raw_rows", "distinct_rows", "null_count", "distinct_values")
    )
    counts_df = (
        (compute_value_counts(tables) if value_counts_df is None else value_counts_df)
        .groupBy("column_id")
        .agg(*sum_exprs)
    )
    kind = (
        F.when(~F.col("is_numeric"), "categorical")
        .when(F.col("distinct_values") < MAX_DISCRETE_VALUES, "discrete")
        .otherwise("continuous")
    )
    profile_df = (
        build_column_catalog(tables).join(counts_df, "column_id", "left").fillna(0)
    )
    metric_cols = (
        "raw_rows",
        "distinct_rows",
        "column_count",
        "null_count",
        "distinct_values",
    )
    return profile_df.select(
        "table_name", "column_name", *metric_cols, kind.alias("kind")
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``null_count`` and ``distinct_rows`` as in ``profile_columns``, without its shuffle of all values."""

    def count_table_nulls(table_name: str) -> DataFrame:
        table = tables[table_name]
        null_count_exprs = (
            F.struct(F.lit(name.lower()), F.count_if(F.isnull(quoted(name))))
            for name in table.columns
        )
        totals_df = distinct_rows(table).agg(
            F.array(*null_count_exprs).alias("columns"), F.count("*").alias("rows")
        )
        return totals_df.select(F.lit(table_name.lower()), F.inline("columns"), "rows")

    counts_df = reduce(DataFrame.union, map(count_table_nulls, tables))
    return counts_df.toDF("table_name", "column_name", "null_count", "distinct_rows")


def build_null_report(counts_df: DataFrame, min_nulls: int = 2) -> DataFrame:
    """Report null fractions to four decimals, from the output of ``count_nulls`` or ``profile_columns``."""
    null_fraction = F.bround(F.try_divide("null_count", "distinct_rows"), 4)
    filtered_df = counts_df.filter(F.col("null_count") >= min_nulls)
    return filtered_df.select(
        "table_name", "column_name", "null_count", null_fraction.alias("null_fraction")
    )


def count_amounts(amount_columns: AmountColumns) -> DataFrame:
    """Count distinct ``rows`` per amount column (``measure``) and non-null ``value``."""
    unpivoted_dfs = (
        distinct_rows(table)
        .select(*(F.col(name).cast("double") for name in columns))
        .unpivot([], None, *_AMOUNT_KEY_COLUMNS)
        for table, columns in amount_columns
    )
    values_df = reduce(DataFrame.unionByName, unpivoted_dfs).filter("value IS NOT NULL")
    return values_df.groupBy(*_AMOUNT_KEY_COLUMNS).agg(F.count("*").alias("rows"))


def extract_amount_counts(
    tables: Mapping[str, DataFrame], value_counts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Derive the ``count_amounts`` result for ``columns`` from the output of ``compute_value_counts``."""
    joined_df = value_counts_df.join(
        build_column_catalog(tables).filter(F.col("column_name").isin(*columns)),
        "column_id",
    )
    return (
        joined_df.filter("number IS NOT NULL")
        .select("column_name", "number", "distinct_rows")
        .toDF(*_AMOUNT_KEY_COLUMNS, "rows")
    )


def compute_amount_histograms(counts_df: DataFrame, num_bins: int = 25) -> DataFrame:
    """Compute equal-width histograms for each ``count_amounts`` measure and its ``_log``, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. A constant column is
    given a range of width 1.
    """
    value = F.col("value")
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    log_struct = F.struct(
        F.expr("measure || '_log' AS measure"), log_amount(value).alias("value")
    )
    values_df = counts_df.select(
        F.inline(F.array(F.struct(*_AMOUNT_KEY_COLUMNS), log_struct)), "rows"
    ).filter(value.isNotNull())

    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy("measure").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )

    def bin_edge(index: Column) -> Column:
        return low + index * range_width / num_bins

    # Floating-point rounding can put a value on an edge in the adjacent bin, so correct the index against the edges.
    estimate = F.floor(F.try_divide(value - low, range_width) * num_bins)
    index = (
        F.when(value < bin_edge(estimate), estimate - 1)
        .when(value >= bin_edge(estimate + 1), estimate + 1)
        .otherwise(estimate)
    )
    joined_df = values_df.join(
        F.broadcast(ranges_df), "measure"
    )  # Safe to broadcast: one row per measure
    bin_counts_df = joined_df.groupBy(
        "measure", F.least(index + 1, F.lit(num_bins)).cast("int").alias("bin")
    ).sum("rows")

    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    )
    return all_bins_df.join(bin_counts_df, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        bin_edge(F.col("bin") - 1).alias("bin_low"),
        bin_edge(F.col("bin")).alias("bin_high"),
        F.zeroifnull("sum(rows)").alias("value_count"),
    )


def compute_boxplot_stats(counts_df: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers within the IQR fences and outlier counts per ``count_amounts`` measure."""
    value = F.col("value")
    ranked_df = running_totals(counts_df, ["value"], ["rows"], by=["measure"])
    quartiles_df = compute_quantiles_from_ranks(ranked_df, QUARTILES, by=["measure"])

    lower_fence, upper_fence = compute_iqr_fences(F.col("q1"), F.col("q3"))
    inlier_value = F.when(value.between(lower_fence, upper_fence), value)
    return (
        ranked_df.join(
            F.broadcast(quartiles_df), "measure"
        )  # Safe to broadcast: one row per measure
        .groupBy("measure")
        .agg(
            F.sum("rows").alias("value_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(value < lower_fence, F.col("rows")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(F.when(value > upper_fence, F.col("rows")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )
