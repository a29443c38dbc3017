"""Approximate statistics from mergeable, bounded-size sketches, for fast profiling of very large tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.amounts import log_amount, nullify_non_finite_amounts
from creditloom.operators.cleaning import Quartiles
from creditloom.operators.dedup import distinct_rows
from creditloom.operators.ordered import QUARTILES
from creditloom.operators.profiling import build_column_catalog, unpivot_tables
from creditloom.validation import require_columns

# The rank error of an approximate quantile over n values is at most n / accuracy.
QUANTILE_ACCURACY = 2_000


def approx_boxplot_stats(
    df: DataFrame,
    category_col: str,
    amount_cols: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per amount column and non-null category."""
    require_columns(df, [category_col, *amount_cols])
    deduped_df = distinct_rows(df.filter(F.col(category_col).isNotNull()))
    unpivoted_df = deduped_df.unpivot(
        F.col(category_col).alias("category"), list(amount_cols), "measure", "value"
    )
    approx_quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("measure", "category")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def approx_iqr_outliers(
    df: DataFrame, amount_col: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Deduplicate rows and add the approximate ``q1`` and ``q3`` of the log amount and an ``is_outlier`` flag."""
    require_columns(df, [amount_col])
    deduped_df = distinct_rows(df)
    log_value = log_amount(F.col(amount_col))
    approx_quartiles = F.percentile_approx(log_value, [0.25, 0.75], accuracy)
    quartiles = Quartiles(
        *deduped_df.agg(approx_quartiles[0], approx_quartiles[1]).first()
    )
    return deduped_df.withColumns(
        {
            "q1": F.lit(quartiles.q1).cast("double"),
            "q3": F.lit(quartiles.q3).cast("double"),
            "is_outlier": quartiles.is_outlier(log_value),
        }
    )


def approx_applicant_medians(
    accounts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the distinct account count and approximate median loan and overdue amounts per applicant."""
    amount_cols = ("loan_amount", "amount_overdue")
    require_columns(accounts, ["uid", *amount_cols])
    median_exprs = (
        F.percentile_approx(column, 0.5, accuracy).alias(f"{column}_median")
        for column in amount_cols
    )
    deduped_df = distinct_rows(accounts.filter("uid IS NOT NULL"))
    return deduped_df.groupBy("uid").agg(
        F.count("*").alias("account_count"), *median_exprs
    )


def approx_cardinality(
    tables: Mapping[str, DataFrame], relative_error: float = 0.01
) -> DataFrame:
    """Compute the exact ``non_null_rows`` and a HyperLogLog distinct count estimate for each column.

    Null counts as one distinct value. The data is scanned once and only the sketches are shuffled.
    """
    has_null = F.count("*") > F.count("value")
    counts_df = (
        unpivot_tables([nullify_non_finite_amounts(df) for df in tables.values()])
        .groupBy("column_id")
        .agg(
            F.count("value").alias("non_null_rows"),
            (
                F.approx_count_distinct("value", relative_error) + has_null.cast("long")
            ).alias("approx_distinct"),
        )
    )
    profile_df = (
        build_column_catalog(tables).join(counts_df, "column_id", "left").fillna(0)
    )
    return profile_df.select(
        "table_name", "column_name", "non_null_rows", "approx_distinct"
    )
