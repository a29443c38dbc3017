"""Loan portfolio performance over time. All metrics are computed on deduplicated rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import parse_date
from creditloom.functions.history import delinquency_bucket, parse_dpd_oldest_first
from creditloom.operators.calendar import (
    filter_accounts_with_valid_dates,
    with_parsed_dates,
)
from creditloom.operators.dedup import distinct_rows
from creditloom.operators.skew import summarise_by_key, tasks_for
from creditloom.validation import require_columns


def compute_delinquency_roll_rates(accounts: DataFrame) -> DataFrame:
    """Compute month-over-month transition rates between delinquency buckets for each credit type."""
    require_columns(accounts, ["credit_type", "payment_hist_string"])
    histories_df = _count_histories(
        distinct_rows(accounts.filter("credit_type IS NOT NULL")), "credit_type"
    )
    month_pairs_df = histories_df.selectExpr(
        "credit_type",
        "accounts",
        "slice(months, 1, array_size(months) - 1) AS older",
        "slice(months, 2, array_size(months) - 1) AS newer",
    ).selectExpr("credit_type", "accounts", "inline(arrays_zip(older, newer))")
    transitions_df = month_pairs_df.groupBy(
        "credit_type",
        delinquency_bucket(F.col("older")).alias("from_stage"),
        delinquency_bucket(F.col("newer")).alias("to_stage"),
    ).agg(F.sum("accounts").alias("transitions"))
    from_stage_total = F.sum("transitions").over(
        Window.partitionBy("credit_type", "from_stage")
    )
    return transitions_df.withColumn(
        "roll_rate", F.col("transitions") / from_stage_total
    )


def compute_vintage_delinquency(accounts: DataFrame) -> DataFrame:
    """Count currently delinquent and ever-delinquent loans by opening year and month on book."""
    require_columns(accounts, ["open_date", "payment_hist_string"])
    vintages_df = distinct_rows(accounts).withColumn(
        "open_year", F.year(parse_date(F.col("open_date")))
    )
    histories_df = _count_histories(
        vintages_df.filter("open_year IS NOT NULL"), "open_year"
    )
    first_late_month = F.expr(
        "array_position(transform(months, days -> days > 0), true)"
    )
    months_df = histories_df.withColumn("first_late", first_late_month).selectExpr(
        "open_year",
        "accounts",
        "first_late",
        "posexplode_outer(months) AS (position, days)",
    )
    return (
        months_df.filter("position IS NOT NULL")
        .withColumn("month_on_book", F.col("position") + 1)
        .groupBy("open_year", "month_on_book")
        .agg(
            F.expr("sum(accounts) AS account_count"),
            F.expr("sum(IF(days > 0, accounts, 0)) AS late_count"),
            F.expr(
                "sum(IF(first_late BETWEEN 1 AND month_on_book, accounts, 0)) AS ever_late_count"
            ),
        )
        .withColumn("ever_late_share", F.expr("ever_late_count / account_count"))
    )


def count_enquiries_before_opening(
    accounts: DataFrame, enquiries: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute the recent enquiry count and days since the last enquiry for each borrower and account opening date.

    Both tables are unioned and aggregated per borrower and day. This avoids joining loans to enquiries
    and limits each borrower's window partition to one row per calendar day.
    """
    require_columns(accounts, ["uid", "open_date"])
    require_columns(enquiries, ["uid", "enquiry_date"])

    def summarise_events(events_df: DataFrame) -> DataFrame:
        day = F.unix_date(parse_date(F.coalesce("open_date", "enquiry_date"))).alias(
            "day"
        )
        daily_counts_df = (
            distinct_rows(events_df)
            .groupBy("uid", day)
            .agg(
                F.expr("count_if(is_opening) AS accounts_opened"),
                F.expr("count_if(NOT is_opening) AS asked"),
            )
        )
        window = Window.partitionBy("uid").orderBy("day")
        last_enquiry_day = F.max(F.expr("IF(asked > 0, day, NULL)")).over(window)
        return daily_counts_df.select(
            "uid",
            F.date_from_unix_date("day").alias("open_date"),
            "accounts_opened",
            F.sum("asked")
            .over(window.rangeBetween(-lookback_days, 0))
            .alias(f"enquiries_{lookback_days}d"),
            (F.col("day") - last_enquiry_day).alias("days_since_last_enquiry"),
        ).filter("accounts_opened > 0 AND open_date IS NOT NULL")

    openings_df = accounts.selectExpr("*", "true AS is_opening")
    enquiries_df = enquiries.selectExpr("*", "false AS is_opening")
    return summarise_by_key(
        openings_df.unionByName(enquiries_df, allowMissingColumns=True),
        "uid",
        summarise_events,
    )


def build_account_snapshots(
    accounts: DataFrame, reporting_dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time account features for each applicant and reporting date.

    Only loans opened on or before the reporting date are included, and loans closed after it count as active.
    All dates share a single shuffle.
    """
    require_columns(accounts, ["uid", "loan_amount", "open_date", "closed_date"])
    if not reporting_dates:
        raise ValueError("Give at least one reporting date")
    duration_sql = "datediff(least(closed_date, as_of), open_date)"
    age_sql = "datediff(as_of, open_date)"

    def summarise(df: DataFrame) -> DataFrame:
        parsed_df = with_parsed_dates(
            distinct_rows(filter_accounts_with_valid_dates(df, max(reporting_dates)))
        )
        exploded_df = parsed_df.withColumn(
            "as_of", F.explode(F.lit(sorted(set(reporting_dates))))
        )
        return (
            exploded_df.filter("open_date <= as_of")
            .groupBy("uid", "as_of")
            .agg(
                F.expr("count(*) AS account_count"),
                F.expr("count_if(is_active OR closed_date > as_of) AS is_active__sum"),
                F.expr(f"avg({duration_sql}) AS loan_duration__mean"),
                F.expr(f"sum({duration_sql}) AS loan_duration__sum"),
                F.expr(f"bigint(max({duration_sql})) AS loan_duration__max"),
                F.expr(f"avg({age_sql}) AS time_since_opened__mean"),
                F.expr(f"bigint(max({age_sql})) AS time_since_opened__max"),
                F.expr("coalesce(sum(loan_amount), 0) AS loan_amount__sum"),
            )
        )

    return summarise_by_key(accounts, "uid", summarise, tasks_for(accounts))


def _count_histories(accounts: DataFrame, group_col: str) -> DataFrame:
    """Count ``accounts`` per group and distinct payment history, then parse each history once into ``months``."""
    counts_df = accounts.groupBy(group_col, "payment_hist_string").agg(
        F.count("*").alias("accounts")
    )
    return counts_df.select(
        group_col,
        "accounts",
        parse_dpd_oldest_first(F.col("payment_hist_string")).alias("months"),
    )
