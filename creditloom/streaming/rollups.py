"""Streaming aggregates that are updated whenever a record arrives, no matter how late."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.amounts import total
from creditloom.functions.dates import is_weekend, parse_date
from creditloom.operators.aggregate import Measure, aggregate, build_measures
from creditloom.operators.payments import filter_valid_histories, with_payment_features
from creditloom.operators.upserts import UpsertTable
from creditloom.streaming.runtime import (
    deduplicate_stream,
    get_table_path,
    upsert_into_table,
)

# Payment statistics that can be updated incrementally with constant state per borrower.
_RUNNING_PAYMENT_MEASURES = (
    Measure("total_payments", "count", "account_count"),
    *build_measures(
        {
            "recent_delinquency": "max",
            "max_delinquency": "max",
            "late_payments": "sum",
            "total_payments": "sum",
            "consecutive_ontime_payments": "min",
            "late_payment_proportion": "mean",
        }
    ),
)


def get_payment_summary_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_payments``."""
    return UpsertTable(spark, get_table_path(output_path), ["uid"])


def track_payments(
    accounts: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a delinquency summary per borrower over their distinct accounts with a valid payment history."""
    valid_df = filter_valid_histories(accounts.filter("uid IS NOT NULL"))
    agg_df = aggregate(
        with_payment_features(deduplicate_stream(valid_df)),
        "uid",
        _RUNNING_PAYMENT_MEASURES,
    )
    return upsert_into_table(
        agg_df,
        get_payment_summary_table(accounts.sparkSession, output_path),
        output_path,
        every,
    )


def get_monthly_demand_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_monthly_demand``."""
    return UpsertTable(
        spark, get_table_path(output_path), ["month_start", "enquiry_type"]
    )


def track_monthly_demand(
    enquiries: DataFrame, output_path: str, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and total amount of distinct enquiries up to ``as_of``, per month and enquiry type."""
    enquiry_date = parse_date(F.col("enquiry_date"))
    valid_df = enquiries.filter(
        F.isnotnull("enquiry_type") & (enquiry_date <= F.lit(as_of))
    )
    agg_df = (
        deduplicate_stream(valid_df)
        .groupBy(F.trunc(enquiry_date, "month").alias("month_start"), "enquiry_type")
        .agg(
            F.count("*").alias("enquiry_count"),
            F.count_if(is_weekend(enquiry_date)).alias("weekend_count"),
            total(F.col("enquiry_amt")).alias("amount_total"),
        )
    )
    return upsert_into_table(
        agg_df,
        get_monthly_demand_table(enquiries.sparkSession, output_path),
        output_path,
        every,
    )
