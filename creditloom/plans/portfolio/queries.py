"""Analyse loan portfolio performance over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.backfill import backfill, read_backfill
from creditloom.operators import portfolio
from creditloom.plans import REPORTING_DATE
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_table

QUARTER_STARTS = (
    date(2020, 1, 1),
    date(2020, 4, 1),
    date(2020, 7, 1),
    date(2020, 10, 1),
    REPORTING_DATE,
)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between delinquency buckets for each credit type."""
    return portfolio.compute_delinquency_roll_rates(
        read_table(spark, data_dir, "accounts")
    )


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative delinquency rate by origination year and months on book."""
    return portfolio.compute_vintage_delinquency(
        read_table(spark, data_dir, "accounts")
    )


def enquiries_before_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each borrower's credit enquiries in the 90 days before opening a loan."""
    accounts = read_table(spark, data_dir, "accounts")
    enquiries = read_table(spark, data_dir, "enquiries")
    return portfolio.count_enquiries_before_opening(accounts, enquiries)


def as_of_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each applicant's account features as of the last five quarter starts, partitioned by date."""
    path = create_scoped_temp_dir(spark, "backfill")
    backfill(read_table(spark, data_dir, "accounts"), path, QUARTER_STARTS)
    return read_backfill(spark, path)
