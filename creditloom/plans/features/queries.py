"""Compute record-level features, applicant-level aggregates and the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently
from creditloom.jobs.shapes import publish_features
from creditloom.operators import (
    aggregate,
    calendar,
    encoding,
    features,
    payments,
    rollups,
    sketches,
)
from creditloom.operators.dedup import distinct_rows
from creditloom.plans import REPORTING_DATE
from creditloom.sources.deliveries import Delivery, union_by_source
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_records, read_table

LOAN_BOOK_SPEC = {
    "loan_amount": ("sum", "mean", "median", "min", "max", "count", "mode"),
    "amount_overdue": ("positive_count", "positive_share"),
}


def payment_history_decode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each valid payment history into monthly days past due, most recent first."""
    return payments.with_payments(_read_valid_accounts(spark, data_dir, strict))


def payment_history_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute nine delinquency features for each account with a valid payment history."""
    return payments.with_payment_features(_read_valid_accounts(spark, data_dir, strict))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed US federal holidays within the date range of the accounts."""
    return calendar.build_holiday_calendar(
        read_table(spark, data_dir, "accounts"), REPORTING_DATE
    )


def account_date_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute activity, holiday, duration and calendar features for each account with valid dates."""
    accounts = read_table(spark, data_dir, "accounts")
    valid_df = distinct_rows(
        calendar.filter_accounts_with_valid_dates(accounts, REPORTING_DATE, strict)
    )
    return calendar.with_account_dates(
        valid_df, REPORTING_DATE, calendar.get_calendar_end(accounts, REPORTING_DATE)
    )


def enquiry_date_parts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute recency and calendar features for each enquiry up to the reporting date."""
    past_enquiries_df = calendar.filter_past_enquiries(
        read_table(spark, data_dir, "enquiries"), REPORTING_DATE, strict
    )
    return calendar.with_enquiry_dates(distinct_rows(past_enquiries_df), REPORTING_DATE)


def aggregate_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan and overdue amounts by credit type."""
    accounts = read_table(spark, data_dir, "accounts")
    return aggregate.aggregate_by_spec(
        accounts, "credit_type", LOAN_BOOK_SPEC, distinct=True
    )


def payment_rollup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Aggregate payment histories into 27 features per applicant."""
    return rollups.aggregate_payments(read_table(spark, data_dir, "accounts"), strict)


def loan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan amounts per applicant."""
    return rollups.aggregate_loans(read_table(spark, data_dir, "accounts"))


def overdue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overdue amounts per applicant."""
    return rollups.aggregate_overdue_amounts(read_table(spark, data_dir, "accounts"))


def approx_applicant_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median loan and overdue amounts per applicant."""
    return sketches.approx_applicant_medians(read_table(spark, data_dir, "accounts"))


def account_date_rollup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute 12 account age, duration, activity and calendar features per applicant."""
    return rollups.aggregate_account_dates(
        read_table(spark, data_dir, "accounts"), REPORTING_DATE, strict
    )


def enquiry_amount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enquiry amounts per applicant."""
    return rollups.aggregate_enquiry_amounts(read_table(spark, data_dir, "enquiries"))


def enquiry_date_rollup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Aggregate enquiry recency and calendar features per applicant."""
    return rollups.aggregate_enquiry_dates(
        read_table(spark, data_dir, "enquiries"), REPORTING_DATE, strict
    )


def credit_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's accounts per known credit type."""
    return rollups.count_by_category(
        read_table(spark, data_dir, "accounts"), "credit_type"
    )


def enquiry_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's enquiries per known enquiry type."""
    return rollups.count_by_category(
        read_table(spark, data_dir, "enquiries"), "enquiry_type"
    )


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 65 account features for each borrower."""
    return features.build_account_profile(
        read_table(spark, data_dir, "accounts"), REPORTING_DATE
    )


def enquiry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 29 enquiry features for each ``uid`` with a credit enquiry."""
    return features.build_enquiry_profile(
        read_table(spark, data_dir, "enquiries"), REPORTING_DATE
    )


def applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 94 bureau features for each ``uid`` with a credit history, with or without an application."""
    records = read_records(spark, data_dir)
    return features.build_applicant_history(
        records.accounts, records.enquiries, REPORTING_DATE
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored application with its 96 features."""
    return features.feature_table(read_records(spark, data_dir), REPORTING_DATE)


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the accounts retained for training."""
    return features.training_feature_table(
        read_records(spark, data_dir), REPORTING_DATE
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training examples with their 96 features in the order the model expects."""
    return encoding.build_model_matrix(
        training_feature_table(spark, data_dir), features.FEATURE_NAMES
    )


def _read_valid_accounts(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    return distinct_rows(
        payments.filter_valid_histories(read_table(spark, data_dir, "accounts"), strict)
    )
