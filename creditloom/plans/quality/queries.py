"""Queries for profiling, validating and cleaning the stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from creditloom.jobs.profiling import (
    get_amount_columns,
    profile_inputs,
    publish_categories,
    read_categories,
)
from creditloom.operators import cleaning, monitoring, profiling, sketches, vocabulary
from creditloom.operators.dedup import count_duplicates, distinct_rows
from creditloom.plans import REPORTING_DATE
from creditloom.sources.deliveries import Delivery
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_records, read_table


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts and count the occurrences of each."""
    return count_duplicates(read_table(spark, data_dir, "accounts"))


def flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants with multiple distinct applications, who therefore get multiple predictions."""
    return monitoring.find_application_conflicts(read_table(spark, data_dir, "flags"))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants without bureau records, and people with bureau records but no application."""
    return monitoring.compute_history_coverage(read_records(spark, data_dir))


def profiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports and return the one on table shapes, column types and cardinalities."""
    return profile_inputs(
        read_records(spark, data_dir), create_scoped_temp_dir(spark, "profile")
    )["columns"]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each input column with more than one missing value."""
    return profiling.build_null_report(
        profiling.count_nulls(read_records(spark, data_dir).by_table_name())
    )


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of loan, overdue and enquiry amounts with 25 equal-width bins, on raw and log scales."""
    return profiling.compute_amount_histograms(_load_amount_counts(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for loan, overdue and enquiry amounts."""
    return profiling.compute_boxplot_stats(_load_amount_counts(spark, data_dir))


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quartiles per credit type."""
    accounts = read_table(spark, data_dir, "accounts")
    enquiries = read_table(spark, data_dir, "enquiries")
    account_stats = sketches.approx_boxplot_stats(
        accounts, "credit_type", ["loan_amount", "amount_overdue"]
    )
    return account_stats.unionByName(
        sketches.approx_boxplot_stats(enquiries, "enquiry_type", ["enquiry_amt"])
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct accounts with loan amount outliers flagged using approximate quartiles."""
    return sketches.approx_iqr_outliers(
        read_table(spark, data_dir, "accounts"), "loan_amount"
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each input column."""
    return sketches.approx_cardinality(read_records(spark, data_dir).by_table_name())


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add log amounts to distinct accounts, then drop IQR outliers by log loan amount followed by history length."""
    accounts = distinct_rows(read_table(spark, data_dir, "accounts"))
    enriched = cleaning.with_log_amounts(
        accounts, ["loan_amount", "amount_overdue"]
    ).withColumn("history_length", F.length("payment_hist_string"))
    return cleaning.filter_iqr_outliers(enriched, ["loan_amount_log", "history_length"])


def contradictory_closed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed loans with an overdue amount but no late month in their payment history."""
    return cleaning.find_contradictory_closed_loans(
        read_table(spark, data_dir, "accounts")
    )


def clean_training_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated accounts used for training."""
    return distinct_rows(
        cleaning.clean_training_accounts(read_table(spark, data_dir, "accounts"))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accounts, borrowers and loan volume remaining after each cleaning rule."""
    return cleaning.build_cleaning_funnel(
        read_table(spark, data_dir, "accounts"), REPORTING_DATE
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the category vocabularies of the stored records, with their feature names."""
    path = create_scoped_temp_dir(spark, "categories")
    publish_categories(read_records(spark, data_dir), path)
    return read_categories(spark, path)


def _load_amount_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_amounts(get_amount_columns(read_records(spark, data_dir)))
