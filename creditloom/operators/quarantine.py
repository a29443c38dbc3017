"""Identify records that fail validation and label each with a rejection reason."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import is_malformed_date, parse_date
from creditloom.functions.history import is_valid_history
from creditloom.operators.dedup import distinct_rows
from creditloom.validation import require_columns


def history_rejection_reason() -> Column:
    """Return ``null_history`` or ``bad_history``, or null if the payment history is valid."""
    history = F.col("payment_hist_string")
    return F.when(history.isNull(), "null_history").when(
        ~is_valid_history(history), "bad_history"
    )


def account_date_rejection_reason() -> Column:
    """Return ``bad_open_date`` or ``bad_closed_date``, or null if both dates are valid or missing."""
    return F.when(is_malformed_date(F.col("open_date")), "bad_open_date").when(
        is_malformed_date(F.col("closed_date")), "bad_closed_date"
    )


def account_rejection_reason() -> Column:
    """Return the first rejection reason that applies to an account, or null if it is valid."""
    return F.coalesce(history_rejection_reason(), account_date_rejection_reason())


def enquiry_rejection_reason(as_of: date) -> Column:
    """Return ``bad_date`` if the date is malformed, ``future_date`` if it is after ``as_of``, otherwise null."""
    raw_date = F.col("enquiry_date")
    return F.when(is_malformed_date(raw_date), "bad_date").when(
        parse_date(raw_date) > F.lit(as_of), "future_date"
    )


def get_rejected_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Return the distinct rows with a non-null ``reason``, added as a column. Only those rows are shuffled."""
    return distinct_rows(df.filter(reason.isNotNull())).withColumn("reason", reason)


def rejected_accounts(accounts: DataFrame) -> DataFrame:
    """Return the distinct accounts with an invalid payment history or malformed dates."""
    require_columns(accounts, ["payment_hist_string", "open_date", "closed_date"])
    return get_rejected_rows(accounts, account_rejection_reason())


def get_rejected_enquiries(enquiries: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct enquiries with a malformed or future date, with ``days_ahead`` relative to ``as_of``."""
    require_columns(enquiries, ["enquiry_date"])
    days_ahead = F.datediff(parse_date(F.col("enquiry_date")), F.lit(as_of))
    return get_rejected_rows(enquiries, enquiry_rejection_reason(as_of)).withColumn(
        "days_ahead", days_ahead
    )
