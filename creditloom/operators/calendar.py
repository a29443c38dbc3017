"""Row-level date features for accounts and enquiries, relative to an explicit as-of date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import is_missing_date, is_weekend, parse_date
from creditloom.functions.holidays import is_holiday, is_shifted_holiday
from creditloom.operators.quarantine import (
    account_date_rejection_reason,
    enquiry_rejection_reason,
    get_rejected_rows,
)
from creditloom.operators.skew import KeyCensus, find_hot_keys
from creditloom.validation import fail_on_rejects, require_columns


def compute_account_period(accounts: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the earliest open date as ``first_day`` and the latest closed date as ``last_day``.

    ``last_day`` defaults to ``as_of`` if no account is closed. Accounts with an unparseable date are ignored.
    """
    require_columns(accounts, ["open_date", "closed_date"])
    return accounts.filter(account_date_rejection_reason().isNull()).agg(
        F.min(parse_date(F.col("open_date"))).alias("first_day"),
        F.coalesce(F.max(parse_date(F.col("closed_date"))), F.lit(as_of)).alias(
            "last_day"
        ),
    )


def get_calendar_end(accounts: DataFrame, as_of: date) -> date:
    """Return the ``last_day`` from ``compute_account_period``."""
    require_columns(accounts, ["closed_date"])
    return (
        compute_account_period(accounts.filter("closed_date IS NOT NULL"), as_of)
        .select("last_day")
        .first()
        .last_day
    )


def collect_account_stats(accounts: DataFrame, as_of: date) -> tuple[KeyCensus, date]:
    """Return hot key statistics for ``uid`` and the calendar end date, using one scan of three columns."""
    require_columns(accounts, ["uid", "open_date", "closed_date"])
    closed_date = F.col("closed_date")
    hot_key_stats = find_hot_keys(
        accounts,
        "uid",
        F.when(
            closed_date.isNotNull() & account_date_rejection_reason().isNull(),
            parse_date(closed_date),
        ),
    )
    return hot_key_stats, hot_key_stats.largest or as_of


def build_holiday_calendar(
    accounts: DataFrame, as_of: date, juneteenth: bool = False
) -> DataFrame:
    """Return the observed holidays in the account period; ``is_moved`` flags those shifted from a weekend."""
    period = compute_account_period(accounts, as_of).filter(
        F.col("first_day") <= F.col("last_day")
    )
    days = period.select(
        F.explode(F.sequence("first_day", "last_day")).alias("holiday_date")
    )
    holidays = days.filter(is_holiday("holiday_date", juneteenth))
    return holidays.withColumn(
        "is_moved", is_shifted_holiday("holiday_date", juneteenth)
    )


def has_valid_dates(as_of: date) -> Column:
    """Return true for accounts opened on or before their closed date, or on or before ``as_of`` if active."""
    closed_date = F.col("closed_date")
    end_date = F.when(is_missing_date(closed_date), F.lit(as_of)).otherwise(
        parse_date(closed_date)
    )
    return F.coalesce(parse_date(F.col("open_date")) <= end_date, F.lit(False))


def filter_accounts_with_valid_dates(
    accounts: DataFrame, as_of: date, strict: bool = False
) -> DataFrame:
    """Drop accounts with an unparseable date, a missing open date or a negative duration.

    In strict mode, an unparseable date raises an error instead.
    """
    require_columns(accounts, ["open_date", "closed_date"])
    if strict:
        fail_on_rejects(
            get_rejected_rows(accounts, account_date_rejection_reason()), "accounts"
        )
    return accounts.filter(has_valid_dates(as_of))


def with_parsed_dates(accounts: DataFrame) -> DataFrame:
    """Parse the open and closed date strings and add ``is_active``, which is true if the closed date is missing."""
    require_columns(accounts, ["open_date", "closed_date"])
    open_date = F.col("open_date")
    closed_date = F.col("closed_date")
    return accounts.withColumns(
        {
            "open_date": parse_date(open_date),
            "closed_date": parse_date(closed_date),
            "is_active": is_missing_date(closed_date),
        }
    )


def with_holiday_flags(
    parsed: DataFrame, until: date | None = None, juneteenth: bool = False
) -> DataFrame:
    """Add ``opened_on_holiday`` and ``closed_on_holiday``.

    Open dates after ``until``, normally the result of ``get_calendar_end``, are not flagged as holidays.
    """
    require_columns(parsed, ["open_date", "closed_date"])
    opened_on_holiday = is_holiday("open_date", juneteenth)
    if until is not None:
        opened_on_holiday &= F.expr(f"open_date <= DATE '{until}'")
    return parsed.withColumns(
        {
            "opened_on_holiday": opened_on_holiday,
            "closed_on_holiday": is_holiday("closed_date", juneteenth),
        }
    )


def with_loan_duration(parsed: DataFrame, as_of: date) -> DataFrame:
    """Add ``loan_duration``, the days from the open date to the closed date, or to ``as_of`` for an active loan."""
    require_columns(parsed, ["open_date", "closed_date", "is_active"])
    end_date = F.when(F.col("is_active"), F.lit(as_of)).otherwise(F.col("closed_date"))
    return parsed.withColumn("loan_duration", F.datediff(end_date, "open_date"))


def with_opening_parts(parsed: DataFrame, as_of: date) -> DataFrame:
    """Add the loan age in days and the month, quarter, year and weekend flag of the open date."""
    require_columns(parsed, ["open_date"])
    return parsed.withColumns(
        {
            "time_since_opened": F.datediff(F.lit(as_of), "open_date"),
            "open_month": F.month("open_date"),
            "open_quarter": F.quarter("open_date"),
            "open_year": F.year("open_date"),
            "opened_on_weekend": is_weekend(F.col("open_date")),
        }
    )


def with_account_dates(
    accounts: DataFrame,
    as_of: date,
    holidays_until: date | None = None,
    juneteenth: bool = False,
) -> DataFrame:
    """Parse the open and closed dates and add all nine date features.

    Accounts that fail ``has_valid_dates`` get null dates, null numeric features and false flags, so they
    do not contribute to aggregates of those columns.
    """
    return (
        with_parsed_dates(accounts)
        .transform(_mask_invalid_dates, as_of)
        .transform(with_holiday_flags, holidays_until, juneteenth)
        .transform(with_loan_duration, as_of)
        .transform(with_opening_parts, as_of)
    )


def _mask_invalid_dates(parsed: DataFrame, as_of: date) -> DataFrame:
    is_valid_sql = f"open_date <= IF(is_active, DATE '{as_of}', closed_date)"
    defaults = {"open_date": "NULL", "closed_date": "NULL", "is_active": "false"}
    return parsed.withColumns(
        {
            name: F.expr(f"IF({is_valid_sql}, {name}, {default})")
            for name, default in defaults.items()
        }
    )


def filter_past_enquiries(
    enquiries: DataFrame, as_of: date, strict: bool = False
) -> DataFrame:
    """Drop enquiries with an unparseable or future date. In strict mode, raise an error instead."""
    require_columns(enquiries, ["enquiry_date"])
    if strict:
        fail_on_rejects(
            get_rejected_rows(enquiries, enquiry_rejection_reason(as_of)), "enquiries"
        )
    return enquiries.filter(enquiry_rejection_reason(as_of).isNull())


def with_enquiry_dates(enquiries: DataFrame, as_of: date) -> DataFrame:
    """Parse the enquiry date and add its recency in days, month, quarter, year and weekend flag."""
    require_columns(enquiries, ["enquiry_date"])
    enquiry_date = F.col("enquiry_date")
    return enquiries.withColumn("enquiry_date", parse_date(enquiry_date)).withColumns(
        {
            "days_since_enquiry": F.datediff(F.lit(as_of), enquiry_date),
            "enquiry_month": F.month(enquiry_date),
            "enquiry_quarter": F.quarter(enquiry_date),
            "enquiry_year": F.year(enquiry_date),
            "enquiry_on_weekend": is_weekend(enquiry_date),
        }
    )
