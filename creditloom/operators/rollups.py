"""Applicant-level aggregations of accounts and enquiries.

Every aggregation takes raw records, deduplicates them and returns one row per non-null ``uid``.
A record with an invalid field is excluded only from the features that depend on that field.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.categories import DEFAULT_VOCABULARY, Vocabulary
from creditloom.operators.aggregate import (
    Measure,
    AggregationSpec,
    aggregate,
    count_category,
    build_measures,
)
from creditloom.operators.calendar import (
    collect_account_stats,
    filter_accounts_with_valid_dates,
    filter_past_enquiries,
    with_account_dates,
    with_enquiry_dates,
)
from creditloom.operators.payments import filter_valid_histories, with_payment_features

# Feature name suffix overrides. By default, the suffix is the name of the statistic.
_FEATURE_SUFFIXES = {"mode": "", "positive_count": "_0", "positive_share": "_1"}


def _build_feature_measures(spec: AggregationSpec) -> tuple[Measure, ...]:
    return tuple(build_measures(spec, _FEATURE_SUFFIXES))


# Aggregations per input column, in the feature order the models expect.
LOAN_MEASURES = _build_feature_measures(
    {"loan_amount": ("sum", "median", "mean", "max", "min", "count")}
)
OVERDUE_MEASURES = _build_feature_measures(
    {
        "amount_overdue": (
            "sum",
            "median",
            "mean",
            "max",
            "positive_count",
            "positive_share",
        )
    }
)
PAYMENT_MEASURES = _build_feature_measures(
    {
        "recent_delinquency": ("mean", "median", "max", "min"),
        "max_delinquency": ("mean", "median", "max", "min"),
        "avg_delinquency": ("mean", "median"),
        "late_payments": ("sum", "median", "mean"),
        "consecutive_ontime_payments": ("mean", "median", "max", "min"),
        "total_payments": ("sum", "median", "mean"),
        "zero_delinquency_months": ("sum", "median", "mean"),
        "late_payment_proportion": ("mean", "median"),
        "delinquency_std_dev": ("mean", "median"),
    }
)
ACCOUNT_DATE_MEASURES = _build_feature_measures(
    {
        "is_active": "sum",
        "opened_on_holiday": "sum",
        "closed_on_holiday": "sum",
        "loan_duration": ("mean", "sum", "max"),
        "time_since_opened": ("mean", "max"),
        "open_month": "mode",
        "open_quarter": "mode",
        "open_year": "mode",
        "opened_on_weekend": "sum",
    }
)
ENQUIRY_AMOUNT_MEASURES = _build_feature_measures(
    {"enquiry_amt": ("sum", "median", "mean", "max", "min", "count")}
)
ENQUIRY_DATE_MEASURES = _build_feature_measures(
    {
        "days_since_enquiry": ("mean", "max"),
        "enquiry_month": "mode",
        "enquiry_quarter": "mode",
        "enquiry_year": "mode",
        "enquiry_on_weekend": "sum",
    }
)


def build_category_measures(column: str, vocabulary: Vocabulary) -> tuple[Measure, ...]:
    """Build one count measure per category. Unlike a pivot, these can share an aggregation with other measures."""
    return tuple(
        Measure(column, count_category(category), name)
        for name, category in vocabulary.features(column).items()
    )


def count_by_category(
    records: DataFrame, column: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count records per known category for each applicant with at least one non-null category."""
    categorized_df = records.filter(F.col(column).isNotNull())
    return aggregate(
        categorized_df,
        "uid",
        build_category_measures(column, vocabulary),
        distinct=True,
    )


def aggregate_loans(accounts: DataFrame) -> DataFrame:
    """Aggregate loan amounts per applicant."""
    return aggregate(accounts, "uid", LOAN_MEASURES, distinct=True)


def aggregate_overdue_amounts(accounts: DataFrame) -> DataFrame:
    """Aggregate overdue amounts per applicant, with the count (``___0``) and share (``___1``) of overdue accounts."""
    return aggregate(accounts, "uid", OVERDUE_MEASURES, distinct=True)


def aggregate_payments(accounts: DataFrame, strict: bool = False) -> DataFrame:
    """Aggregate payment features per applicant over accounts with a valid payment history."""
    valid_df = filter_valid_histories(accounts, strict)
    return aggregate(
        valid_df, "uid", PAYMENT_MEASURES, with_payment_features, distinct=True
    )


def compute_late_month_share(accounts: DataFrame) -> DataFrame:
    """Compute each applicant's ratio of late months to total months as a baseline risk ``score``."""
    measures = build_measures({"late_payments": "sum", "total_payments": "sum"})
    totals_df = aggregate(
        filter_valid_histories(accounts),
        "uid",
        measures,
        with_payment_features,
        distinct=True,
    )
    return totals_df.select(
        "uid",
        (F.col("late_payments__sum") / F.col("total_payments__sum")).alias("score"),
    )


def aggregate_account_dates(
    accounts: DataFrame, as_of: date, strict: bool = False
) -> DataFrame:
    """Aggregate age, duration, activity and calendar features per applicant over accounts with valid dates."""
    valid_df, (hot_key_stats, calendar_end) = filter_accounts_with_valid_dates(
        accounts, as_of, strict
    ), collect_account_stats(accounts, as_of)
    add_date_features = partial(
        with_account_dates, as_of=as_of, holidays_until=calendar_end
    )
    return aggregate(
        valid_df,
        "uid",
        ACCOUNT_DATE_MEASURES,
        add_date_features,
        distinct=True,
        census=hot_key_stats,
    )


def aggregate_enquiry_amounts(enquiries: DataFrame) -> DataFrame:
    """Aggregate enquiry amounts per applicant."""
    return aggregate(enquiries, "uid", ENQUIRY_AMOUNT_MEASURES, distinct=True)


def aggregate_enquiry_dates(
    enquiries: DataFrame, as_of: date, strict: bool = False
) -> DataFrame:
    """Aggregate recency and calendar features per applicant over enquiries up to ``as_of``."""
    past_enquiries_df = filter_past_enquiries(enquiries, as_of, strict)
    return aggregate(
        past_enquiries_df,
        "uid",
        ENQUIRY_DATE_MEASURES,
        lambda df: with_enquiry_dates(df, as_of),
        distinct=True,
    )
