"""Build the feature table: one row per application, with the applicant's credit bureau features.

Accounts and enquiries are each shuffled once, by ``uid``, and summarised in a single aggregation. The
downstream joins reuse that partitioning. They are hinted as sort-merge joins because Spark estimates an
aggregate to be smaller than its input and would broadcast it, although these are many times wider.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from creditloom.categories import DEFAULT_VOCABULARY, Vocabulary
from creditloom.concurrency import run_concurrently
from creditloom.functions.names import quoted
from creditloom.operators import rollups
from creditloom.operators.aggregate import ROW_COUNT, Measure, aggregate
from creditloom.operators.calendar import (
    collect_account_stats,
    with_account_dates,
    with_enquiry_dates,
)
from creditloom.operators.cleaning import clean_training_accounts
from creditloom.operators.encoding import one_hot_encode
from creditloom.operators.payments import with_payment_features
from creditloom.operators.quarantine import enquiry_rejection_reason
from creditloom.operators.skew import compute_aggregation_task_count
from creditloom.schemas import ACCOUNT_COLUMNS, APPLICATION_KEY, ENQUIRY_COLUMNS
from creditloom.sources.tables import CreditRecords
from creditloom.validation import require_columns


@dataclass(frozen=True)
class FeatureSet:
    """Configuration for which features are built and how. The defaults produce the standard 96 features.

    Attributes:
        vocabulary: The categories that are encoded as feature columns.
        enquiry_dates: Add six features derived from enquiry dates.
        require_enquiry: Treat an applicant without enquiries as having no history, even if they have accounts.
        full_calendar: Also count holidays after the latest account closing date.
        juneteenth: Count June 19 as a holiday from 2021 on.
    """

    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    enquiry_dates: bool = False
    require_enquiry: bool = True
    full_calendar: bool = False
    juneteenth: bool = False

    def enquiry_measures(self) -> tuple[Measure, ...]:
        """Return the enquiry measures. The standard schema has each amount statistic twice, first suffixed ``_x``."""
        return (
            *rollups.build_category_measures("enquiry_type", self.vocabulary),
            *(
                replace(measure, name=f"{measure.name}_x")
                for measure in rollups.ENQUIRY_AMOUNT_MEASURES
            ),
            *rollups.ENQUIRY_AMOUNT_MEASURES,
            *(rollups.ENQUIRY_DATE_MEASURES if self.enquiry_dates else ()),
        )

    def account_measures(self) -> tuple[Measure, ...]:
        """Return the account measures."""
        return (
            *rollups.build_category_measures("credit_type", self.vocabulary),
            *rollups.LOAN_MEASURES,
            *rollups.OVERDUE_MEASURES,
            *rollups.PAYMENT_MEASURES,
            *rollups.ACCOUNT_DATE_MEASURES,
        )

    def names(self) -> tuple[str, ...]:
        """Return all feature column names, in feature table order."""
        measures = (*self.enquiry_measures(), *self.account_measures())
        return (
            *self.vocabulary.features("name_contract_type"),
            *(measure.name for measure in measures),
        )


STANDARD_FEATURES = FeatureSet()
FEATURE_NAMES = STANDARD_FEATURES.names()


def build_account_profile(
    accounts: DataFrame, as_of: date, feature_set: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Build the account features for every applicant who has an account with a credit type.

    Equivalent to left-joining the credit-type counts to the loan, overdue, payment and date rollups:
    payment or date features are null for an applicant who has no account with valid data for them.
    """
    # A sum over no accounts would be 0, so use the mean from the same measure group to detect that case.
    measures_by_mean_col = {
        "total_payments__mean": rollups.PAYMENT_MEASURES,
        "loan_duration__mean": rollups.ACCOUNT_DATE_MEASURES,
    }
    return _filter_typed_applicants(
        _summarise_accounts(accounts, as_of, feature_set)
    ).withColumns(
        {
            measure.name: F.expr(f"IF({mean_col} IS NULL, NULL, {measure.name})")
            for mean_col, measures in measures_by_mean_col.items()
            for measure in measures
            if measure.statistic == "sum"
        }
    )


def build_enquiry_profile(
    enquiries: DataFrame, as_of: date, feature_set: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Build the enquiry features for every applicant who has an enquiry with a type."""
    return _filter_typed_applicants(_summarise_enquiries(enquiries, as_of, feature_set))


def build_applicant_history(
    accounts: DataFrame,
    enquiries: DataFrame,
    as_of: date,
    feature_set: FeatureSet = STANDARD_FEATURES,
    calendar_end: date | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Join the enquiry and account profiles into one row per applicant with a history, filling nulls with 0.

    If the inputs cover only a subset of applicants, pass the ``calendar_end`` computed over all accounts.
    Applicants are partitioned across ``num_tasks`` tasks, by default from ``compute_aggregation_task_count``.
    """
    return unpack_profiles(
        _build_packed_history(
            accounts, enquiries, as_of, feature_set, calendar_end, num_tasks
        )
    )


def build_history_with_counts(
    accounts: DataFrame,
    enquiries: DataFrame,
    as_of: date,
    feature_set: FeatureSet,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return one row per ``uid`` in either input, with both profile structs and a ``counts`` struct.

    ``counts`` holds the number of distinct ``accounts`` and ``enquiries``, and 0/1 flags for presence in the
    ``account_profile``, ``enquiry_profile`` and ``history`` tables. Summing a field gives that table's row count.
    """
    enquiry_df, account_df = _build_summaries(
        accounts, enquiries, as_of, feature_set, None, num_tasks
    )
    enquiry_df, account_df = (
        summary.selectExpr(
            "uid",
            f"_records AS {count_col}",
            f"IF(_typed > 0, {_build_struct_sql(summary)}, NULL) AS {name}",
        )
        for summary, count_col, name in (
            (enquiry_df, "enquiries", "_asked"),
            (account_df, "accounts", "_borrowed"),
        )
    )
    has_history = (
        "isnotnull(_asked)"
        if feature_set.require_enquiry
        else "isnotnull(_asked) OR isnotnull(_borrowed)"
    )
    profile_flags_sql = "int(isnotnull(_borrowed)) AS account_profile, int(isnotnull(_asked)) AS enquiry_profile"
    counts_sql = f"struct(accounts, enquiries, {profile_flags_sql}, int({has_history}) AS history) AS counts"
    joined_df = enquiry_df.join(account_df.hint("merge"), "uid", "full")
    return _fill_missing_profiles(
        joined_df.selectExpr("uid", "_asked", "_borrowed", counts_sql)
    )


def unpack_profiles(df: DataFrame) -> DataFrame:
    """Flatten the profile structs into one column per feature."""
    return df.selectExpr("* EXCEPT (_asked, _borrowed)", "_asked.*", "_borrowed.*")


def join_applicant_history(
    applications: DataFrame,
    history: DataFrame,
    feature_set: FeatureSet = STANDARD_FEATURES,
) -> DataFrame:
    """One-hot encode the contract type and left-join the history features, which are null if there is no match.

    ``applications`` may be a streaming DataFrame.
    """
    require_columns(applications, APPLICATION_KEY)
    encoded_df = one_hot_encode(
        applications, "name_contract_type", feature_set.vocabulary
    )
    return encoded_df.join(history.hint("merge"), "uid", "left")


def feature_table(
    records: CreditRecords, as_of: date, feature_set: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Return one row per distinct application, with its own columns followed by ``feature_set.names()``."""
    history = _build_packed_history(
        records.accounts, records.enquiries, as_of, feature_set
    )
    return unpack_profiles(
        join_applicant_history(records.applications.distinct(), history, feature_set)
    )


def training_feature_table(
    records: CreditRecords, as_of: date, feature_set: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Build ``feature_table`` after dropping outlier and inconsistent accounts."""
    return feature_table(
        replace(records, accounts=clean_training_accounts(records.accounts)),
        as_of,
        feature_set,
    )


def build_scoring_feature_table(
    records: CreditRecords, as_of: date, feature_set: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Build ``feature_table`` without labels, with one row per applicant and contract type."""
    unlabelled_df = records.applications.select(*APPLICATION_KEY)
    return feature_table(
        replace(records, applications=unlabelled_df), as_of, feature_set
    )


def _build_summaries(
    accounts: DataFrame,
    enquiries: DataFrame,
    as_of: date,
    feature_set: FeatureSet,
    calendar_end: date | None,
    num_tasks: int | None,
) -> list[DataFrame]:
    """Return the enquiry and account summaries, co-partitioned by ``uid``."""
    require_columns(enquiries, ENQUIRY_COLUMNS)
    require_columns(accounts, ACCOUNT_COLUMNS)
    num_tasks = num_tasks or compute_aggregation_task_count(accounts, enquiries)
    return run_concurrently(
        accounts.sparkSession,
        lambda: _summarise_enquiries(enquiries, as_of, feature_set, num_tasks),
        lambda: _summarise_accounts(
            accounts, as_of, feature_set, calendar_end, num_tasks
        ),
    )


def _summarise_enquiries(
    enquiries: DataFrame,
    as_of: date,
    feature_set: FeatureSet,
    num_tasks: int | None = None,
) -> DataFrame:
    require_columns(enquiries, ENQUIRY_COLUMNS)

    def with_derived_columns(df: DataFrame) -> DataFrame:
        if not feature_set.enquiry_dates:
            return df
        valid_date = F.when(
            enquiry_rejection_reason(as_of).isNull(), F.col("enquiry_date")
        )
        return with_enquiry_dates(df.withColumn("enquiry_date", valid_date), as_of)

    measures = (*feature_set.enquiry_measures(), *_build_count_measures("enquiry_type"))
    return aggregate(
        enquiries, "uid", measures, with_derived_columns, distinct=True, tasks=num_tasks
    )


def _summarise_accounts(
    accounts: DataFrame,
    as_of: date,
    feature_set: FeatureSet,
    calendar_end: date | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    require_columns(accounts, ACCOUNT_COLUMNS)
    key_stats, default_calendar_end = collect_account_stats(accounts, as_of)
    holidays_until = (
        None if feature_set.full_calendar else calendar_end or default_calendar_end
    )

    def with_derived_columns(df: DataFrame) -> DataFrame:
        return with_payment_features(
            with_account_dates(df, as_of, holidays_until, feature_set.juneteenth)
        )

    measures = (*feature_set.account_measures(), *_build_count_measures("credit_type"))
    return aggregate(
        accounts,
        "uid",
        measures,
        with_derived_columns,
        distinct=True,
        census=key_stats,
        tasks=num_tasks,
    )


def _build_count_measures(type_column: str) -> tuple[Measure, Measure]:
    return Measure(type_column, "count", "_typed"), Measure(
        type_column, ROW_COUNT, "_records"
    )


def _filter_typed_applicants(summary: DataFrame) -> DataFrame:
    return summary.filter("_typed > 0").drop("_typed", "_records")


def _build_packed_history(
    accounts: DataFrame,
    enquiries: DataFrame,
    as_of: date,
    feature_set: FeatureSet,
    calendar_end: date | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Build the same rows as ``build_applicant_history``, with each profile packed into a struct.

    Sorts and joins copy a struct as a single block. With a hundred separate columns, code generation
    would produce methods that are too long for the JVM to compile.
    """
    summaries = _build_summaries(
        accounts, enquiries, as_of, feature_set, calendar_end, num_tasks
    )
    enquiry_df, account_df = map(_pack_profile, summaries, ("_asked", "_borrowed"))
    return _fill_missing_profiles(
        enquiry_df.join(
            account_df.hint("merge"),
            "uid",
            "left" if feature_set.require_enquiry else "full",
        )
    )


def _fill_missing_profiles(history: DataFrame) -> DataFrame:
    def coalesce_with_zeros(field: StructField) -> Column:
        zero_struct = F.expr(f"struct({', '.join('0' for _ in field.dataType)})").cast(
            field.dataType
        )
        return F.coalesce(field.name, zero_struct)

    return history.withColumns(
        {
            name: coalesce_with_zeros(history.schema[name])
            for name in ("_asked", "_borrowed")
        }
    )


def _pack_profile(summary: DataFrame, name: str) -> DataFrame:
    return _filter_typed_applicants(summary).selectExpr(
        "uid", f"{_build_struct_sql(summary)} AS {name}"
    )


def _build_struct_sql(summary: DataFrame) -> str:
    features = (
        quoted(name)
        for name in summary.columns
        if name not in ("uid", "_typed", "_records")
    )
    return f"struct({', '.join(f'coalesce({feature}, 0) AS {feature}' for feature in features)})"
