"""Account cleaning for training: removes amount outliers and contradictory closed loans."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.amounts import finite_or_null, log_amount, total
from creditloom.functions.dates import is_missing_date
from creditloom.functions.history import is_all_zero_history
from creditloom.operators.calendar import has_valid_dates
from creditloom.operators.dedup import count_duplicates, distinct_rows
from creditloom.operators.ordered import find_quantiles
from creditloom.operators.quarantine import account_rejection_reason
from creditloom.schemas import ACCOUNT_COLUMNS
from creditloom.sources.scratch import checkpoint, scratch_table
from creditloom.validation import require_columns

FUNNEL_STAGES = ("raw", "distinct", "within_fences", "consistent", "readable", "dated")


def compute_iqr_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier fences, ``q1 - 1.5 * IQR`` and ``q3 + 1.5 * IQR``."""
    margin = (q3 - q1) * 1.5
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Quartiles:
    """The first and third quartiles of a column; both are ``None`` if it has no values."""

    q1: float | None
    q3: float | None

    @classmethod
    def of(cls, df: DataFrame, value: Column) -> "Quartiles":
        """Compute the exact quartiles of ``value`` over ``df``."""
        return cls(*find_quantiles(df, value, {"q1": 0.25, "q3": 0.75}))

    def is_outlier(self, value: Column) -> Column:
        """Return true for values strictly outside the IQR fences, and false for nulls."""
        lower, upper = compute_iqr_fences(
            F.lit(self.q1).cast("double"), F.lit(self.q3).cast("double")
        )
        return F.coalesce(~value.between(lower, upper), F.lit(False))


def with_log_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_log``, which is ``ln(amount + 1)``, for each column."""
    require_columns(df, columns)
    return df.withColumns({f"{name}_log": log_amount(F.col(name)) for name in columns})


def filter_iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop outliers one column at a time, computing each column's quartiles over the remaining rows."""
    require_columns(df, columns)
    values_df = df.select(*dict.fromkeys(columns))
    if len(columns) > 1:
        values_df = checkpoint(values_df)
    is_inlier = F.lit(True)
    for column in map(F.col, columns):
        is_inlier &= ~Quartiles.of(values_df.filter(is_inlier), column).is_outlier(
            column
        )
    return df.filter(is_inlier)


def is_contradictory() -> Column:
    """Return true for closed loans that have an overdue amount but no late month in their payment history."""
    is_closed = ~is_missing_date(F.col("closed_date"))
    is_overdue = finite_or_null(F.col("amount_overdue")) > 0
    return F.coalesce(
        is_overdue & is_closed & is_all_zero_history(F.col("payment_hist_string")),
        F.lit(False),
    )


def find_contradictory_closed_loans(accounts: DataFrame) -> DataFrame:
    """Return the distinct accounts that match ``is_contradictory``."""
    require_columns(accounts, ["amount_overdue", "closed_date", "payment_hist_string"])
    return distinct_rows(
        accounts.filter(F.col("amount_overdue") > 0).filter(is_contradictory())
    )


def clean_training_accounts(accounts: DataFrame, distinct: bool = False) -> DataFrame:
    """Drop contradictory closed loans and accounts whose log loan amount is an outlier.

    Quartiles are computed over deduplicated rows, which requires a shuffle unless ``distinct`` says the accounts
    are already unique. The result is a plain filter on the input that keeps duplicates, so the next step
    can remove them in the shuffle it already needs.
    """
    require_columns(
        accounts,
        ["loan_amount", "amount_overdue", "closed_date", "payment_hist_string"],
    )
    is_outlier = _is_amount_outlier(accounts if distinct else distinct_rows(accounts))
    return accounts.filter(~is_outlier & ~is_contradictory())


def build_cleaning_funnel(accounts: DataFrame, as_of: date) -> DataFrame:
    """Return the row count, borrower count and loan total remaining after each of ``FUNNEL_STAGES``.

    Each row is labelled with the last stage it passes, so one aggregation covers all stages.
    """
    require_columns(accounts, ACCOUNT_COLUMNS)
    last_stage_expr = (
        F.when(is_contradictory(), 3)
        .when(account_rejection_reason().isNotNull(), 4)
        .when(~has_valid_dates(as_of), 5)
    )
    deduped_df = count_duplicates(accounts).select(
        "uid", "loan_amount", "copies", last_stage_expr.otherwise(6).alias("last_stage")
    )
    deduped_df = scratch_table(deduped_df, "funnel")
    labelled_df = deduped_df.withColumn(
        "last_stage",
        F.when(_is_amount_outlier(deduped_df), 2).otherwise(F.col("last_stage")),
    )

    borrower_aggs = [F.max("last_stage").alias("last_stage")]
    stage_structs = []
    for stage_number, stage in enumerate(FUNNEL_STAGES, start=1):
        passes_stage = F.col("last_stage") >= stage_number
        weight = F.col("copies") if stage == "raw" else passes_stage.cast("long")
        borrower_aggs += [
            F.sum(weight).alias(f"{stage}_rows"),
            F.sum(weight * F.col("loan_amount")).alias(f"{stage}_loans"),
        ]
        stage_structs.append(
            F.struct(
                F.lit(stage_number).alias("stage_number"),
                F.lit(stage).alias("stage"),
                total(F.col(f"{stage}_rows")).alias("row_count"),
                F.count_if(passes_stage & F.col("uid").isNotNull()).alias("borrowers"),
                total(F.col(f"{stage}_loans")).alias("loan_total"),
            )
        )
    return (
        labelled_df.groupBy("uid")
        .agg(*borrower_aggs)
        .agg(F.array(*stage_structs).alias("stages"))
        .select(F.inline("stages"))
    )


def _is_amount_outlier(distinct_accounts: DataFrame) -> Column:
    log_loan_amount = log_amount(finite_or_null(F.col("loan_amount")))
    return Quartiles.of(distinct_accounts, log_loan_amount).is_outlier(log_loan_amount)
