"""Account-level delinquency features derived from payment histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.history import (
    is_valid_history,
    count_history_months,
    parse_dpd_newest_first,
    months_since_last_delinquency,
    get_latest_dpd,
    extract_nonzero_dpd,
)
from creditloom.functions.names import quoted
from creditloom.operators.quarantine import history_rejection_reason, get_rejected_rows
from creditloom.validation import fail_on_rejects, require_columns


def filter_valid_histories(accounts: DataFrame, strict: bool = False) -> DataFrame:
    """Drop accounts with an invalid payment history, or raise in strict mode if there are any."""
    require_columns(accounts, ["payment_hist_string"])
    if strict:
        fail_on_rejects(
            get_rejected_rows(accounts, history_rejection_reason()), "accounts"
        )
    return accounts.filter(is_valid_history(F.col("payment_hist_string")))


def with_payments(accounts: DataFrame) -> DataFrame:
    """Add ``payments``, the days past due (DPD) per month, newest first; null for an invalid history."""
    require_columns(accounts, ["payment_hist_string"])
    return accounts.withColumn(
        "payments", parse_dpd_newest_first(F.col("payment_hist_string"))
    )


def with_payment_features(accounts: DataFrame) -> DataFrame:
    """Add nine delinquency features, all null for an invalid history.

    A month is late if its DPD is above 0. A negative DPD counts as neither late nor zero-delinquency.
    ``consecutive_ontime_payments`` counts the months since the most recent late payment.
    """
    require_columns(accounts, ["payment_hist_string"])
    history = F.col("payment_hist_string")

    # Higher-order functions are interpreted rather than compiled, so apply them only to the few non-zero months.
    dpd_stats_df = (
        accounts.withColumns(
            {
                "_nonzero": extract_nonzero_dpd(history),
                "_months": count_history_months(history),
            }
        )
        .selectExpr(
            "*",
            "_months - array_size(_nonzero) AS _zeros",
            "array_size(filter(_nonzero, days -> days > 0)) AS _late",
            "aggregate(_nonzero, 0D, (so_far, days) -> so_far + days) AS _days",
            "aggregate(_nonzero, 0D, (so_far, days) -> so_far + days * days) AS _squares",
        )
        .withColumns(
            {
                "_newest": F.when(F.expr("_zeros < _months"), get_latest_dpd(history)),
                "_since_late": F.when(
                    F.expr("_late > 0"), months_since_last_delinquency(history)
                ),
            }
        )
    )
    return dpd_stats_df.selectExpr(
        *map(quoted, accounts.columns),
        "IF(_zeros = _months, 0, _newest) AS recent_delinquency",
        "greatest(array_max(_nonzero), IF(_zeros > 0, 0, NULL)) AS max_delinquency",
        "_days / _months AS avg_delinquency",
        "_late AS late_payments",
        "IF(_late = 0, _months, _since_late) AS consecutive_ontime_payments",
        "IF(_nonzero IS NULL, NULL, _months) AS total_payments",
        "_zeros AS zero_delinquency_months",
        "_late / _months AS late_payment_proportion",
        "sqrt((_squares * _months - _days * _days) / _months / greatest(_months - 1, 1)) AS delinquency_std_dev",
    )
