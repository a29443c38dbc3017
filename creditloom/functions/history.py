"""Column expressions for fixed-width payment history strings.

A history encodes each month's days past due (DPD) as a three-character integer, oldest first. A shorter
trailing field also counts as a month, and an empty history represents one month with 0 DPD.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The possessive quantifier keeps matching iterative, so long histories cannot overflow the stack.
_VALID_HISTORY_PATTERN = r"^(?:[-0-9][0-9][0-9])*+(?:[-0-9]?[0-9])?\z"

# These match the next field other than 000, and all fields before the last positive one, respectively.
_NEXT_NONZERO_MONTH_PATTERN = r"\G(?:000)*+(.{1,3})"
_LAST_DELINQUENCY_PREFIX_PATTERN = r"^(?:...)*(?=0{0,2}[1-9])"


def is_all_zero_history(history: Column) -> Column:
    """Return true if the history is empty or contains only the character 0; null for null."""
    return history == F.repeat(F.lit("0"), F.octet_length(history))


def is_valid_history(history: Column) -> Column:
    """Return true if every field of the history is an integer; false for null."""
    return history.isNotNull() & (
        is_all_zero_history(history) | history.rlike(_VALID_HISTORY_PATTERN)
    )


def count_history_months(history: Column) -> Column:
    """Return the number of months in a valid history, with a minimum of 1."""
    return F.greatest(((F.octet_length(history) + 2) / 3).cast("int"), F.lit(1))


def parse_dpd_oldest_first(history: Column) -> Column:
    """Parse the history into monthly DPD values, oldest first; null if it is malformed.

    Most histories are all zeros, so those take a fast path that skips regex matching.
    """
    dpd_fields = F.regexp_extract_all(history, F.lit(".{1,3}"), 0)
    return F.when(
        is_all_zero_history(history),
        F.array_repeat(F.lit(0), count_history_months(history)),
    ).when(history.rlike(_VALID_HISTORY_PATTERN), dpd_fields.cast("array<int>"))


def parse_dpd_newest_first(history: Column) -> Column:
    """Parse the history into monthly DPD values, newest first; null if it is malformed."""
    return F.reverse(parse_dpd_oldest_first(history))


def extract_nonzero_dpd(history: Column) -> Column:
    """Extract the sparse non-zero DPD values without parsing the rest; null if the history is malformed."""
    dpd_fields = F.regexp_extract_all(history, F.lit(_NEXT_NONZERO_MONTH_PATTERN))
    return F.when(is_all_zero_history(history), F.array()).when(
        history.rlike(_VALID_HISTORY_PATTERN),
        F.array_remove(dpd_fields.cast("array<int>"), 0),
    )


def get_latest_dpd(history: Column) -> Column:
    """Return the most recent month's DPD. The history must be valid and non-empty."""
    return F.substr(history, count_history_months(history) * 3 - 2).cast("int")


def months_since_last_delinquency(history: Column) -> Column:
    """Count the months since the latest delinquency. The history must be valid and contain a delinquent month."""
    months_before = (
        F.octet_length(F.regexp_extract(history, _LAST_DELINQUENCY_PREFIX_PATTERN, 0))
        / 3
    ).cast("int")
    return count_history_months(history) - months_before - 1


def delinquency_bucket(days_past_due: Column) -> Column:
    """Map DPD to a bucket: 0 for current, 1 for 1-30 days, 2 for 31-60, 3 for 61-90 and 4 for over 90."""
    return (
        F.when(days_past_due <= 0, 0)
        .when(days_past_due <= 30, 1)
        .when(days_past_due <= 60, 2)
        .when(days_past_due <= 90, 3)
        .otherwise(4)
    )
