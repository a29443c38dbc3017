"""Parsing and validation of date strings.

The first ten characters must be a valid ``yyyy-MM-dd`` date; any trailing time is ignored. Null, empty
and all-space strings are *missing*. Any other invalid value is *malformed*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY = 0
THURSDAY = 3
FRIDAY = 4
SATURDAY = 5
SUNDAY = 6

# A plain cast would also accept "2020", "2020-1-5" and year 0.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(date_str: Column) -> Column:
    """Parse a date string, returning null if it is missing or malformed."""
    return F.when(
        date_str.rlike(_ISO_DATE_PATTERN), F.substring(date_str, 1, 10).try_cast("date")
    )


def is_missing_date(date_str: Column) -> Column:
    """Return true if the string is null, empty or all spaces."""
    return date_str.isNull() | (F.trim(date_str) == "")


def is_malformed_date(date_str: Column) -> Column:
    """Return true if the string is present but cannot be parsed as a date."""
    return ~is_missing_date(date_str) & parse_date(date_str).isNull()


def is_weekend(date_col: Column) -> Column:
    """Return true for Saturday and Sunday; false for null."""
    return F.coalesce(F.weekday(date_col) >= SATURDAY, F.lit(False))
