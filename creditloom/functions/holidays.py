"""Date predicates for observed US federal holidays that avoid a join to a calendar table.

Month, day and weekday together determine whether a date is a holiday. The definitions below expand
into about 70 such combinations, which are inlined as a map literal for lookup.
"""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.dates import FRIDAY, MONDAY, THURSDAY
from creditloom.functions.names import quoted

_MIN_YEAR = 1

# Fixed-date holidays as (month, day, first year): New Year's, Independence, Veterans, Christmas.
_FIXED_HOLIDAYS = (
    (1, 1, _MIN_YEAR),
    (7, 4, _MIN_YEAR),
    (11, 11, _MIN_YEAR),
    (12, 25, _MIN_YEAR),
)
_JUNETEENTH = (6, 19, 2021)

# Floating holidays as (weekday, month, earliest day of the month, first year).
_WEEKDAY_HOLIDAYS = (
    (MONDAY, 1, 15, 1986),  # third Monday of January
    (MONDAY, 2, 15, _MIN_YEAR),  # third Monday of February
    (MONDAY, 5, 25, _MIN_YEAR),  # last Monday of May
    (MONDAY, 9, 1, _MIN_YEAR),  # first Monday of September
    (MONDAY, 10, 8, _MIN_YEAR),  # second Monday of October
    (THURSDAY, 11, 22, _MIN_YEAR),  # fourth Thursday of November
)


class _HolidayRule(NamedTuple):
    month: int
    day: int
    weekday: int
    first_year: int
    is_moved: bool = False


def is_holiday(column: str, juneteenth: bool = False) -> Column:
    """Return true if the column's date is an observed holiday; false for null. Juneteenth is opt-in."""
    return _matches_holiday_rules(column, _generate_holiday_rules(juneteenth))


def is_shifted_holiday(column: str, juneteenth: bool = False) -> Column:
    """Return true for the Friday before a Saturday holiday and the Monday after a Sunday holiday."""
    return _matches_holiday_rules(
        column, (rule for rule in _generate_holiday_rules(juneteenth) if rule.is_moved)
    )


def _generate_holiday_rules(juneteenth: bool) -> Iterator[_HolidayRule]:
    for month, day, first_year in (
        (*_FIXED_HOLIDAYS, _JUNETEENTH) if juneteenth else _FIXED_HOLIDAYS
    ):
        for weekday in range(MONDAY, FRIDAY + 1):
            yield _HolidayRule(month, day, weekday, first_year)
        for weekday, offset_days in ((FRIDAY, -1), (MONDAY, 1)):
            observed_date = date(2000, month, day) + timedelta(days=offset_days)
            yield _HolidayRule(
                observed_date.month,
                observed_date.day,
                weekday,
                first_year,
                is_moved=True,
            )
    for weekday, month, earliest_day, first_year in _WEEKDAY_HOLIDAYS:
        for day in range(earliest_day, earliest_day + 7):
            yield _HolidayRule(month, day, weekday, first_year)


def _matches_holiday_rules(column: str, rules: Iterable[_HolidayRule]) -> Column:
    first_year_by_key = {
        month * 1000 + day * 10 + weekday: first_year
        for month, day, weekday, first_year, _ in rules
    }
    map_sql = f"map({', '.join(f'{key}, {first_year}' for key, first_year in first_year_by_key.items())})"
    date_sql = quoted(column)
    key_sql = (
        f"month({date_sql}) * 1000 + dayofmonth({date_sql}) * 10 + weekday({date_sql})"
    )
    return F.expr(f"coalesce({map_sql}[{key_sql}] <= year({date_sql}), false)")
