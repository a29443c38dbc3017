"""Column expressions for monetary amounts and other floating-point values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite. Adding zero normalizes -0.0 to 0.0."""
    return F.when(F.abs(amount) < math.inf, amount + 0.0)


def nullify_non_finite_amounts(df: DataFrame) -> DataFrame:
    """Apply ``finite_or_null`` to every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def log_amount(amount: Column) -> Column:
    """Return ``ln(amount + 1)``, or null for amounts of -1 or less."""
    return F.log(amount + 1.0)


def comparable(value: Column) -> Column:
    """Round to six decimal places (HALF_UP) so that floating-point summation error does not break ties.

    Only values within floating-point error of a rounding midpoint fall back to the slower, decimal-based ``round``.
    """
    scaled = value * 1e6
    is_unambiguous = F.abs(scaled - F.rint(scaled)) < 0.5 - F.abs(scaled) * 2.0**-50
    return F.when(is_unambiguous, F.rint(scaled) / 1e6 + 0.0).otherwise(
        F.round(value, 6)
    )


def total(value: Column) -> Column:
    """Sum a group, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
