"""Argument validation and the exceptions raised for input that a job cannot process."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class RejectedInputError(ValueError):
    """Raised in strict mode for files or records that would otherwise be quarantined."""


class NoTrainingDataError(ValueError):
    """Raised when there are no labelled applications to fit a model on."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise an error listing all missing columns, before any Spark job starts."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"Expected a Spark DataFrame, got {type(df).__name__}")
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(columns) if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")


def fail_on_rejects(rejects_df: DataFrame, input_name: str) -> None:
    """Raise ``RejectedInputError`` with a count per ``reason`` if ``rejects_df`` is not empty."""
    reason_counts = sorted(rejects_df.groupBy("reason").count().collect())
    if reason_counts:
        summary = ", ".join(f"{count} {reason}" for reason, count in reason_counts)
        raise RejectedInputError(f"Rejected {input_name}: {summary}")
