"""Helpers for deriving feature names from category labels and for SQL quoting."""

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs, applied in order to sanitize a label for use as a feature name.
_NAME_REPLACEMENTS = (
    (r"""[\[\]<>()"']""", ""),
    (",", "_"),
    ("lambda", ""),
    (" ", "_"),
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Convert a string to a SQL literal. Hex encoding avoids escaping, regardless of the parser configuration."""
    return f"string(X'{text.encode().hex()}')"


def sanitize_name(label: str) -> str:
    """Strip brackets, quotes and "lambda", and replace commas and spaces with underscores. Preserves case and hyphens."""
    for pattern, replacement in _NAME_REPLACEMENTS:
        label = re.sub(pattern, replacement, label)
    return label


def sanitize_name_expr(label: Column) -> Column:
    """Apply the ``sanitize_name`` replacements to a column of labels."""
    for pattern, replacement in _NAME_REPLACEMENTS:
        label = F.regexp_replace(label, pattern, replacement)
    return label


def column_name(label: str) -> str:
    """Return the sanitized label in lowercase with only word characters, so it is valid in any table format."""
    return re.sub(r"\W", "_", sanitize_name(label).lower())


def column_names(
    labels: Sequence[str], preferred_labels: Collection[str] = ()
) -> list[str]:
    """Return a unique ``column_name`` for each label. The labels must be distinct.

    Colliding names are suffixed with a hash of the label, unless it is in ``preferred_labels``.
    The names are therefore independent of label order.
    """
    names = [column_name(label) for label in labels]
    # Spark column names are case-insensitive, and some distinct lowercase letters share an uppercase form.
    name_counts = Counter(name.upper() for name in names)
    return [
        (
            name
            if name_counts[name.upper()] == 1 or label in preferred_labels
            else f"{name}_{_short_hash(label)}"
        )
        for label, name in zip(labels, names)
    ]


def _short_hash(label: str) -> str:
    return hashlib.sha256(label.encode()).hexdigest()[:8]
