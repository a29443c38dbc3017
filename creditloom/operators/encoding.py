"""Encoding of feature columns as model inputs."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.categories import Vocabulary
from creditloom.functions.names import quoted
from creditloom.operators.sampling import is_labelled
from creditloom.schemas import APPLICATION_COLUMNS
from creditloom.sources.tables import create_local_dataframe
from creditloom.validation import require_columns


def one_hot_encode(df: DataFrame, column: str, vocabulary: Vocabulary) -> DataFrame:
    """Add a 0/1 column per known category. Null and unseen categories are encoded as all zeros."""
    require_columns(df, [column])
    features = vocabulary.features(column)
    return df.withColumns(
        {
            name: F.col(column).eqNullSafe(category).cast("int")
            for name, category in features.items()
        }
    )


def select_features(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ("uid",)
) -> DataFrame:
    """Select ``passthrough_cols`` followed by ``features``, in order. Raises an error if a column is missing."""
    require_columns(df, [*passthrough_cols, *features])
    return df.select(*passthrough_cols, *features)


def build_feature_array(
    df: DataFrame, features: Sequence[str], fill: float | None = 0.0
) -> Column:
    """Assemble the named feature columns into an array of doubles, replacing nulls with ``fill``."""
    require_columns(df, features)
    fill_sql = "NULL" if fill is None else f"double('{float(fill)}')"
    elements_sql = ", ".join(
        f"coalesce(double({quoted(name)}), {fill_sql})" for name in features
    )
    # The lambda disables whole-stage codegen, whose single generated method would be too large to compile.
    # The array elements stay outside the lambda, since expressions inside one are interpreted.
    return F.expr(
        f"IF(exists(array(true), always -> always), array({elements_sql}), array_repeat(0D, 0))"
    )


def unpack_features(
    df: DataFrame, array_col: str, features: Sequence[str]
) -> DataFrame:
    """Add one column per feature from a ``build_feature_array`` column. A null array gives all nulls."""
    return df.selectExpr(
        "*",
        *(
            f"{quoted(array_col)}[{i}] AS {quoted(name)}"
            for i, name in enumerate(features)
        ),
    )


def build_model_matrix(
    df: DataFrame, features: Sequence[str], fill: float | None = 0.0
) -> DataFrame:
    """The labelled applications of a feature table, each with its ``feature_array`` as ``features``."""
    require_columns(df, APPLICATION_COLUMNS)
    feature_array = build_feature_array(df, features, fill)
    return df.filter(is_labelled()).select(
        *APPLICATION_COLUMNS, feature_array.alias("features")
    )


def get_name_at_position(position: Column, names: Sequence[str]) -> Column:
    """Look up the name at a zero-based position, to label results that were grouped by position."""
    return F.get(F.from_json(F.lit(json.dumps(list(names))), "array<string>"), position)


def build_feature_name_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return each ``feature`` with its zero-based ``position``, so reports can list features that have no data."""
    return create_local_dataframe(
        spark, enumerate(names), "position int, feature string"
    )
