"""Build category vocabularies from records and validate deliveries against them."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.categories import FEATURE_PREFIXES, Vocabulary
from creditloom.functions.names import sanitize_name_expr
from creditloom.operators.dedup import distinct_rows
from creditloom.operators.ordered import running_totals
from creditloom.schemas import APPLICATION_KEY
from creditloom.sources.tables import CreditRecords

# Each category becomes a column, so a vocabulary beyond this size is most likely a data error.
DEFAULT_MAX_CATEGORIES = 2_000


def compute_category_frequencies(records: CreditRecords) -> DataFrame:
    """Count ``rows`` per categorical ``column_name`` and non-null ``category``."""
    tables = (records.applications, records.accounts, records.enquiries)
    category_dfs = (
        df.select(F.lit(column).alias("column_name"), F.col(column).alias("category"))
        for column, df in zip(FEATURE_PREFIXES, tables)
    )
    combined_df = reduce(DataFrame.unionByName, category_dfs).filter(
        "category IS NOT NULL"
    )
    return combined_df.groupBy("column_name", "category").agg(
        F.count("*").alias("rows")
    )


def build_category_vocabulary(records: CreditRecords, min_rows: int = 1) -> DataFrame:
    """Return each category with its position in code point order and its generated feature name.

    ``collides`` flags categories whose feature names match case-insensitively. Categories with fewer
    than ``min_rows`` rows are excluded.
    """
    categories_df = (
        compute_category_frequencies(records)
        .filter(F.col("rows") >= min_rows)
        .withColumn("entry", F.lit(1))
    )
    prefix_map = F.map_from_arrays(
        F.lit(list(FEATURE_PREFIXES)), F.lit(list(FEATURE_PREFIXES.values()))
    )
    vocabulary_df = running_totals(
        categories_df, ["category"], ["entry"], by=["column_name"]
    ).select(
        "column_name",
        "category",
        F.expr("int(entry_before + 1) AS category_position"),
        sanitize_name_expr(
            F.concat(prefix_map[F.col("column_name")], "category")
        ).alias("feature_name"),
    )
    return vocabulary_df.withColumn(
        "collides", F.count("*").over(Window.partitionBy(F.lower("feature_name"))) > 1
    )


def to_vocabulary(
    vocabulary_df: DataFrame, max_categories: int = DEFAULT_MAX_CATEGORIES
) -> Vocabulary:
    """Collect the output of ``build_category_vocabulary``. Raises above ``max_categories`` rather than truncating."""
    rows = (
        vocabulary_df.orderBy("category_position")
        .select("column_name", "category")
        .take(max_categories + 1)
    )
    if len(rows) > max_categories:
        raise ValueError(
            f"More than {max_categories} categories; allow more, or raise min_rows to leave out rare ones"
        )
    return Vocabulary(
        **{
            column: tuple(row.category for row in rows if row.column_name == column)
            for column in FEATURE_PREFIXES
        }
    )


def compare_vocabularies(
    training_vocabulary_df: DataFrame, records: CreditRecords
) -> DataFrame:
    """Compare the categories in a delivery's deduplicated records with the training vocabulary.

    ``status`` is ``matched``, ``absent`` from the delivery (its feature column will be all zeros) or
    ``unseen`` in training (its records will not contribute to any category count).
    """
    tables = (
        records.applications.select(*APPLICATION_KEY),
        records.accounts,
        records.enquiries,
    )
    counts_df = compute_category_frequencies(CreditRecords(*map(distinct_rows, tables)))
    known_df = training_vocabulary_df.selectExpr(
        "column_name", "category", "true AS known"
    )
    status = (
        F.when(F.isnull("rows"), "absent")
        .when(F.col("known"), "matched")
        .otherwise("unseen")
    )
    return known_df.join(counts_df, ["column_name", "category"], "full").select(
        "column_name",
        "category",
        status.alias("status"),
        F.zeroifnull("rows").alias("delivered_rows"),
    )
