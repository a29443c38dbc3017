"""Writers for output tables and predictions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creditloom.concurrency import map_concurrently

# Maps prediction columns to the CSV header names that downstream consumers expect.
PREDICTION_HEADER = {
    "probability_0": "0 Probability",
    "probability_1": "1 Probability",
    "uid": "uids",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently with ``write_table``, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written))


def write_predictions(scores: DataFrame, path: str) -> None:
    """Write predictions to a new directory of CSV files with headers, preserving whitespace around uids."""
    scores.select(*PREDICTION_HEADER).toDF(*PREDICTION_HEADER.values()).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
