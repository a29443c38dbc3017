"""Streaming ingestion of JSON files into a validated, deduplicated account table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.operators.quarantine import account_rejection_reason
from creditloom.schemas import ACCOUNT_COLUMNS, ACCOUNTS_SCHEMA
from creditloom.sources.files import repartition_for_parsing
from creditloom.sources.json_files import parse_json_files
from creditloom.streaming.runtime import (
    append_to_folder,
    deduplicate_stream,
    get_table_path,
)

ACCEPTED = "accepted"
REJECTED_RECORD = "rejected_record"
REJECTED_FILE = "rejected_file"


def ingest_accounts(
    files: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Append new records and rejects to a single table partitioned by ``outcome``.

    Accepted records, rejected records and rejected files are written in one commit, so they stay
    consistent. An invalid file or record never fails the stream.
    """
    parsed_df = parse_json_files(
        repartition_for_parsing(files), ACCOUNTS_SCHEMA
    ).selectExpr(
        *ACCOUNT_COLUMNS,
        "IF(is_record, NULL, string(file_id)) AS file_id",
        "IF(is_record, NULL, status) AS reason",
    )
    outcome = (
        F.when(F.isnotnull("file_id"), REJECTED_FILE)
        .when(F.isnotnull("reason"), REJECTED_RECORD)
        .otherwise(ACCEPTED)
    )
    validated_df = deduplicate_stream(parsed_df).withColumn(
        "reason", F.coalesce("reason", account_rejection_reason())
    )
    return append_to_folder(
        validated_df.withColumn("outcome", outcome), output_path, every, "outcome"
    )


def read_ingested(spark: SparkSession, output_path: str, *outcomes: str) -> DataFrame:
    """Read the committed rows with any of the given outcomes. ``file_id`` is set for rejected files only."""
    schema = f"{ACCOUNTS_SCHEMA.toDDL()}, file_id string, reason string, outcome string"
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(output_path))
        .filter(F.col("outcome").isin(*outcomes))
    )
