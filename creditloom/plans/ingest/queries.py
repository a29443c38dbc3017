"""Ingest delivered files and merge them into data stores."""

from pyspark.sql import DataFrame, SparkSession

from creditloom import schemas
from creditloom.concurrency import map_concurrently
from creditloom.operators.encoding import build_feature_array
from creditloom.plans import REPORTING_DATE
from creditloom.sources.deliveries import Delivery, read_file_table, union_by_source
from creditloom.sources.json_files import (
    audit_json_files,
    profile_fields,
    ingest_json_files,
)
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_table

_JSON_TABLES = {
    "account_files": schemas.ACCOUNTS_SCHEMA,
    "enquiry_files": schemas.ENQUIRIES_SCHEMA,
}


def account_json_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per loan account in the accepted JSON files."""
    ingested = ingest_json_files(
        read_file_table(spark, data_dir, "account_files"),
        schemas.ACCOUNTS_SCHEMA,
        strict,
    )
    return ingested.records.select("file_id", *schemas.ACCOUNT_COLUMNS)


def enquiry_json_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per credit enquiry in the accepted JSON files."""
    ingested = ingest_json_files(
        read_file_table(spark, data_dir, "enquiry_files"),
        schemas.ENQUIRIES_SCHEMA,
        strict,
    )
    return ingested.records.select("file_id", *schemas.ENQUIRY_COLUMNS)


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of every JSON file so that none is silently dropped."""
    audits = {
        name: audit_json_files(read_file_table(spark, data_dir, name))
        for name in _JSON_TABLES
    }
    return union_by_source(audits).select(
        "source_table", "file_id", "status", "inner_lists", "empty_lists", "records"
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile present, missing and unexpected fields in raw records, before parsing nulls or drops any of them."""

    def profile_table(name: str) -> DataFrame:
        return profile_fields(
            read_file_table(spark, data_dir, name), _JSON_TABLES[name].names
        )

    return union_by_source(
        dict(zip(_JSON_TABLES, map_concurrently(spark, profile_table, _JSON_TABLES)))
    )


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches have all three valid inputs and when each became complete."""
    return Delivery.from_tables(spark, data_dir).batch_completeness()
