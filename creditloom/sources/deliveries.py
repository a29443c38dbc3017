"""Load, parse and audit deliveries of application CSV files and account and enquiry JSON files."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.sources.csv_files import (
    audit_application_files,
    parse_application_files,
)
from creditloom.sources.files import repartition_for_parsing
from creditloom.sources.json_files import audit_json_files, parse_json_files
from creditloom.sources.large_files import read_application_files, read_json_files
from creditloom.sources.tables import read_table

FILE_TABLES = ("flag_files", "account_files", "enquiry_files")


def read_file_table(
    spark: SparkSession, data_dir: str, name: str, data_set: str | None = None
) -> DataFrame:
    """Read a stored file table, optionally filtered by ``data_set``."""
    files = read_table(spark, data_dir, name)
    return repartition_for_parsing(
        files if data_set is None else files.filter(F.col("data_set") == data_set)
    )


def union_by_source(tables: dict[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending a ``source_table`` column with each table's name."""
    labelled = (
        df.select(F.lit(name).alias("source_table"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


@dataclass(frozen=True)
class Delivery:
    """The three file tables of a delivery, each with at least ``file_id`` and ``body`` columns."""

    flag_files: DataFrame
    account_files: DataFrame
    enquiry_files: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, data_set: str | None = None
    ) -> "Delivery":
        """Load a delivery from the stored file tables, optionally filtered to ``train`` or ``test``."""
        return cls(
            *(read_file_table(spark, data_dir, name, data_set) for name in FILE_TABLES)
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        applications_path: str,
        accounts_path: str,
        enquiries_path: str,
        strict_quotes: bool = False,
    ) -> "Delivery":
        """Load a delivery from raw CSV and JSON files of any size. Each path may be a file, directory or glob."""
        json_tables = (
            read_json_files(spark, path) for path in (accounts_path, enquiries_path)
        )
        return cls(
            read_application_files(spark, applications_path, strict_quotes),
            *json_tables,
        )

    def parse(self) -> dict[str, DataFrame]:
        """Return the parsed rows of each file table, keyed by table name."""
        return {
            "flag_files": parse_application_files(self.flag_files),
            "account_files": parse_json_files(
                self.account_files, schemas.ACCOUNTS_SCHEMA
            ),
            "enquiry_files": parse_json_files(
                self.enquiry_files, schemas.ENQUIRIES_SCHEMA
            ),
        }

    def audit(self) -> DataFrame:
        """Return one row per file, even if chunked, with its ``status`` and, if accepted, its ``records`` count."""
        audits = union_by_source(
            {
                "flag_files": audit_application_files(self.flag_files),
                "account_files": audit_json_files(self.account_files),
                "enquiry_files": audit_json_files(self.enquiry_files),
            }
        )
        file_columns = audits.drop("records", "inner_lists", "empty_lists").columns
        return audits.groupBy(*file_columns).agg(F.sum("records").alias("records"))

    def batch_completeness(self) -> DataFrame:
        """Report, per ``batch_id``, how many files yielded records and when all three file types became available."""
        usable_conditions = [
            (F.col("source_table") == name) & (F.col("records") > 0)
            for name in FILE_TABLES
        ]
        counts = [F.count_if(condition) for condition in usable_conditions]
        first_arrivals = [
            F.min(F.when(condition, F.col("received_at")))
            for condition in usable_conditions
        ]
        is_complete = F.least(*counts) > 0
        return (
            self.audit()
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("files_received"),
                *(
                    count.alias(f"usable_{name}")
                    for name, count in zip(FILE_TABLES, counts)
                ),
                is_complete.alias("is_complete"),
                F.when(is_complete, F.greatest(*first_arrivals)).alias("ready_at"),
            )
        )
