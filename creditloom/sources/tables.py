"""Readers for the Parquet tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom import schemas
from creditloom.validation import require_columns

# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30

# By default, a file stream skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class CreditRecords:
    """Loan applications and the applicants' credit-bureau records. May contain duplicate rows."""

    applications: DataFrame
    accounts: DataFrame
    enquiries: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by stored table name."""
        return {
            "flags": self.applications,
            "accounts": self.accounts,
            "enquiries": self.enquiries,
        }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema. Raise if a column is missing instead of filling it with nulls."""
    schema = schemas.TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, schema.names)
    return df.to(schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as model metrics. Uses Arrow, so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def read_records(spark: SparkSession, data_dir: str) -> CreditRecords:
    """Read the stored applications, accounts and enquiries."""
    return CreditRecords(
        *(
            read_table(spark, data_dir, name)
            for name in ("flags", "accounts", "enquiries")
        )
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stored table as a stream that picks up newly added files."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit
    )
    # A file stream requires a directory or glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
