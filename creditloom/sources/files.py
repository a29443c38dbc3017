"""File tables: one row per delivered file, with its full text in ``body``.

The CSV and JSON readers convert a file table into *parsed rows*: the file's other columns, its ``status``,
``is_record`` and the record's fields. An accepted file produces one row per record, and a rejected file
produces a single row with ``is_record`` false. A single pass therefore yields both records and rejects.

A file table may have a ``fault`` column giving the reason a file has no body.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.validation import fail_on_rejects

STATUS_OK = "ok"


def read_nonempty_files(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read each non-empty file at a path, directory or glob into one row, with its URI as ``file_id``.

    The body is null if the file is not valid UTF-8. ``file_filter`` is a predicate on ``_metadata``.
    """
    scan = _scan_binary_files(spark, path)
    filtered = scan if file_filter is None else scan.filter(file_filter)
    return filtered.selectExpr(
        "_metadata.file_path AS file_id", "try_validate_utf8(string(content)) AS body"
    )


def get_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the size in ``bytes`` of each non-empty file without opening it. Raise if the path has no files."""
    scan = _scan_binary_files(spark, path)
    if not len(scan._jdf.inputFiles()):
        raise FileNotFoundError(f"There is no file at {path}")
    return scan.selectExpr("_metadata.file_path AS file_id", "length AS bytes")


def read_files(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Return the result of ``read_nonempty_files`` plus a row for each empty file."""
    scan = _scan_binary_files(spark, path)
    files = read_nonempty_files(spark, path, file_filter)

    # Spark lists zero-byte files but returns no rows for them, which would hide a failed transfer.
    def normalize_uri(col_name: str):
        return F.regexp_replace(col_name, ":///", ":/").alias("file_id")

    # Keep the paths in the JVM, where the file index already holds them.
    jvm_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        jvm_paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    listed_files = DataFrame(paths_jdf, spark).select(normalize_uri("value"))
    empty_files = listed_files.join(
        scan.select(normalize_uri("_metadata.file_path")), "file_id", "left_anti"
    )
    return files.unionByName(empty_files.withColumn("body", F.lit("")))


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def missing_body_status(files: DataFrame) -> Column:
    """Return the status for a file with no body: its ``fault`` if set, otherwise ``unreadable``."""
    return F.coalesce(
        *(name for name in files.columns if name == "fault"), F.lit("unreadable")
    )


def repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless the scan already has at least two partitions per core.

    File text compresses so well that one Parquet row group can hold a gigabyte of it, leaving adjacent
    splits empty. Streams are always repartitioned because their micro-batches are usually small.
    """
    if files.isStreaming:
        return files.repartition("file_id")
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(num_cores, "file_id")
        if files.rdd.getNumPartitions() < 2 * num_cores
        else files
    )


@dataclass(frozen=True)
class Ingested:
    """Ingestion result: ``records`` from accepted files, and ``rejected_files`` with ``file_id`` and ``reason``."""

    records: DataFrame
    rejected_files: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame, strict: bool = False) -> "Ingested":
        """Split parsed rows into records and rejected files. In strict mode, raise if any file was rejected."""
        rejected = parsed.filter("NOT is_record").selectExpr(
            "file_id", "status AS reason"
        )
        if strict:
            fail_on_rejects(rejected, "files")
        return cls(parsed.filter("is_record").drop("status", "is_record"), rejected)
