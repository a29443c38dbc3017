"""Recommended Spark session configuration for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, and codegen exceeds it for rows of a hundred columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One feature plan generates about as many classes as the default cache holds, so none would be reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each file table row holds a whole file, so the default batch of 4,096 rows can exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Required for Spark to use a bucketed table's existing sort order instead of re-sorting for a join.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder preconfigured with ``RECOMMENDED_SETTINGS``, which the caller can extend."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
