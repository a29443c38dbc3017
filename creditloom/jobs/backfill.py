"""Account feature snapshots partitioned by reporting date. Each partition can be backfilled independently."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.portfolio import build_account_snapshots
from creditloom.sources.filesystem import (
    list_names,
    make_directory,
    read_text,
    write_text,
)
from creditloom.sources.versions import (
    resolve_current_version,
    new_version,
    iter_versions_newest_first,
)

_SCHEMA_FILE = "schema.txt"


def backfill(
    accounts: DataFrame, output_path: str, reporting_dates: Sequence[date]
) -> None:
    """Publish the output of ``build_account_snapshots`` partitioned by date, leaving other partitions untouched."""
    spark = accounts.sparkSession
    features_df = build_account_snapshots(accounts, reporting_dates)
    with new_version(spark, output_path) as version_dir:
        features_df.write.partitionBy("as_of").parquet(f"{version_dir}/features")
        write_text(spark, f"{version_dir}/{_SCHEMA_FILE}", features_df.schema.toDDL())
        # Create a partition even for dates with no rows, so that it supersedes data from earlier runs.
        for reporting_date in reporting_dates:
            make_directory(spark, f"{version_dir}/features/as_of={reporting_date}")


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each reporting date partition under ``path``."""
    schema = read_text(spark, f"{resolve_current_version(spark, path)}/{_SCHEMA_FILE}")
    version_dfs, seen_partitions = [], set()
    for version_dir in iter_versions_newest_first(spark, path):
        base_path = f"{version_dir}/features"
        partitions = {
            name for name in list_names(spark, base_path) if name.startswith("as_of=")
        } - seen_partitions
        if partitions:
            reader = spark.read.schema(schema).option("basePath", base_path)
            version_dfs.append(
                reader.parquet(*(f"{base_path}/{name}" for name in sorted(partitions)))
            )
        seen_partitions |= partitions
    features_df = reduce(DataFrame.unionByName, version_dfs)
    return features_df.select("uid", "as_of", *features_df.drop("uid", "as_of").columns)
