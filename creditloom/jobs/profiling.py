"""Jobs that profile the input data and build category vocabularies before training."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import profiling
from creditloom.operators.vocabulary import build_category_vocabulary
from creditloom.sources.scratch import scratch_scope, scratch_table
from creditloom.sources.sinks import write_table, write_tables
from creditloom.sources.tables import CreditRecords
from creditloom.sources.versions import resolve_current_version, new_version


def get_amount_columns(records: CreditRecords) -> profiling.AmountColumns:
    """Return (DataFrame, column names) pairs for the monetary amount columns."""
    return [
        (records.accounts, ["loan_amount", "amount_overdue"]),
        (records.enquiries, ["enquiry_amt"]),
    ]


@scratch_scope()
def profile_inputs(records: CreditRecords, output_path: str) -> dict[str, DataFrame]:
    """Publish and return four reports: ``columns``, ``nulls``, ``histograms`` and ``boxplots``."""
    spark = records.applications.sparkSession
    tables = records.by_table_name()
    value_counts = scratch_table(profiling.compute_value_counts(tables), "value-counts")
    column_profiles = profiling.profile_columns(tables, value_counts)
    amount_cols = [name for _, names in get_amount_columns(records) for name in names]
    amount_counts = profiling.extract_amount_counts(tables, value_counts, amount_cols)
    reports = {
        "columns": column_profiles,
        "nulls": profiling.build_null_report(column_profiles),
        "histograms": profiling.compute_amount_histograms(amount_counts),
        "boxplots": profiling.compute_boxplot_stats(amount_counts),
    }
    with new_version(spark, output_path) as version_dir:
        return write_tables(reports, version_dir)


def publish_categories(
    records: CreditRecords, output_path: str, min_rows: int = 1
) -> None:
    """Build the category vocabulary from the records and publish it."""
    with new_version(records.applications.sparkSession, output_path) as version_dir:
        write_table(
            build_category_vocabulary(records, min_rows), f"{version_dir}/categories"
        )


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table written by ``publish_categories``. Convert it with ``to_vocabulary`` to build features."""
    return spark.read.parquet(f"{resolve_current_version(spark, path)}/categories")
