"""Each query runs a stream over all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.ml.families import BoostedTrees
from creditloom.plans import REPORTING_DATE
from creditloom.plans.models.queries import SCORING_MODEL_CONFIG, fit_scoring_model
from creditloom.schemas import ACCOUNT_COLUMNS
from creditloom.sources.scratch import create_scoped_temp_dir
from creditloom.sources.tables import read_table, read_table_stream
from creditloom.streaming import ingest, rollups, scoring


def stream_account_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming JSON files and return the distinct accounts, with the rejection reason if any."""
    path = create_scoped_temp_dir(spark, "account-ingest")
    ingest.ingest_accounts(
        read_table_stream(spark, data_dir, "account_files"), path
    ).awaitTermination()
    records = ingest.read_ingested(spark, path, ingest.ACCEPTED, ingest.REJECTED_RECORD)
    return records.select(*ACCOUNT_COLUMNS, "reason")


def stream_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running delinquency summary for each borrower."""
    path = create_scoped_temp_dir(spark, "payment-summary")
    rollups.track_payments(
        read_table_stream(spark, data_dir, "accounts"), path
    ).awaitTermination()
    return rollups.get_payment_summary_table(spark, path).read()


def stream_monthly_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit demand by calendar month and enquiry type, including late-arriving enquiries."""
    path = create_scoped_temp_dir(spark, "monthly-demand")
    rollups.track_monthly_demand(
        read_table_stream(spark, data_dir, "enquiries"), path, REPORTING_DATE
    ).awaitTermination()
    return rollups.get_monthly_demand_table(spark, path).read()


def stream_scoring(
    spark: SparkSession, data_dir: str, setting: BoostedTrees = SCORING_MODEL_CONFIG
) -> DataFrame:
    """Score each incoming application using the stored credit histories and the saved boosted-tree model."""
    model_path = fit_scoring_model(spark, data_dir, setting).save(
        spark, create_scoped_temp_dir(spark, "model")
    )
    applications = read_table_stream(spark, data_dir, "flags")
    path = create_scoped_temp_dir(spark, "live-scores")
    accounts = read_table(spark, data_dir, "accounts")
    enquiries = read_table(spark, data_dir, "enquiries")
    scoring.score_applications(
        applications, accounts, enquiries, model_path, path, REPORTING_DATE
    ).awaitTermination()
    return scoring.read_scores(spark, path)
