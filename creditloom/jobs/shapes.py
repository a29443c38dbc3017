"""Build a run's feature table and record the shape of each intermediate table to show where records are dropped.

Calling ``count`` on each intermediate table would recompute it, so counts are collected during the run's writes
with ``DataFrame.observe``. Each is observed in a write's final stage, where Spark counts a retried task only once.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.jobs.intake import Intake
from creditloom.operators.cleaning import clean_training_accounts
from creditloom.operators.dedup import distinct_rows
from creditloom.operators.features import (
    FeatureSet,
    join_applicant_history,
    build_history_with_counts,
    unpack_profiles,
)
from creditloom.operators.sampling import is_labelled
from creditloom.operators.skew import compute_aggregation_task_count
from creditloom.schemas import APPLICATION_KEY
from creditloom.sources.buckets import default_buckets, write_bucketed
from creditloom.sources.scratch import (
    create_scoped_temp_dir,
    scratch_scope,
    scratch_table,
)
from creditloom.sources.sinks import write_table
from creditloom.sources.tables import create_local_dataframe
from creditloom.sources.versions import new_version


@dataclass(frozen=True)
class ObservedFeatures:
    """A feature ``table`` whose row counts are observed on write, plus the shapes of its upstream steps."""

    table: DataFrame
    earlier_steps: dict[str, tuple[int, int]]
    observation: Observation

    def shapes(self, num_model_features: int) -> DataFrame:
        """Return the ``row_count`` and ``column_count`` of each ``step``. Blocks until ``table`` has been written."""
        counts = self.observation.get
        step_shapes = self.earlier_steps | {
            "flags_distinct": (
                counts["applications"],
                self.earlier_steps["flags_read"][1],
            ),
            "application_features": (counts["applications"], len(self.table.columns)),
            "model_input": (counts["model_input"], num_model_features),
        }
        rows = [(step, *shape) for step, shape in step_shapes.items()]
        return create_local_dataframe(
            self.table.sparkSession,
            rows,
            "step string, row_count bigint, column_count int",
        )


def build_observed_features(
    intake: Intake, as_of: date, feature_set: FeatureSet, training: bool
) -> ObservedFeatures:
    """Build the same table as ``training_feature_table`` or ``build_scoring_feature_table``, with per-step shapes."""
    records, spark = intake.records, intake.records.accounts.sparkSession
    if training:
        # Cleaning computes its quartiles on the deduplicated accounts, so deduplicating here adds no extra shuffle.
        deduped_df, dedup_observation = _observe_metrics(
            distinct_rows(records.accounts), rows=F.count("*")
        )
        records = replace(
            records,
            accounts=clean_training_accounts(
                scratch_table(deduped_df, "accounts"), distinct=True
            ),
        )
    else:
        records = replace(
            records, applications=records.applications.select(*APPLICATION_KEY)
        )

    num_tasks = compute_aggregation_task_count(records.accounts, records.enquiries)
    applicants_df = build_history_with_counts(
        records.accounts, records.enquiries, as_of, feature_set, num_tasks
    )
    count_fields = applicants_df.schema["counts"].dataType.names
    applicants_df, totals = _observe_metrics(
        applicants_df,
        **{name: F.zeroifnull(F.sum(f"counts.{name}")) for name in count_fields},
    )
    with_history_df = applicants_df.filter("counts.history = 1").drop("counts")
    path = f"{create_scoped_temp_dir(spark, 'history')}/rows"
    history_df, *null_key_counts = run_concurrently(
        spark,
        lambda: write_bucketed(
            with_history_df, path, "uid", default_buckets(spark, num_tasks)
        ),
        lambda: _count_null_keys(records.accounts),
        lambda: _count_null_keys(records.enquiries),
    )

    counts = totals.get
    column_counts = {
        name: len(df.columns) for name, df in records.by_table_name().items()
    }
    account_count = counts["accounts"] + null_key_counts[0]
    step_shapes = {
        **{
            f"{name}_read": (row_count, column_counts[name])
            for name, row_count in zip(column_counts, intake.records_read)
        },
        "accounts_distinct": (
            dedup_observation.get["rows"] if training else account_count,
            column_counts["accounts"],
        ),
        "enquiries_distinct": (
            counts["enquiries"] + null_key_counts[1],
            column_counts["enquiries"],
        ),
        "accounts_kept": (account_count, column_counts["accounts"]),
        "account_features": (
            counts["account_profile"],
            1 + len(feature_set.account_measures()),
        ),
        "enquiry_features": (
            counts["enquiry_profile"],
            1 + len(feature_set.enquiry_measures()),
        ),
        "history": (counts["history"], len(unpack_profiles(history_df).columns)),
    }
    features_df = unpack_profiles(
        join_applicant_history(records.applications.distinct(), history_df, feature_set)
    )
    model_input_count = F.count_if(is_labelled()) if training else F.count("*")
    features_df, observation = _observe_metrics(
        features_df, applications=F.count("*"), model_input=model_input_count
    )
    return ObservedFeatures(features_df, step_shapes, observation)


@scratch_scope()
def publish_features(
    intake: Intake,
    output_path: str,
    as_of: date,
    feature_set: FeatureSet,
    training: bool,
) -> DataFrame:
    """Publish a delivery's ``features`` and ``shapes`` tables and return the shapes. No model is required."""
    observed_features = build_observed_features(intake, as_of, feature_set, training)
    with new_version(observed_features.table.sparkSession, output_path) as version_dir:
        write_table(observed_features.table, f"{version_dir}/features")
        return write_table(
            observed_features.shapes(len(feature_set.names())), f"{version_dir}/shapes"
        )


def _observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _count_null_keys(df: DataFrame) -> int:
    """Count distinct rows with a null ``uid``, which no write observes. Parquet statistics prune null-free row groups."""
    return distinct_rows(df.filter("uid IS NULL")).count()
