"""Checks for record consistency, feature drift and training-serving skew."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.operators.cleaning import clean_training_accounts
from creditloom.operators.divergence import NULL_BIN, compare_binned_distributions
from creditloom.operators.encoding import build_feature_array, build_feature_name_table
from creditloom.operators.features import (
    STANDARD_FEATURES,
    FeatureSet,
    build_applicant_history,
    join_applicant_history,
)
from creditloom.schemas import APPLICATION_COLUMNS
from creditloom.sources.tables import CreditRecords
from creditloom.validation import require_columns


def find_application_conflicts(applications: DataFrame) -> DataFrame:
    """Return applicants with multiple distinct applications, flagging those with conflicting labels."""
    require_columns(applications, APPLICATION_COLUMNS)
    return (
        applications.filter("uid IS NOT NULL")
        .distinct()
        .groupBy("uid")
        .agg(
            F.expr("count(*) AS applications"),
            F.expr("count(DISTINCT name_contract_type) AS contract_types"),
            F.expr("bool_or(target <=> 0) AND bool_or(target <=> 1) AS label_conflict"),
        )
        .filter("applications > 1")
    )


def compute_history_coverage(records: CreditRecords) -> DataFrame:
    """Count the distinct ``uid`` values and defaulters present in each combination of the three tables."""
    flags = ("has_application", "has_accounts", "has_enquiries")
    source_dfs = [
        records.applications.selectExpr(
            "uid", "0 AS source", "target <=> 1 AS defaulted"
        ),
        records.accounts.selectExpr("uid", "1 AS source", "false AS defaulted"),
        records.enquiries.selectExpr("uid", "2 AS source", "false AS defaulted"),
    ]
    uid_flags_df = (
        reduce(DataFrame.unionByName, source_dfs)
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(
            *(
                F.expr(f"bool_or(source = {source}) AS {flag}")
                for source, flag in enumerate(flags)
            ),
            F.expr("bool_or(defaulted) AS defaulted"),
        )
    )
    return uid_flags_df.groupBy(*flags).agg(
        F.expr("count(*) AS uid_count"),
        F.expr("count_if(defaulted) AS defaulted_count"),
    )


def compute_feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_names: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two feature tables, and its null rates.

    Bin edges are exact quantiles (deciles by default) of the baseline values, compared at six decimals.
    Nulls get a separate bin. The null rates are ``stored_null_share`` for the baseline table and
    ``delivered_null_share`` for the current one. If a table is empty, its null rate and the PSI are null.
    """

    def tag_features(df: DataFrame, is_baseline: bool) -> DataFrame:
        return df.select(
            F.lit(is_baseline).alias("is_base"),
            build_feature_array(df, feature_names, fill=None).alias("features"),
        )

    binned_df = compare_binned_distributions(
        tag_features(baseline_df, True).unionByName(tag_features(current_df, False)),
        num_bins,
    )
    drift_df = binned_df.groupBy("position").agg(
        F.expr("sum(divergence) AS psi"),
        F.expr(f"sum(base_share * int(bin = {NULL_BIN})) AS stored_null_share"),
        F.expr(f"sum(other_share * int(bin = {NULL_BIN})) AS delivered_null_share"),
    )
    return (
        build_feature_name_table(baseline_df.sparkSession, feature_names)
        .join(drift_df, "position", "left")
        .drop("position")
    )


def compute_training_serving_skew(
    records: CreditRecords,
    as_of: date,
    feature_set: FeatureSet = STANDARD_FEATURES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Count, per feature, the applications whose value changes when accounts are cleaned for training.

    Scoring skips the cleaning step, so this measures the skew between training and serving inputs.
    """
    feature_names = feature_set.names()
    contract_type_cols = list(feature_set.vocabulary.features("name_contract_type"))

    def build_bureau_features(accounts: DataFrame, output_col: str) -> DataFrame:
        history = build_applicant_history(
            accounts, records.enquiries, as_of, feature_set
        )
        return history.select(
            "uid",
            build_feature_array(
                history, feature_names[len(contract_type_cols) :]
            ).alias(output_col),
        )

    uncleaned_df, cleaned_df = run_concurrently(
        records.accounts.sparkSession,
        lambda: build_bureau_features(records.accounts, "uncleaned"),
        lambda: build_bureau_features(
            clean_training_accounts(records.accounts), "cleaned"
        ),
    )
    histories_df = uncleaned_df.join(cleaned_df.hint("merge"), "uid", "left")
    joined_df = join_applicant_history(
        records.applications.distinct(), histories_df, feature_set
    )
    feature_arrays = (
        F.concat(
            build_feature_array(joined_df, contract_type_cols),
            F.coalesce(variant, F.array()),
        ).alias(variant)
        for variant in ("uncleaned", "cleaned")
    )
    value_pairs_df = joined_df.select(
        F.posexplode(F.arrays_zip(*feature_arrays)).alias("position", "pair")
    )
    skew_df = (
        value_pairs_df.select("position", "pair.*")
        .filter("uncleaned IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(F.abs(F.col("uncleaned") - F.col("cleaned")) > tolerance).alias(
                "changed"
            ),
            F.avg("uncleaned").alias("uncleaned_mean"),
            F.avg("cleaned").alias("cleaned_mean"),
        )
    )
    feature_names_df = build_feature_name_table(joined_df.sparkSession, feature_names)
    return (
        feature_names_df.join(skew_df, "position", "left")
        .drop("position")
        .fillna(0, ["compared", "changed"])
    )
