"""Batch scoring: apply a saved model to delivered files and write a predictions file."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from creditloom.concurrency import run_concurrently
from creditloom.jobs.intake import Intake, take_in
from creditloom.jobs.shapes import build_observed_features
from creditloom.ml.calibration import Calibration
from creditloom.ml.risk_model import RiskModel
from creditloom.ml.shapley import EXPLANATION_COLUMNS, explain
from creditloom.operators.features import build_scoring_feature_table
from creditloom.schemas import SCORE_COLUMNS
from creditloom.sources.deliveries import Delivery
from creditloom.sources.scratch import scratch_scope
from creditloom.sources.sinks import write_predictions, write_table, write_tables
from creditloom.sources.tables import CreditRecords
from creditloom.sources.versions import new_version

_log = logging.getLogger(__name__)


@scratch_scope()
def score_delivery(
    delivery: Delivery,
    model_path: str,
    output_path: str,
    as_of: date,
    strict: bool = False,
    calibration_path: str | None = None,
    reasons: int | None = None,
) -> DataFrame:
    """Score every distinct application in a delivery and return the scores.

    Training-time account cleaning is not applied. Writes ``predictions`` (CSV), ``scores``, the per-step
    ``shapes`` and the rejected files and records (Parquet) to a new version under ``output_path``.
    Strict mode fails on any reject before writing output. All errors propagate to the caller.

    If ``calibration_path`` is set, ``scores`` also includes ``calibrated_probability``. If ``reasons`` is set,
    it includes every feature's contribution and the top ``reasons`` features that increase the risk most.
    """
    spark = delivery.flag_files.sparkSession
    calibration = (
        Calibration.load(spark, calibration_path) if calibration_path else None
    )
    model, intake = run_concurrently(
        spark,
        lambda: RiskModel.load(spark, model_path),
        lambda: take_in(delivery, as_of, strict),
    )
    return score_parsed_batch(intake, model, output_path, as_of, calibration, reasons)


def score_parsed_batch(
    intake: Intake,
    model: RiskModel,
    output_path: str,
    as_of: date,
    calibration: Calibration | None = None,
    reasons: int | None = None,
) -> DataFrame:
    """Score a delivery that has already been parsed. See ``score_delivery`` for the outputs."""
    spark = intake.records.applications.sparkSession
    features = build_observed_features(intake, as_of, model.feature_set, training=False)
    if reasons is None:
        scores = model.score(features.table).select(*SCORE_COLUMNS)
    else:
        scores = explain(model, features.table, reasons).select(
            *SCORE_COLUMNS, *EXPLANATION_COLUMNS
        )
    if calibration:
        scores = calibration.apply(scores)

    with new_version(spark, output_path) as version_dir:
        written_tables = write_tables({"scores": scores, **intake.rejects}, version_dir)
        write_table(features.shapes(len(model.features)), f"{version_dir}/shapes")
        write_predictions(written_tables["scores"], f"{version_dir}/predictions")
    _log.info("Published predictions in %s", version_dir)
    return written_tables["scores"]


@scratch_scope()
def score_records(
    records: CreditRecords, model_path: str, output_path: str, as_of: date
) -> DataFrame:
    """Score stored applications with a saved model, publish ``scores`` and ``predictions``, and return the scores."""
    spark = records.applications.sparkSession
    model = RiskModel.load(spark, model_path)
    scores = model.score(
        build_scoring_feature_table(records, as_of, model.feature_set)
    ).select(*SCORE_COLUMNS)
    with new_version(spark, output_path) as version_dir:
        written_scores = write_table(scores, f"{version_dir}/scores")
        write_predictions(written_scores, f"{version_dir}/predictions")
    return written_scores
