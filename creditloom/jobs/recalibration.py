"""Checking a saved model against newly labelled applications, and calibrating it to them."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.jobs.intake import Intake
from creditloom.ml.calibration import Calibration
from creditloom.ml.risk_model import RiskModel
from creditloom.operators.features import feature_table
from creditloom.operators.metrics import roc_auc
from creditloom.operators.sampling import is_labelled
from creditloom.schemas import APPLICATION_COLUMNS
from creditloom.sources.filesystem import write_json
from creditloom.sources.scratch import scratch_scope, scratch_table
from creditloom.sources.sinks import write_tables
from creditloom.sources.versions import new_version

_log = logging.getLogger(__name__)


@scratch_scope()
def recalibrate(
    intake: Intake, model: RiskModel, output_path: str, as_of: date
) -> DataFrame:
    """Return each distinct labelled application with its score, ``calibrated_probability`` and the overall ``auc``.

    Features are built the same way as for scoring, and the model is not refitted. Writes the ``Calibration``,
    the ``scores``, a summary and the rejected files and records to a new version under ``output_path``. If no
    application is labelled, the result is empty and any previous calibration remains current.
    """
    labelled_df = feature_table(intake.records, as_of, model.feature_set).filter(
        is_labelled()
    )
    scores = scratch_table(
        model.score(labelled_df).select(*APPLICATION_COLUMNS, "probability_1"), "scores"
    )
    if scores.isEmpty():
        _log.warning("There is no labelled application to calibrate on")
        return scores.limit(0).selectExpr(
            "*", "double(NULL) AS calibrated_probability", "double(NULL) AS auc"
        )

    spark = scores.sparkSession
    calibration, metrics = run_concurrently(
        spark,
        lambda: Calibration.fit(scores),
        lambda: roc_auc(scores, "probability_1").first(),
    )
    calibrated_df = calibration.apply(scores).withColumn(
        "auc", F.lit(metrics.auc).cast("double")
    )
    with new_version(spark, output_path) as version_dir:
        calibration.write_into(version_dir)
        written_tables = write_tables(
            {"scores": calibrated_df, **intake.rejects}, version_dir
        )
        write_json(
            spark,
            f"{version_dir}/summary.json",
            {**metrics.asDict(), "as_of": str(as_of)},
        )
    _log.info(
        "Published a calibration for a model with ROC AUC %s in %s",
        metrics.auc,
        version_dir,
    )
    return written_tables["scores"]
