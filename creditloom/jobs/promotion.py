"""Retraining on newly labelled applications, and replacing the model in use only by a provably better one."""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from creditloom.concurrency import run_concurrently
from creditloom.jobs.intake import Intake
from creditloom.jobs.training import build_training_matrix
from creditloom.ml.families import BoostedTrees, ModelConfig
from creditloom.ml.fitting import fit_matrix, predict
from creditloom.ml.risk_model import RiskModel
from creditloom.operators.metrics import AucComparison, compare_aucs
from creditloom.schemas import APPLICATION_COLUMNS
from creditloom.sources.filesystem import write_json
from creditloom.sources.scratch import scratch_scope, scratch_table
from creditloom.sources.sinks import write_tables
from creditloom.sources.tables import CreditRecords
from creditloom.sources.versions import resolve_current_version, new_version

# Critical value for a one-sided z-test at the 5% significance level.
DEFAULT_Z_THRESHOLD = 1.645

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChallengerResult:
    """Both models' ``scores`` on the new examples, the holdout AUC ``comparison``, and the promotion decision."""

    scores: DataFrame
    comparison: AucComparison
    promoted: bool


@scratch_scope()
def challenge(
    stored: CreditRecords,
    intake: Intake,
    champion_path: str,
    output_path: str,
    as_of: date,
    setting: ModelConfig = BoostedTrees(),
    z: float = DEFAULT_Z_THRESHOLD,
    stored_matrix: DataFrame | None = None,
) -> ChallengerResult:
    """Fit a challenger on stored and new examples, and promote it if it improves ROC AUC by ``z`` standard errors.

    New examples are the labelled applications in ``intake`` whose applicants have no stored application. The
    models are compared on a holdout of these that neither was trained on. The challenger uses the champion's
    features. Pass ``stored_matrix`` to reuse a ``build_training_matrix`` result for ``stored`` with those features.

    The winning model is saved to a new version under ``output_path``, so ``RiskModel.load(output_path)`` always
    returns the current model. The same version holds the ``challenger``, the ``scores``, ``decision.json`` and
    the rejected input. The champion's files are never modified, even if both paths are the same.
    """
    spark = stored.applications.sparkSession
    champion_dir = resolve_current_version(spark, champion_path)
    champion = RiskModel.load(spark, champion_dir)

    def build_examples(records: CreditRecords) -> DataFrame:
        return build_training_matrix(
            records, as_of, champion.feature_set, champion.features
        )

    stored_df, incoming_df = run_concurrently(
        spark,
        lambda: build_examples(stored) if stored_matrix is None else stored_matrix,
        lambda: build_examples(intake.records),
    )
    new_df = scratch_table(
        incoming_df.join(
            stored.applications.select("uid").distinct(), "uid", "left_anti"
        ),
        "examples",
    )
    challenger = replace(
        champion,
        classifier=fit_matrix(
            setting, stored_df.unionByName(new_df.filter("NOT is_holdout"))
        ),
    )

    scores_df = new_df.withColumnRenamed("features", "inputs")
    for role, model in {"champion": champion, "challenger": challenger}.items():
        predictions_df = predict(
            model.classifier, scores_df.selectExpr("*", "inputs AS features")
        )
        scores_df = predictions_df.withColumnRenamed(
            "probability_1", f"{role}_probability"
        )
    scores_df = scores_df.select(
        *APPLICATION_COLUMNS,
        "is_holdout",
        "champion_probability",
        "challenger_probability",
    )

    with new_version(spark, output_path) as version_dir:
        challenger.save(spark, f"{version_dir}/challenger")
        scores_df = write_tables({"scores": scores_df, **intake.rejects}, version_dir)[
            "scores"
        ]
        comparison = compare_aucs(
            scores_df.filter("is_holdout"),
            "champion_probability",
            "challenger_probability",
        )
        promoted = comparison.second_leads(z)
        (challenger if promoted else champion).write_into(spark, version_dir)
        decision = {
            "current": "challenger" if promoted else "champion",
            "champion": champion_dir,
            **dict(
                zip(("champion_auc", "challenger_auc", "standard_error"), comparison)
            ),
            "z": z,
            "as_of": str(as_of),
        }
        write_json(spark, f"{version_dir}/decision.json", decision)
    _log.info("Published %s in %s", decision, version_dir)
    return ChallengerResult(scores_df, comparison, promoted)
