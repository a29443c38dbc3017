"""Scoring of streaming applications against static bureau records."""

from contextlib import suppress
from datetime import date
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.ml.risk_model import RiskModel
from creditloom.operators.encoding import build_feature_array, unpack_features
from creditloom.operators.features import (
    build_applicant_history,
    join_applicant_history,
)
from creditloom.schemas import APPLICATION_KEY, SCORE_COLUMNS, SCORES_SCHEMA
from creditloom.sources.scratch import scratch_table
from creditloom.streaming.runtime import (
    append_to_folder,
    deduplicate_stream,
    get_table_path,
)


def score_applications(
    applications: DataFrame,
    accounts: DataFrame,
    enquiries: DataFrame,
    model_path: str,
    output_path: str,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per applicant and product, identical to the batch scoring result.

    Bureau records are aggregated once at query start. The summary is partitioned and sorted by the join key
    and cached until the query terminates, so each micro-batch shuffles only its own rows. It holds only the
    model's input features, packed into one array that sorts and joins copy as a single block.
    """
    model = RiskModel.load(applications.sparkSession, model_path)
    summary_df = build_applicant_history(accounts, enquiries, as_of, model.feature_set)
    feature_array = build_feature_array(
        summary_df, model.bureau_features, fill=None
    ).alias("_inputs")
    materialized_df = scratch_table(summary_df.select("uid", feature_array), "history")
    history = materialized_df.repartition("uid").sortWithinPartitions("uid").persist()
    try:
        new_applications = deduplicate_stream(applications.select(*APPLICATION_KEY))
        joined_df = join_applicant_history(new_applications, history, model.feature_set)
        scores_df = model.score(
            unpack_features(joined_df, "_inputs", model.bureau_features)
        )
        stream = append_to_folder(scores_df.select(*SCORE_COLUMNS), output_path, every)
    except BaseException:
        history.unpersist()
        raise
    Thread(
        target=_unpersist_on_termination, args=(stream, history), daemon=True
    ).start()
    return stream


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the committed predictions."""
    return spark.read.schema(SCORES_SCHEMA).parquet(get_table_path(output_path))


def _unpersist_on_termination(stream: StreamingQuery, history: DataFrame) -> None:
    # Query failures are still raised to any caller that awaits the query.
    with suppress(StreamingQueryException):
        stream.awaitTermination()
    history.unpersist()
