"""Fit two models on synthetic data. When run as a module, uses a separate single-core Spark session."""

import json
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from creditloom.ml.families import BoostedTrees, RandomForest
from creditloom.ml.fitting import fit, repartition_for_training, predict
from creditloom.session import session_builder

RESULT_FILE = "probabilities.json"


def compute_probabilities(spark: SparkSession) -> list[float]:
    features_expr = "array(hash(id, 1) / 2e9, hash(id, 2) / 2e9, hash(id, 3) / 2e9)"
    matrix_df = spark.range(30_000).selectExpr(
        "string(id) AS uid", "'' AS name_contract_type", f"{features_expr} AS features"
    )
    train_df = repartition_for_training(
        matrix_df.selectExpr("*", "int(features[0] + hash(uid) / 2e9 > 1) AS target")
    )
    assert train_df.rdd.getNumPartitions() == 3

    probabilities = []
    for model_config in (
        RandomForest(trees=3, depth=3),
        BoostedTrees(trees=2, depth=2, row_share=0.5),
    ):
        scores_df = predict(
            fit(model_config, train_df), train_df.filter("length(uid) < 3")
        )
        probabilities += [row.probability_1 for row in sorted(scores_df.collect())]
    return probabilities


if __name__ == "__main__":
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
        "spark.checkpoint.dir": sys.argv[1],
    }
    session = (
        session_builder("one core")
        .master("local[1]")
        .config(map=settings)
        .getOrCreate()
    )
    Path(sys.argv[1], RESULT_FILE).write_text(
        json.dumps(compute_probabilities(session))
    )
