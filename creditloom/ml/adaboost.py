"""A Spark ML estimator for AdaBoost with decision stumps, which MLlib does not provide.

``discrete`` is SAMME (Zhu et al., "Multi-class AdaBoost", 2009), and ``real`` is Real AdaBoost (Friedman,
Hastie and Tibshirani, "Additive Logistic Regression", 2000). In both, a row's weight is ``exp(-y * F)``,
where ``y`` is -1 or 1 and ``F`` is the sum of the stumps fitted so far, so weights never need to be stored.
Rows are binned and cached once, and each stump takes one pass to build a weight histogram by feature, bin
and class. Only the histogram is collected to the driver, and the lineage does not grow across iterations.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasProbabilityCol,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.ml.inputs import (
    compute_task_count,
    compute_quantile_cuts,
    sum_partition_arrays,
)
from creditloom.ml.trees import Node, Tree, sum_leaf_values

ALGORITHMS = ("discrete", "real")

# Each feature value is encoded in one byte as bin * 2 + class.
_NUM_BINS = 128
_NUM_BIN_CLASS_CODES = 2 * _NUM_BINS

# Clip positive-class probabilities this far from 0 and 1 to keep their log-odds finite.
_MIN_PROBABILITY = 2.0**-52


@dataclass(frozen=True)
class Stump:
    """A decision stump that routes a row left if its value at index ``feature`` is at most ``threshold``.

    The probabilities are each leaf's weighted positive-class fraction, ``error`` is the weighted error rate
    of predicting each leaf's majority class, and the votes are each leaf's contribution to ``F``.
    """

    feature: int
    threshold: float
    left_probability: float
    right_probability: float
    error: float
    left_vote: float
    right_vote: float

    def as_tree(self) -> Tree:
        """Convert to a tree with the votes as leaf values. Node weights are NaN because stumps do not store them."""
        split = Node(
            math.nan,
            None,
            self.feature,
            math.nextafter(self.threshold, math.inf),
            False,
        )
        return {
            1: split,
            2: Node(math.nan, self.left_vote),
            3: Node(math.nan, self.right_vote),
        }


class AdaBoostModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Scores rows with a column expression. The positive-class probability is ``1 / (1 + exp(-2 * F))``."""

    stumpsJson = Param(
        Params._dummy(),
        "stumpsJson",
        "the stumps as a JSON list",
        TypeConverters.toString,
    )

    @property
    def stumps(self) -> list[Stump]:
        """The stumps in the order in which they were fitted."""
        return [
            Stump(**fields) for fields in json.loads(self.getOrDefault(self.stumpsJson))
        ]

    def with_stumps(self, stumps: Iterable[Stump]) -> "AdaBoostModel":
        """Return a copy of the model with the given stumps."""
        return self.copy(
            {self.stumpsJson: json.dumps([asdict(stump) for stump in stumps])}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = sum_leaf_values(
            [stump.as_tree() for stump in self.stumps], self.getFeaturesCol()
        )
        return (
            dataset.withColumn("_risk", 1 / (1 + F.exp(-2 * margin)))
            .withColumn(
                self.getProbabilityCol(),
                array_to_vector(F.expr("array(1 - _risk, _risk)")),
            )
            .drop("_risk")
        )


class AdaBoostClassifier(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits up to ``maxIter`` stumps, each minimising weighted Gini impurity, at learning rate ``stepSize``.

    Training stops early after a stump with zero error. The discrete algorithm also stops, discarding the stump,
    when the error reaches 0.5. Candidate thresholds are taken from up to 127 exact quantiles of each feature.
    """

    algorithm = Param(
        Params._dummy(), "algorithm", "discrete or real", TypeConverters.toString
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(maxIter=50, stepSize=1.0, algorithm="discrete")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> AdaBoostModel:
        if self.getOrDefault(self.algorithm) not in ALGORITHMS:
            raise ValueError(f"Unknown algorithm; choose from {', '.join(ALGORITHMS)}")
        train_df = dataset.select(
            vector_to_array(F.col(self.getFeaturesCol())).alias("values"),
            F.col(self.getLabelCol()).cast("byte").alias("label"),
        )
        thresholds = _compute_candidate_thresholds(train_df)
        coalesced_df = train_df.coalesce(compute_task_count(train_df, train_df.count()))
        blocks = coalesced_df.mapInArrow(
            _make_bin_encoder(thresholds), "codes binary"
        ).persist()
        try:
            stumps = list(self._boost(blocks, thresholds)) if thresholds else []
        finally:
            blocks.unpersist()
        return (
            AdaBoostModel()._set(featuresCol=self.getFeaturesCol()).with_stumps(stumps)
        )

    def _boost(
        self, blocks: DataFrame, thresholds: dict[int, np.ndarray]
    ) -> Iterator[Stump]:
        is_discrete = self.getOrDefault(self.algorithm) == "discrete"
        learning_rate = self.getStepSize()
        features = list(thresholds)
        is_candidate = np.array(
            [np.arange(_NUM_BINS - 1) < len(cuts) for cuts in thresholds.values()]
        )

        # A row's log-weight is `log_scale` plus one entry per feature from this lookup table.
        log_weights = np.zeros((len(features), _NUM_BINS, 2))
        log_scale = 0.0
        for _ in range(self.getMaxIter()):
            histogram = _compute_weight_histogram(blocks, log_weights, log_scale)
            feature_idx, last_left_bin, leaf_weights = _best_split(
                histogram, is_candidate
            )
            error = float(leaf_weights.min(axis=1).sum() / leaf_weights.sum())
            probabilities = np.clip(
                _compute_positive_fraction(leaf_weights),
                _MIN_PROBABILITY,
                1 - _MIN_PROBABILITY,
            )
            if is_discrete and (
                error >= 0.5 or math.isclose(error, 0.5, rel_tol=1e-12)
            ):
                return
            if is_discrete:
                alpha = (
                    learning_rate * math.log((1 - error) / error) if error > 0 else 1.0
                )
                votes = np.where(probabilities > 0.5, alpha, -alpha) / 2
            else:
                votes = learning_rate * np.log(probabilities / (1 - probabilities)) / 2

            threshold = float(thresholds[features[feature_idx]][last_left_bin])
            yield Stump(
                features[feature_idx],
                threshold,
                *probabilities.tolist(),
                error,
                *votes.tolist(),
            )
            if error == 0:
                return
            vote_per_bin = np.where(np.arange(_NUM_BINS) <= last_left_bin, *votes)
            log_weights[feature_idx] += np.outer(vote_per_bin, [1, -1])
            log_scale -= math.log(leaf_weights.sum())


def _compute_candidate_thresholds(df: DataFrame) -> dict[int, np.ndarray]:
    """Return sorted candidate thresholds for each non-constant feature."""
    # Place each threshold slightly above its quantile, so rounding error cannot move that value across the split.
    quantiles = compute_quantile_cuts(df, _NUM_BINS - 1)
    return {
        feature: cuts + np.abs(cuts) * 2.0**-24 + 1e-12
        for feature, cuts in quantiles.items()
    }


def _compute_weight_histogram(
    blocks: DataFrame, log_weights: np.ndarray, log_scale: float
) -> np.ndarray:
    """Sum the row weights by feature, bin and class."""
    return sum_partition_arrays(
        blocks,
        _make_weight_fn(log_weights.reshape(-1, _NUM_BIN_CLASS_CODES), log_scale),
        log_weights.shape,
    )


def _best_split(
    histogram: np.ndarray, is_candidate: np.ndarray
) -> tuple[int, int, np.ndarray]:
    """Return the histogram feature index, last left bin and per-leaf class weights of the lowest-impurity split."""
    left = np.cumsum(histogram, axis=1)[:, :-1]
    right = np.cumsum(histogram[:, ::-1], axis=1)[:, -2::-1]
    leaf_weights = np.stack([left, right], axis=2)
    impurity = (leaf_weights[..., 0] * _compute_positive_fraction(leaf_weights)).sum(
        axis=2
    )
    feature_idx, last_left_bin = np.unravel_index(
        np.argmin(np.where(is_candidate, impurity, np.inf)), impurity.shape
    )
    return (
        int(feature_idx),
        int(last_left_bin),
        leaf_weights[feature_idx, last_left_bin],
    )


def _compute_positive_fraction(class_weights: np.ndarray) -> np.ndarray:
    total = class_weights.sum(axis=-1)
    return np.divide(
        class_weights[..., 1], total, out=np.full(total.shape, 0.5), where=total > 0
    )


# Task functions are closures so that executors do not need this package installed.


def _make_bin_encoder(thresholds: dict[int, np.ndarray]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            bins = np.stack(
                [
                    np.searchsorted(cuts, values[:, feature])
                    for feature, cuts in thresholds.items()
                ]
            )
            codes = (bins * 2 + batch["label"].to_numpy()).astype(np.uint8)
            yield pa.record_batch({"codes": [codes.tobytes()]})

    return encode


def _make_weight_fn(log_weights: np.ndarray, log_scale: float):
    def sum_weights(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histogram = np.zeros(log_weights.shape)
        used_features = np.flatnonzero(log_weights.any(axis=1))
        for block in (block for batch in batches for block in batch["codes"]):
            codes = np.frombuffer(block.as_buffer(), np.uint8).reshape(
                len(log_weights), -1
            )
            log_weight = np.full(codes.shape[1], log_scale)
            for feature_idx in used_features:
                log_weight += log_weights[feature_idx, codes[feature_idx]]
            weight = np.exp(log_weight)
            histogram += [
                np.bincount(column, weight, _NUM_BIN_CLASS_CODES) for column in codes
            ]
        return histogram

    return sum_weights
