"""Second-order boosted trees with per-tree feature subsampling and learned default directions for missing values.

The objective follows Chen and Guestrin (2016). With G and H the sums of the logistic loss's gradients
and Hessians over a node's rows, a split maximises its children's ``G^2 / (H + penalty)``, and a leaf value is
``-G / (H + penalty)``. MLlib's trees support neither the L2 penalty nor a default direction for missing values.

As with the boosted stumps, training only needs aggregates. Rows are binned once, using one byte per feature,
and each tree level takes one pass that sums G and H per node, feature and bin. Missing values have a dedicated
bin, which is evaluated on both sides of each split. Only the histograms are sent to the driver.
"""

import json
import random
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.ml.histograms import BoostedRows, TreeSample
from creditloom.ml.inputs import compute_quantile_cuts
from creditloom.ml.trees import Node, Tree, sum_leaf_values
from creditloom.operators.sampling import DEFAULT_SEED

# Maximum number of nodes whose histograms are aggregated in one pass.
_NODES_PER_PASS = 128


class BoostedTree(NamedTuple):
    """A tree's ``nodes`` and the indices of its candidate features."""

    candidates: list[int]
    nodes: Tree


class SecondOrderModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Scores feature vectors with a column expression, treating NaN as missing. Leaf values sum to the log-odds."""

    treesJson = Param(
        Params._dummy(),
        "treesJson",
        "the trees as a JSON list",
        TypeConverters.toString,
    )

    @property
    def trees(self) -> list[BoostedTree]:
        """The trees in training order."""
        return [
            BoostedTree(
                candidates,
                {int(node_id): Node(*node) for node_id, node in nodes.items()},
            )
            for candidates, nodes in json.loads(self.getOrDefault(self.treesJson))
        ]

    def with_trees(self, trees: Iterable[BoostedTree]) -> "SecondOrderModel":
        """Return a copy of the model with the given trees."""
        return self.copy({self.treesJson: json.dumps(list(trees))})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = sum_leaf_values(
            [tree.nodes for tree in self.trees], self.getFeaturesCol()
        )
        return (
            dataset.withColumn("_risk", 1 / (1 + F.exp(-log_odds)))
            .withColumn(
                self.getProbabilityCol(),
                array_to_vector(F.expr("array(1 - _risk, _risk)")),
            )
            .drop("_risk")
        )


@dataclass(frozen=True)
class SecondOrderBoosting:
    """Hyperparameters and training logic for a ``SecondOrderModel``.

    Attributes:
        row_share: The probability that a row is sampled for a tree.
        feature_share: The fraction of features sampled for each tree. The resulting count is rounded down.
        penalty: The L2 penalty on leaf values.
        min_child_weight: The minimum Hessian sum (H) of a node.
        bins: The number of histogram bins for split finding, cut at exact quantiles of all rows.
    """

    trees: int = 100
    learning_rate: float = 0.1
    depth: int = 3
    row_share: float = 1.0
    feature_share: float = 1.0
    penalty: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        has_valid_shares = 0 < self.row_share <= 1 and 0 < self.feature_share <= 1
        if not has_valid_shares or self.penalty <= 0 or not 3 <= self.bins <= 255:
            raise ValueError(
                f"Shares must lie in (0, 1], bins in [3, 255], and the penalty above 0: {self}"
            )

    def fit(self, train_df: DataFrame) -> SecondOrderModel:
        """Fit a model, boosting from an initial log-odds of 0.

        Rows must be in a deterministic order and have a ``features`` vector, a ``target`` and a ``weight``.
        """
        return self.fit_values(
            train_df.select(
                vector_to_array(F.col("features")).alias("values"), "target", "weight"
            )
        )

    def fit_values(self, rows: DataFrame) -> SecondOrderModel:
        """Like ``fit``, but for rows with a ``values`` array instead of the ``features`` vector."""

        # Defined as a closure so that executors do not need this package installed.
        def compute_derivatives(target: np.ndarray, log_odds: np.ndarray) -> tuple:
            probabilities = 1 / (1 + np.exp(-log_odds))
            return probabilities - target, probabilities * (1 - probabilities)

        edges = _compute_bin_edges(rows, self.bins)
        rng = random.Random(self.seed)
        trees = []
        with BoostedRows(rows, edges, draws_rows=self.row_share < 1) as boosted_rows:
            for _ in range(self.trees):
                candidates = sorted(
                    rng.sample(
                        range(len(edges)), max(1, int(self.feature_share * len(edges)))
                    )
                )
                sample = TreeSample(candidates, rng.getrandbits(64) | 1, self.row_share)
                tree = boosted_rows.grow(
                    compute_derivatives,
                    self._best_split,
                    sample,
                    self.depth,
                    _NODES_PER_PASS,
                )
                boosted_rows.add(tree)
                trees.append(
                    BoostedTree(
                        candidates,
                        {
                            node_id: _resolve_bin_threshold(tree[node_id], edges)
                            for node_id in tree
                        },
                    )
                )
        return SecondOrderModel().with_trees(trees)

    def _best_split(
        self, histogram: np.ndarray, candidates: Sequence[int], depth: int
    ) -> list[Node]:
        """Return the best split and its two leaves, or a single leaf at maximum depth or if no split has a gain.

        ``histogram`` holds G and H per candidate feature and bin.
        """
        total = histogram[0].sum(axis=0)
        missing = histogram[:, :1]
        non_missing = histogram[:, 1:]
        prefix_sums = np.cumsum(non_missing, axis=1) - non_missing
        left_sums = np.stack([prefix_sums, prefix_sums + missing])
        child_sums = np.stack([left_sums, total - left_sums])
        is_valid = (child_sums[..., 1] >= self.min_child_weight).all(axis=0)
        scores = np.where(is_valid, self._merit(child_sums).sum(axis=0), 0)

        best = missing_left, candidate_index, bins_below = np.unravel_index(
            scores.argmax(), scores.shape
        )
        if (
            depth == self.depth
            or scores[best] <= self._merit(total) * (1 + 1e-9) + 1e-9
        ):
            return [self._leaf(total)]
        leaves = [self._leaf(sums[best]) for sums in child_sums]
        if not missing[candidate_index].any():
            missing_left = leaves[0].weight >= leaves[1].weight
        return [
            Node(
                float(total[1]),
                None,
                candidates[candidate_index],
                int(bins_below) + 1,
                bool(missing_left),
            ),
            *leaves,
        ]

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + self.penalty)

    def _leaf(self, sums: np.ndarray) -> Node:
        gradient, hessian = sums.tolist()
        return Node(hessian, -self.learning_rate * gradient / (hessian + self.penalty))


def _compute_bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Return each feature's bin edges, starting at bin 1. Edges are offset so rounding noise cannot change a bin."""
    cuts = compute_quantile_cuts(rows, bins - 2)
    max_float = sys.float_info.max
    feature_cuts = (
        cuts.get(feature, np.zeros(0)) for feature in range(len(rows.first()["values"]))
    )
    return [
        np.array(
            [-max_float, *(values + np.abs(values) * 2.0**-23 + 1.5e-6), max_float]
        )
        for values in feature_cuts
    ]


def _resolve_bin_threshold(node: Node, edges: list[np.ndarray]) -> Node:
    return (
        node
        if node.feature is None
        else node._replace(threshold=float(edges[node.feature][node.threshold - 1]))
    )
