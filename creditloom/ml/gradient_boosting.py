"""Train MLlib's gradient-boosted classifier on large datasets, using the data passes in ``histograms``.

MLlib aggregates every feature of every row at each level of each tree, and caches four bytes per value.
This implementation uses the same thresholds, loss and split criterion, so it produces the same model apart from
tie-breaking between equally good splits. Its nodes have no impurity or row count, which scoring does not use.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.util import Identifiable
from pyspark.sql import DataFrame, SparkSession

from creditloom.ml.histograms import BoostedRows, TreeSample
from creditloom.ml.trees import ROOT_NODE_ID, Node, Tree

_NUM_BINS = 32
_NODES_PER_PASS = 128

# MLlib computes thresholds from a sample of about this many rows, or the number of bins squared if that is larger.
_THRESHOLD_SAMPLE_ROWS = 10_000


def fit_boosted_models(
    train_df: DataFrame,
    num_trees: int,
    learning_rates: Sequence[float],
    depth: int,
    seed: int,
) -> list:
    """Fit one Java model per learning rate, sharing the passes over the data.

    ``train_df`` must have the columns ``values`` (an array without nulls), ``target`` and ``weight``.
    """
    thresholds = compute_mllib_thresholds(train_df, _NUM_BINS, seed)
    tree_sample = TreeSample(list(range(len(thresholds))))
    split_fn = partial(_best_split, max_depth=depth)
    trees_by_round = []
    tree_weights = [[1.0, *[float(rate)] * (num_trees - 1)] for rate in learning_rates]

    def compute_signed_labels(target: np.ndarray, margin: np.ndarray) -> tuple:
        return 2.0 * target - 1, 1.0

    def compute_pseudo_residuals(target: np.ndarray, margin: np.ndarray) -> tuple:
        label = 2.0 * target - 1
        return 4 * label / (1 + np.exp(2 * label * margin)), 1.0

    with BoostedRows(
        train_df, thresholds_to_bin_edges(thresholds), models=len(tree_weights)
    ) as boosted_rows:
        for round_weights in zip(*tree_weights):
            residual_fn = (
                compute_pseudo_residuals if trees_by_round else compute_signed_labels
            )
            trees_by_round.append(
                boosted_rows.grow_each(
                    residual_fn, split_fn, tree_sample, depth, _NODES_PER_PASS
                )
            )
            boosted_rows.add_each(trees_by_round[-1], round_weights)
    return [
        _java_model(train_df.sparkSession, *ensemble, thresholds)
        for ensemble in zip(zip(*trees_by_round), tree_weights)
    ]


def compute_mllib_thresholds(
    train_df: DataFrame, num_bins: int, seed: int
) -> list[np.ndarray]:
    """Return MLlib's candidate split thresholds per feature, from the weighted quantiles of the sample it would draw."""
    spark = train_df.sparkSession
    weighted_df = train_df.select("values", "weight")
    row_count, total_weight = weighted_df.selectExpr("count(*)", "sum(weight)").first()
    fraction = min(1.0, max(num_bins**2, _THRESHOLD_SAMPLE_ROWS) / row_count)
    if fraction < 1:
        # Only the Java API samples the same rows as MLlib.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = weighted_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        weighted_df = DataFrame(
            spark._jsparkSession.createDataFrame(
                sampled_rdd, weighted_df._jdf.schema()
            ),
            spark,
        )
    sample = weighted_df.toArrow()
    values = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
        .astype(float)
    )
    return [
        _compute_quantile_midpoints(
            column, sample["weight"].to_numpy(), fraction * total_weight, num_bins
        )
        for column in values.T
    ]


def thresholds_to_bin_edges(thresholds: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Convert thresholds to bin edges, so that a value at or below threshold n (1-based) falls in bin n or lower."""
    return [
        np.array([-np.inf, *np.nextafter(feature_thresholds, np.inf)])
        for feature_thresholds in thresholds
    ]


def _compute_quantile_midpoints(
    column: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoints at the weighted quantiles. Zero gets ``expected_weight`` minus the weight of nonzero values."""
    values, inverse_indices = np.unique(np.append(column, 0.0), return_inverse=True)
    weight_sums = np.bincount(
        inverse_indices[:-1], weights * (column != 0), len(values)
    )
    weight_sums[inverse_indices[-1]] = expected_weight - weight_sums.sum()
    is_present = weight_sums > 1e-9 * expected_weight
    values = values[is_present]
    cumulative_weights = np.cumsum(weight_sums[is_present])
    midpoints = (values[:-1] + values[1:]) / 2
    weight_midpoints = (cumulative_weights[:-1] + cumulative_weights[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    selected = [-1]
    while (
        index := max(
            selected[-1] + 1,
            np.searchsorted(
                weight_midpoints, len(selected) * expected_weight / num_bins, "right"
            ),
        )
    ) < len(midpoints):
        selected.append(index)
    return midpoints[selected[1:]]


def _best_split(
    sums: np.ndarray, candidates: Sequence[int], depth: int, max_depth: int
) -> list[Node]:
    """Return the best split node and its two leaves, or a single leaf if the node should not be split.

    ``sums`` holds the weighted residual and the weight for each candidate feature and bin.
    """

    def make_leaf(residual: float, weight: float) -> Node:
        return Node(float(weight), float(residual / weight))

    residual, weight = sums[0].sum(axis=0)
    left_residual = np.cumsum(sums[..., 0], axis=1)
    left_weight = np.cumsum(sums[..., 1], axis=1)
    child_stats = (left_residual, left_weight), (
        residual - left_residual,
        weight - left_weight,
    )
    is_valid = (left_weight > 0) & (left_weight < weight)
    split_scores = sum(
        np.divide(residuals**2, weights, out=np.zeros_like(weights), where=is_valid)
        for residuals, weights in child_stats
    )
    best = candidate_index, last_left_bin = np.unravel_index(
        split_scores.argmax(), split_scores.shape
    )
    if depth == max_depth or split_scores[best] <= residual**2 / weight * (1 + 1e-12):
        return [make_leaf(residual, weight)]
    split = Node(
        float(weight), None, candidates[candidate_index], int(last_left_bin) + 1, True
    )
    return [
        split,
        *(
            make_leaf(residuals[best], weights[best])
            for residuals, weights in child_stats
        ),
    ]


def _java_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    tree_weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
):
    """Build a Java ``GBTClassificationModel``. Only the Java API can construct an ensemble from its nodes."""
    package = spark._jvm.org.apache.spark
    java_double = spark._jvm.double
    uid = Identifiable().uid
    leaf_class = package.ml.tree.LeafNode
    internal_class = package.ml.tree.InternalNode
    split_class = package.ml.tree.ContinuousSplit
    stats_class = package.mllib.tree.impurity.VarianceCalculator
    tree_class = package.ml.regression.DecisionTreeRegressionModel

    def to_java_array(element_type, items: Sequence):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(items))
        for index, item in enumerate(items):
            java_array[index] = item
        return java_array

    def build_node(tree: Tree, node_id: int) -> tuple[object, float]:
        node = tree[node_id]
        if node.feature is None:
            stats = stats_class(
                to_java_array(
                    java_double, [node.weight, node.weight * node.value, np.nan]
                ),
                0,
            )
            return leaf_class(node.value, np.nan, stats), node.value
        (left, left_mean), (right, right_mean) = build_node(
            tree, 2 * node_id
        ), build_node(tree, 2 * node_id + 1)
        left_fraction = tree[2 * node_id].weight / node.weight
        mean = left_fraction * left_mean + (1 - left_fraction) * right_mean
        gain = left_fraction * (1 - left_fraction) * (right_mean - left_mean) ** 2
        stats = stats_class(
            to_java_array(java_double, [node.weight, node.weight * mean, np.nan]), 0
        )
        split = split_class(
            node.feature, float(thresholds[node.feature][node.threshold - 2])
        )
        return internal_class(mean, np.nan, gain, left, right, split, stats), mean

    java_trees = to_java_array(
        tree_class,
        [
            tree_class(uid, build_node(tree, ROOT_NODE_ID)[0], len(thresholds))
            for tree in trees
        ],
    )
    return package.ml.classification.GBTClassificationModel(
        uid, java_trees, to_java_array(java_double, tree_weights), len(thresholds), 2
    )
