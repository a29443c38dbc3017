"""Histogram-based random forest training for large datasets, using the binned blocks from ``histograms``.

Each pass grows one level of every tree. Tasks build histograms by node, candidate feature, bin and class, each
tree's histograms are reduced in one task, and only the selected splits are collected to the driver. Class weights
are applied to the histograms, so per-tree weights add no cost. The algorithm matches ``ForestClassifier`` but uses
different random draws. These are hashes of row position, so they are reproducible across task retries and clusters.

Task functions are closures so that executors do not need this package installed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.ml.families import RandomForest
from creditloom.ml.forests import POISSON_CDF, ForestModel, with_nodes
from creditloom.ml.gradient_boosting import (
    thresholds_to_bin_edges,
    compute_mllib_thresholds,
)
from creditloom.ml.histograms import cache_binned_blocks
from creditloom.ml.inputs import compute_task_count

# Bin indices must fit in one byte, and MLlib's binning may produce a few more thresholds than requested.
MAX_BINS = 200
_MAX_BIN_INDEX = 255

# A task does much more work per row than in boosting, and keeps its rows in memory while iterating over the trees.
_MIN_TASK_ROWS = 50_000

# Limits on the number of histogram cells per tree in one pass, and per reduce task.
_MAX_CELLS_PER_TREE = 2**21
_MAX_CELLS_PER_TASK = 2**24

# A cell packs the bootstrap count in its high bits and the row count in its low bits, so one addition updates both.
_ROW_BITS = 32

# A row goes to the right child, ``left + 1``, if its bin exceeds ``last_left``. A leaf's ``left`` is its own index.
_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("last_left", np.uint8),
        ("left", int),
        ("depth", int),
        ("rows", int),
        ("weights", float, 2),
    ]
)


class BinnedForestModel(ForestModel):
    """A forest with broadcast ``routes``: each tree's depth and its feature, threshold, left-child and risk arrays."""

    routes: Broadcast

    def risk(self, values: Column) -> Column:
        """Return the positive-class probability for an array column of non-null features.

        MLlib scores one row at a time against all trees, which has poor CPU cache locality.
        This instead scores a batch of rows against one tree at a time.
        """
        routes = self.routes

        @F.arrow_udf("double")
        def mean_risk(inputs: pa.Array) -> pa.Array:
            num_rows = len(inputs)
            total = np.zeros(len(inputs))
            flat_values = inputs.flatten().to_numpy().reshape(num_rows, -1).T.ravel()
            rows = np.arange(num_rows)
            for depth, feature, threshold, left, risk in routes.value:
                node_ids = np.zeros(num_rows, int)
                offsets = feature * num_rows
                for _ in range(depth):
                    node_ids = left.take(node_ids) + (
                        flat_values.take(offsets.take(node_ids) + rows)
                        > threshold.take(node_ids)
                    )
                total += risk.take(node_ids)
            return pa.array(total / len(routes.value))

        return mean_risk(values)


def fit_binned_forest(
    setting: RandomForest,
    df: DataFrame,
    class_counts: tuple[int, int],
    template_df: DataFrame,
) -> BinnedForestModel:
    """Fit a forest on all of ``df``, which has ``values``, ``target`` and ``weight`` and the given ``class_counts``.

    ``template_df`` is example data in MLlib's format, used to fit a placeholder model that receives the trained trees.
    """
    sc = df.sparkSession.sparkContext
    thresholds = compute_mllib_thresholds(df, setting.bins, setting.seed)
    features_per_split = resolve_features_per_split(
        str(setting.split_features), len(thresholds)
    )
    shape = features_per_split, max(map(len, thresholds)) + 2, 2
    trees, bootstrap_totals = [create_leaf_nodes(0, 1) for _ in range(setting.trees)], [
        None
    ] * setting.trees
    pending = {tree_id: np.array([0]) for tree_id in range(setting.trees)}

    num_tasks = compute_task_count(df, sum(class_counts), _MIN_TASK_ROWS)
    blocks = cache_binned_blocks(
        df.selectExpr("values", "tinyint(target) AS target"),
        thresholds_to_bin_edges(thresholds),
        num_tasks,
    )
    try:
        while pending:
            active = {
                tree_id: nodes[: max(1, _MAX_CELLS_PER_TREE // math.prod(shape))]
                for tree_id, nodes in pending.items()
            }
            state_bc = sc.broadcast(
                {
                    tree_id: (
                        trees[tree_id],
                        active[tree_id],
                        bootstrap_totals[tree_id],
                    )
                    for tree_id in active
                }
            )
            sample_features = _make_feature_sampler(
                setting.seed, len(thresholds), features_per_split
            )
            num_reducers = max(
                num_tasks,
                math.ceil(
                    sum(map(len, active.values()))
                    * math.prod(shape)
                    / _MAX_CELLS_PER_TASK
                ),
            )
            histograms = blocks.mapPartitions(
                _make_histogram_fn(setting, state_bc, sample_features, shape)
            ).partitionBy(num_reducers, int)
            for tree_id, result in histograms.mapPartitions(
                _make_split_finder(
                    setting, state_bc, sample_features, shape, class_counts
                )
            ).collect():
                bootstrap_totals[tree_id], *split_info = result
                trees[tree_id], splittable_nodes = _apply_splits(
                    trees[tree_id], *split_info, setting
                )
                pending[tree_id] = np.concatenate(
                    [pending[tree_id][len(active[tree_id]) :], splittable_nodes]
                )
            state_bc.destroy()
            pending = {
                tree_id: nodes for tree_id, nodes in pending.items() if len(nodes)
            }
    finally:
        blocks.unpersist()

    placeholder_model = (
        replace(setting, min_split=2, weighting="balanced").estimator().fit(template_df)
    )
    trees = list(map(make_leaf_merger(), trees))
    threshold_lookup = np.array(
        [
            np.pad(cuts, (1, _MAX_BIN_INDEX - len(cuts)), constant_values=np.inf)
            for cuts in thresholds
        ]
    )
    forest = with_nodes(
        placeholder_model,
        lambda _: _to_mllib_node_table(df, trees, threshold_lookup),
        BinnedForestModel,
    )
    forest.routes = sc.broadcast(
        [_build_routing_arrays(tree, threshold_lookup) for tree in trees]
    )
    return placeholder_model._copyValues(forest)


def _build_routing_arrays(tree: np.ndarray, threshold_lookup: np.ndarray) -> tuple:
    threshold = threshold_lookup[tree["feature"], tree["last_left"]]
    risk = tree["weights"][:, 1] / tree["weights"].sum(axis=1)
    return (
        tree["depth"].max(),
        tree["feature"].copy(),
        threshold,
        tree["left"].copy(),
        risk,
    )


def resolve_features_per_split(strategy: str, num_features: int) -> int:
    presets = {
        "sqrt": num_features**0.5,
        "auto": num_features**0.5,
        "log2": math.log2(num_features),
        "onethird": num_features / 3,
        "all": num_features,
    }
    requested = (
        presets[strategy]
        if strategy in presets
        else int(strategy) if strategy.isdigit() else float(strategy) * num_features
    )
    return min(max(1, math.ceil(requested)), num_features)


def create_leaf_nodes(start_index: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, _NODE_DTYPE)
    nodes["last_left"], nodes["left"] = _MAX_BIN_INDEX, start_index + np.arange(count)
    return nodes


def _apply_splits(
    tree: np.ndarray,
    root_stats: tuple | None,
    splits: tuple,
    child_stats: tuple,
    setting: RandomForest,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one pass's splits and return the updated tree and the indices of new nodes eligible for splitting."""
    if root_stats:
        tree["rows"][0], tree["weights"][0] = root_stats
    parents, tree["feature"][parents], tree["last_left"][parents] = splits
    children = create_leaf_nodes(len(tree), 2 * len(parents))
    children["rows"], children["weights"] = child_stats
    tree["left"][parents], children["depth"] = children["left"][::2], np.repeat(
        tree["depth"][parents] + 1, 2
    )
    has_enough_rows = children["rows"] >= max(setting.min_split, 2 * setting.min_leaf)
    is_splittable = (
        has_enough_rows
        & (children["depth"] < setting.depth)
        & children["weights"].all(axis=1)
    )
    return np.concatenate([tree, children]), children["left"][is_splittable]


def _make_feature_sampler(
    seed: int, num_features: int, features_per_split: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    def sample_features(tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Sample candidate features for the given nodes of a tree, with one column per node."""
        rng = np.random.default_rng([seed % 2**64, tree_id, int(nodes[0]), 1])
        return np.ascontiguousarray(
            rng.random((len(nodes), num_features))
            .argsort(axis=1)[:, :features_per_split]
            .T
        )

    return sample_features


def _make_histogram_fn(
    setting: RandomForest, state_bc: Broadcast, sample_features: Callable, shape: tuple
) -> Callable:
    seed, (features_per_split, num_bins, num_classes) = setting.seed, shape
    quantile_levels = (np.arange(2**16) + 0.5) / 2**16
    draw_lookup = (
        np.searchsorted(POISSON_CDF, quantile_levels)
        if setting.bootstrap
        else np.ones(2**16)
    ).astype(np.int8)

    def draw_bootstrap_counts(hashes: np.ndarray, tree_id: int) -> np.ndarray:
        salt, multiplier = np.random.SeedSequence(
            [seed % 2**64, tree_id]
        ).generate_state(2, np.uint64) | np.uint64(1)
        return draw_lookup.take(
            ((hashes.view(np.uint64) ^ salt) * multiplier >> np.uint64(48)).view(
                np.int64
            )
        )

    def build_histograms(blocks: Iterator[dict]) -> Iterator[tuple]:
        blocks = list(blocks)
        for tree_id, (tree, nodes, _) in state_bc.value.items():
            counts = np.zeros(
                (features_per_split, len(nodes) * num_classes * num_bins), np.int64
            )
            candidate_features = sample_features(tree_id, nodes)
            left = tree["left"].copy()
            last_left = tree["last_left"].copy()
            node_slots = np.full(len(tree), -1)
            node_slots[nodes] = np.arange(len(nodes))
            for block in blocks:
                flat_bins = block["bins"].ravel()
                num_rows = len(block["target"])
                draws = draw_bootstrap_counts(block["hash"], tree_id)
                rows = np.flatnonzero(draws > 0)
                offsets = tree["feature"] * num_rows
                node_ids = np.zeros(len(rows), int)
                for _ in range(tree["depth"][nodes[-1]]):
                    node_ids = left.take(node_ids) + (
                        flat_bins.take(offsets.take(node_ids) + rows)
                        > last_left.take(node_ids)
                    )
                row_slots = node_slots.take(node_ids)
                active = np.flatnonzero(row_slots >= 0)
                rows = rows.take(active)
                row_slots = row_slots.take(active)
                cell_offsets = (
                    row_slots * num_classes + block["target"].take(rows)
                ) * num_bins
                increments = draws.take(rows).astype(np.int64) << _ROW_BITS | 1
                for histogram, features in zip(counts, candidate_features):
                    np.add.at(
                        histogram,
                        cell_offsets
                        + flat_bins.take((features * num_rows).take(row_slots) + rows),
                        increments,
                    )
            nonzero = np.flatnonzero(counts > 0)
            yield tree_id, (nonzero.astype(np.int32), counts.take(nonzero))

    return build_histograms


def _make_split_finder(
    setting: RandomForest,
    state_bc: Broadcast,
    sample_features: Callable,
    shape: tuple,
    class_counts: tuple,
) -> Callable:
    min_leaf = setting.min_leaf
    min_split = setting.min_split
    max_depth = setting.depth
    is_rebalanced, (features_per_split, num_bins, num_classes) = (
        setting.is_rebalanced,
        shape,
    )

    def find_best_splits(tree_id: int, counts: np.ndarray) -> tuple:
        tree, nodes, bootstrap_totals = state_bc.value[tree_id]
        left = np.cumsum(
            counts.reshape(
                features_per_split, len(nodes), num_classes, num_bins
            ).transpose(2, 1, 0, 3),
            axis=3,
        )
        left = left.reshape(num_classes, len(nodes), -1)
        child_counts = np.stack([left, left[..., -1:] - left])
        draws = child_counts >> _ROW_BITS
        row_counts = (
            child_counts & 2**_ROW_BITS - 1 if is_rebalanced else draws
        ).sum(axis=1)
        bootstrap_totals = (
            draws[0, :, 0, -1] if bootstrap_totals is None else bootstrap_totals
        )
        totals = bootstrap_totals if is_rebalanced else np.array(class_counts)
        weights = draws * (totals.sum() / 2 / np.maximum(totals, 1))[:, None, None]

        # Half the weighted Gini impurity, summed over both children. The last threshold gives the unsplit node's value.
        impurity = (weights.prod(axis=1) / np.maximum(weights.sum(axis=1), 1e-300)).sum(
            axis=0
        )
        gains = np.where(
            (row_counts >= min_leaf).all(axis=0), impurity[:, -1:] - impurity, 0
        )
        is_splittable = (row_counts[0, :, -1] >= min_split) & (
            tree["depth"][nodes] < max_depth
        )
        slots = np.flatnonzero(
            is_splittable & (gains.max(axis=1) > 1e-12 * impurity[:, -1])
        )
        best = gains.argmax(axis=1)[slots]
        splits = (
            nodes[slots],
            sample_features(tree_id, nodes)[best // num_bins, slots],
            best % num_bins,
        )
        child_stats = row_counts[:, slots, best].T.ravel(), weights[
            ..., slots, best
        ].transpose(2, 0, 1).reshape(-1, num_classes)
        return (
            bootstrap_totals,
            None if nodes[0] else (row_counts[0, 0, -1], weights[0, :, 0, -1]),
            splits,
            child_stats,
        )

    def merge_and_find_splits(partial_histograms: Iterator[tuple]) -> Iterator[tuple]:
        histograms = {}
        for tree_id, (nonzero, counts) in partial_histograms:
            if tree_id not in histograms:
                histograms[tree_id] = np.zeros(
                    len(state_bc.value[tree_id][1])
                    * features_per_split
                    * num_classes
                    * num_bins,
                    np.int64,
                )
            histograms[tree_id][nonzero] += counts
        return (
            (tree_id, find_best_splits(tree_id, counts))
            for tree_id, counts in histograms.items()
        )

    return merge_and_find_splits


def make_leaf_merger() -> Callable[[np.ndarray], np.ndarray]:
    """Return the final pruning step as a closure that can be serialized to executors."""

    def merge_leaves(tree: np.ndarray) -> np.ndarray:
        """Collapse a split into a leaf if all leaves below it predict the same class, as MLlib does."""
        node_ids = np.arange(len(tree))
        label = tree["weights"].argmax(axis=1)
        keep_mask = np.ones(len(tree), bool)
        left = tree["left"].copy()
        for depth in reversed(range(tree["depth"].max())):
            parents = np.flatnonzero((tree["depth"] == depth) & (left != node_ids))
            children = left[parents] + np.array([[0], [1]])
            can_merge = (left[children] == children).all(axis=0) & np.equal(
                *label[children]
            )
            keep_mask[children[:, can_merge]], left[parents[can_merge]] = (
                False,
                parents[can_merge],
            )
        pruned = tree[keep_mask]
        pruned["left"] = (np.cumsum(keep_mask) - 1)[left[keep_mask]]
        pruned["last_left"][pruned["left"] == np.arange(len(pruned))] = _MAX_BIN_INDEX
        return pruned

    return merge_leaves


def _compute_preorder_ids(tree: np.ndarray) -> np.ndarray:
    """Return MLlib's node ids, which follow a pre-order traversal: node, left subtree, right subtree."""
    left = tree["left"]
    subtree_sizes = np.ones(len(tree), int)
    ids = np.zeros(len(tree), int)
    internal_nodes = np.flatnonzero(left != np.arange(len(tree)))
    levels = [
        internal_nodes[tree["depth"][internal_nodes] == depth]
        for depth in range(tree["depth"].max())
    ]
    for parents in reversed(levels):
        subtree_sizes[parents] += (
            subtree_sizes[left[parents]] + subtree_sizes[left[parents] + 1]
        )
    for parents in levels:
        ids[left[parents]] = ids[parents] + 1
        ids[left[parents] + 1] = ids[parents] + 1 + subtree_sizes[left[parents]]
    return ids


def _to_mllib_node_table(
    df: DataFrame, trees: list[np.ndarray], threshold_lookup: np.ndarray
) -> DataFrame:
    """Convert the trees to a DataFrame with the node schema of a saved MLlib model."""
    tables = []
    for tree_id, tree in enumerate(trees):
        ids = _compute_preorder_ids(tree)
        weight = tree["weights"].sum(axis=1)
        is_split = tree["left"] != np.arange(len(tree))
        loss = 2 * tree["weights"].prod(axis=1) / weight
        columns = {
            "tree": np.full(len(tree), tree_id),
            "id": ids,
            "repaid": tree["weights"][:, 0],
            "defaulted": tree["weights"][:, 1],
            "impurity": loss / weight,
            "rawCount": tree["rows"],
            "gain": np.where(
                is_split,
                (loss - loss[tree["left"]] - loss[tree["left"] + is_split]) / weight,
                -1,
            ),
            "child": np.where(is_split, ids[tree["left"]], -1),
            "sibling": np.where(is_split, ids[tree["left"] + is_split], -1),
            "feature": np.where(is_split, tree["feature"], -1),
            "threshold": threshold_lookup[tree["feature"], tree["last_left"]],
        }
        tables.append(
            pa.table({name: values.copy() for name, values in columns.items()})
        )
    node_data = F.expr("""struct(
        int(id) AS id, double(defaulted > repaid) AS prediction, impurity, array(repaid, defaulted) AS impurityStats,
        rawCount, gain, int(child) AS leftChild, int(sibling) AS rightChild,
        struct(
            int(feature) AS featureIndex,
            IF(child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    )""")
    nodes_df = df.sparkSession.createDataFrame(
        pa.concat_tables(tables).combine_chunks()
    )
    return nodes_df.select(
        F.col("tree").cast("int").alias("treeID"), node_data.alias("nodeData")
    )
