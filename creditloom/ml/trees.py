"""Representations of fitted trees: a node DataFrame for forests, and plain Python objects for boosted ensembles."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.scratch import create_scoped_temp_dir, scratch_scope

ROOT_NODE_ID = 1

_ENSEMBLE_SCHEMA = "array<array<struct<value: double, feature: int, threshold: double, missing_left: boolean, left: int>>>"


class Node(NamedTuple):
    """A leaf with a ``value``, or a split. ``weight`` is the total weight of the training rows that reached it.

    A row goes left if its value at vector index ``feature`` is below ``threshold``. If the value
    is missing, the row goes left when ``missing_left`` is true.
    """

    weight: float
    value: float | None = None
    feature: int | None = None
    threshold: float | None = None
    missing_left: bool | None = None


# Nodes keyed by ID. Node n has left child 2n and right child 2n + 1.
Tree = dict[int, Node]


def get_node_depth(node_id: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_id.bit_length() - 1


def sum_leaf_values(trees: Sequence[Tree], features_col: str) -> Column:
    """Sum the values of the leaves that a feature vector reaches in each tree. NaN is treated as missing."""

    def flatten_tree(tree: Tree) -> list[dict]:
        index_by_id = {node_id: index for index, node_id in enumerate(sorted(tree))}
        return [
            {**tree[node_id]._asdict(), "left": index_by_id.get(2 * node_id)}
            for node_id in index_by_id
        ]

    def predict_tree(nodes: Column, values: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            is_below = (
                F.nanvl(F.get(values, node["feature"]), F.lit(None)) < node["threshold"]
            )
            goes_right = ~F.coalesce(is_below, node["missing_left"])
            return F.coalesce(F.get(nodes, node["left"] + goes_right.cast("int")), node)

        return F.aggregate(levels, F.get(nodes, 0), descend)["value"]

    def predict_ensemble(values: Column) -> Column:
        return F.aggregate(
            ensemble, F.lit(0.0), lambda acc, nodes: acc + predict_tree(nodes, values)
        )

    ensemble = F.from_json(
        F.lit(json.dumps(list(map(flatten_tree, trees)))), _ENSEMBLE_SCHEMA
    )
    levels = F.array_repeat(
        F.lit(0), max((get_node_depth(max(tree)) for tree in trees), default=0)
    )
    # Bind the vector to a lambda argument so it is evaluated once. Spark would inline a column at every split.
    return F.transform(F.array(vector_to_array(F.col(features_col))), predict_ensemble)[
        0
    ]


def save_to_scratch(model: Model) -> str:
    """Save an MLlib model to a temporary directory and return its path. Only the saved files expose its trees publicly."""
    model_dir = f"{create_scoped_temp_dir(SparkSession.active(), 'trees')}/model"
    model.save(model_dir)
    return model_dir


def read_node_table(model_dir: str) -> DataFrame:
    """Read the nodes of a saved MLlib ensemble. A node's ``id`` is its preorder index within its ``tree``."""
    return (
        SparkSession.active()
        .read.parquet(f"{model_dir}/data")
        .selectExpr("treeID AS tree", "nodeData.*")
    )


@scratch_scope()
def log_odds_trees(model: GBTClassificationModel) -> list[Tree]:
    """Extract the trees of an MLlib GBT model, scaling leaf values so they sum to the log-odds of target 1."""
    tree_weights = model.treeWeights
    trees = defaultdict(dict)
    node_ids = {}
    for row in (
        read_node_table(save_to_scratch(model)).orderBy("tree", "id").collect()
    ):  # bounded by the model size
        node_id = node_ids.get((row.tree, row.id), ROOT_NODE_ID)
        weight = row.impurityStats[0]
        if row.leftChild < 0:
            trees[row.tree][node_id] = Node(
                weight, 2 * tree_weights[row.tree] * row.prediction
            )
        else:
            threshold = math.nextafter(row.split.leftCategoriesOrThreshold[0], math.inf)
            trees[row.tree][node_id] = Node(
                weight, None, row.split.featureIndex, threshold, False
            )
            node_ids |= {
                (row.tree, row.leftChild): 2 * node_id,
                (row.tree, row.rightChild): 2 * node_id + 1,
            }
    return list(trees.values())
