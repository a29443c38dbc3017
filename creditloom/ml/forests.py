"""Extensions to MLlib's random forest: per-tree class weights, a minimum split size and subforest scoring.

A split never depends on the nodes below it, so limiting the depth or the minimum split size is equivalent
to pruning a fully grown forest. Configs that differ only in those limits or in the number of trees can
therefore share a single fit.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.concurrency import map_concurrently
from creditloom.ml.trees import read_node_table, save_to_scratch
from creditloom.sources.scratch import checkpoint, scratch_scope

# CDF of the Poisson distribution with mean 1. The truncated tail has a probability below one in a billion.
POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


class ForestModel(RandomForestClassificationModel):
    """MLlib's forest model with lazy tree access. PySpark wraps every tree eagerly, at about 60 JVM calls each."""

    @property
    def trees(self):
        return super().trees


class ForestClassifier(RandomForestClassifier):
    """MLlib's random forest classifier with two additional parameters.

    Args:
        min_split: Minimum number of rows required to split a node. A row counts once per MLlib bootstrap draw.
        rebalanced: Whether to fit each tree on its own sample from ``draw_balanced_bootstrap_samples``,
            in which each sampled row counts only once.
    """

    def __init__(self, min_split: int = 2, rebalanced: bool = False, **params) -> None:
        super().__init__(**params)
        self._min_split = min_split
        self._rebalanced = rebalanced

    def _create_model(self, java_model) -> ForestModel:
        # The training summary would serialize the session into every task, which fails once it has observed a metric.
        java_model.setSummary(SparkSession.active()._jvm.scala.Option.empty())
        return ForestModel(java_model)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        forest = (
            self._fit_tree_by_tree(dataset)
            if self._rebalanced
            else super()._fit(dataset)
        )
        if self._min_split > 2 * self.getMinInstancesPerNode():
            forest = prune_forest(forest, self._min_split)
        return self._copyValues(forest)

    def _fit_tree_by_tree(self, dataset: DataFrame) -> ForestModel:
        samples = draw_balanced_bootstrap_samples(
            dataset, self.getNumTrees(), self.getSeed()
        )
        params = {
            param.name: self.getOrDefault(param)
            for param in self.params
            if self.isSet(param)
        }

        def fit_tree(tree_index: int) -> ForestModel:
            overrides = {
                "numTrees": 1,
                "bootstrap": False,
                "seed": self.getSeed() + tree_index,
            }
            return ForestClassifier(**(params | overrides)).fit(samples[tree_index])

        return merge_forests(
            map_concurrently(dataset.sparkSession, fit_tree, range(len(samples)))
        )


def draw_balanced_bootstrap_samples(
    train_df: DataFrame, num_samples: int, seed: int
) -> list[DataFrame]:
    """Draw bootstrap samples, each weighted so that both ``target`` classes have the same total ``weight``.

    Each sampled row appears once, with its multiplicity in ``draws``. This is a Poisson count derived from a hash
    of the row ID and sample ID, so task retries are deterministic and one pass gives the class counts of all samples.
    """
    indexed_df = checkpoint(train_df.withColumn("row", F.monotonically_increasing_id()))

    def build_draw_count(sample_id_sql: str) -> Column:
        uniform_sql = f"pmod(xxhash64(row, {seed}, {sample_id_sql}), {2**40}) / {2**40}"
        when_clauses = " ".join(
            f"WHEN {uniform_sql} < {bound}D THEN {count}"
            for count, bound in enumerate(POISSON_CDF)
        )
        return F.expr(f"CASE {when_clauses} ELSE {len(POISSON_CDF)} END")

    exploded_df = indexed_df.withColumn(
        "sample", F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1)))
    )
    draws_df = exploded_df.withColumn("draws", build_draw_count("sample"))
    class_counts_df = draws_df.groupBy("sample").agg(
        F.expr("sum(draws * (1 - target))"), F.expr("sum(draws * target)")
    )

    def build_sample(sample_id: int, negatives: int, positives: int) -> DataFrame:
        if not negatives + positives:
            return indexed_df.withColumn(
                "draws", F.lit(1)
            )  # A tiny dataset can yield an empty sample; use all rows
        weight_sql = f"draws * {(negatives + positives) / 2}D / IF(target = 1, {positives}, {negatives})"
        return (
            indexed_df.withColumn("draws", build_draw_count(str(sample_id)))
            .filter("draws > 0")
            .withColumn("weight", F.expr(weight_sql))
        )

    return [build_sample(*row) for row in sorted(class_counts_df.collect())]


def merge_forests(forests: Sequence[RandomForestClassificationModel]) -> ForestModel:
    """Merge the trees of several forests into one model. Only the Java API can construct a forest from trees."""
    first = forests[0]
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    java_trees = SparkSession.active().sparkContext._gateway.new_array(
        _get_jvm_classification_package().DecisionTreeClassificationModel, len(trees)
    )
    java_trees[:] = trees
    java_model = _get_jvm_classification_package().RandomForestClassificationModel(
        first.uid, java_trees, first.numFeatures, first.numClasses
    )
    return ForestModel(java_model)._set(numTrees=len(trees))


def prune_forest(
    forest: RandomForestClassificationModel, min_split: int
) -> ForestModel:
    """Return a copy of the forest in which every node with fewer than ``min_split`` training rows is a leaf."""
    node = F.col("nodeData")
    leaf_node = node.withField("leftChild", F.lit(-1)).withField(
        "rightChild", F.lit(-1)
    )
    pruned_node = F.when(node["rawCount"] < min_split, leaf_node).otherwise(node)
    return with_nodes(
        forest, lambda nodes_df: nodes_df.withColumn("nodeData", pruned_node)
    )


@scratch_scope()
def with_nodes(
    forest: RandomForestClassificationModel,
    change: Callable[[DataFrame], DataFrame],
    kind: type = ForestModel,
) -> ForestModel:
    """Save the forest, apply ``change`` to MLlib's saved node table and reload it as an instance of ``kind``."""
    spark = SparkSession.active()
    model_path = save_to_scratch(forest)
    change(spark.read.parquet(f"{model_path}/data")).write.parquet(
        f"{model_path}-cut/data"
    )
    spark.read.parquet(f"{model_path}/treesMetadata").write.parquet(
        f"{model_path}-cut/treesMetadata"
    )
    spark.read.text(f"{model_path}/metadata").write.text(f"{model_path}-cut/metadata")
    return kind(
        _get_jvm_classification_package().RandomForestClassificationModel.load(
            f"{model_path}-cut"
        )
    )


class SubforestSpec(NamedTuple):
    """A subforest made of a forest's first ``trees`` trees, limited to ``depth`` and pruned at ``min_split``."""

    trees: int
    depth: int
    min_split: int


def score_subforests(
    forest: RandomForestClassificationModel,
    vectors_df: DataFrame,
    specs: Sequence[SubforestSpec],
) -> DataFrame:
    """Score each row with each subforest, replacing ``features`` with ``cut`` (the spec's index) and ``probability_1``.

    The full forest is applied only once: the leaf a row reaches in a tree determines that tree's score for every spec.
    """
    pruning_limits = sorted({(spec.depth, spec.min_split) for spec in specs})
    passthrough_columns = vectors_df.drop("features").columns
    transformed_df = forest.transform(
        vectors_df, {forest.leafCol: "leaves"}
    ).withColumn("_row", F.monotonically_increasing_id())
    row_leaves_df = transformed_df.select(
        "_row",
        *passthrough_columns,
        F.posexplode(vector_to_array(F.col("leaves"))).alias("tree", "leaf"),
    )
    tree_scores_df = row_leaves_df.join(
        F.broadcast(_compute_leaf_scores(forest, pruning_limits)), ["tree", "leaf"]
    )  # Broadcast size is bounded by the forest

    def build_mean_score(spec: SubforestSpec) -> Column:
        return F.expr(
            f"avg(scores[{pruning_limits.index((spec.depth, spec.min_split))}]) FILTER (WHERE tree < {spec.trees})"
        )

    mean_scores_df = tree_scores_df.groupBy("_row", *passthrough_columns).agg(
        F.array(*map(build_mean_score, specs)).alias("means")
    )
    return mean_scores_df.select(
        *passthrough_columns, F.posexplode("means").alias("cut", "probability_1")
    )


def _compute_leaf_scores(
    forest: RandomForestClassificationModel, pruning_limits: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the scores of each ``tree`` and ``leaf`` under each (depth, min_split) pair.

    A score is the positive rate of the node that replaces the leaf after pruning. In preorder, that is
    the last node up to and including the leaf that pruning retains.
    """

    # Defined as a closure so that executors do not need this package installed.
    def add_depth_and_parent_rows(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("id")
        left, right, row_counts = (
            nodes[name].to_numpy() for name in ("leftChild", "rightChild", "rawCount")
        )
        depths = np.zeros_like(row_counts)
        parent_rows = np.full_like(row_counts, np.iinfo(row_counts.dtype).max)
        level_ids = np.array([0])
        while len(parent_ids := level_ids[left[level_ids] >= 0]):
            level_ids = np.concatenate([left[parent_ids], right[parent_ids]])
            depths[level_ids], parent_rows[level_ids] = depths[
                parent_ids[0]
            ] + 1, np.tile(row_counts[parent_ids], 2)
        return nodes.append_column("depth", pa.array(depths)).append_column(
            "parent_rows", pa.array(parent_rows)
        )

    positive_rate_sql = (
        "impurityStats[1] / (impurityStats[0] + impurityStats[1]) AS share"
    )
    nodes_df = read_node_table(save_to_scratch(forest)).selectExpr(
        "tree", "id", "leftChild", "rightChild", "rawCount", positive_rate_sql
    )
    annotated_df = nodes_df.groupBy("tree").applyInArrow(
        add_depth_and_parent_rows,
        f"{nodes_df.schema.toDDL()}, depth long, parent_rows long",
    )

    preorder_window = Window.partitionBy("tree").orderBy("id")
    is_leaf = F.col("leftChild") < 0
    retained_rates = (
        F.expr(f"IF(depth <= {depth} AND parent_rows >= {min_split}, share, NULL)")
        for depth, min_split in pruning_limits
    )
    scores = F.array(
        *(
            F.last(rate, ignorenulls=True).over(preorder_window)
            for rate in retained_rates
        )
    )
    leaves_df = annotated_df.withColumns(
        {"leaf": F.count_if(is_leaf).over(preorder_window) - 1.0, "scores": scores}
    ).filter(is_leaf)
    return leaves_df.select("tree", "leaf", "scores")


def _get_jvm_classification_package():
    return SparkSession.active()._jvm.org.apache.spark.ml.classification
