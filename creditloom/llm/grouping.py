"""Skew-resistant group aggregates and connected components."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.workspace import Workspace

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregates: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates, such as ``first=(F.min, "doc_id")``, to every row. Keys must not be null.

    A window over the keys would send an entire group to one task. Instead, each group is salted by
    ``salt_columns`` across the shuffle partitions, and only one partial aggregate per salt is combined. Each
    function must therefore give the same result when reapplied to partial aggregates, as sum, min and max do.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    final_aggs = {
        name: agg_func(name).over(Window.partitionBy(*keys))
        for name, (agg_func, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*keys, "_salt"]).drop(
        "_salt"
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    The smallest node has no row of its own. Implements the alternating large-star and small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which halves the length of a path in each iteration.
    """
    edges = workspace.store(
        edges.select("node", "parent").filter("node != parent").distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (hub, node)"
    )
    with_min_neighbour = with_group_aggregates(
        symmetric_edges, ["hub"], ["node"], smallest=(F.min, "node")
    )
    return (
        with_min_neighbour.filter("node > hub")
        .selectExpr("node", "least(hub, smallest) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], ["parent"], smallest=(F.min, "parent")
    )
    return with_min_parent.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_parent) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
