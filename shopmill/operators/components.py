"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs about log(n) iterations regardless of graph diameter, never increases the edge count, and
only aggregates the minimum of a node's neighbours, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from shopmill.operators.joins import join_aggregate
from shopmill.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return ``node, component, size`` per connected node; ``component`` is the minimum node ID."""
    leaves = star_edges(input_edges, src_column, dst_column).withColumnRenamed(
        "peer", "component"
    )
    roots = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    return join_aggregate(leaves, roots, ["component"]).unionByName(
        roots.withColumn("node", col("component"))
    )


def star_edges(input_edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return ``node, peer`` edges from each non-root node to its component's minimum node."""
    edges = materialize(
        input_edges.select(
            greatest(src_column, dst_column).alias("node"),
            least(src_column, dst_column).alias("peer"),
        )
        .filter(col("node") != col("peer"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("lowest"), count("*").alias("degree"))
        .filter((col("lowest") < col("node")) & (col("degree") > 1))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("peer").alias("lowest")
    )
    edges_with_min = join_aggregate(
        edges.withColumnRenamed("peer", "via"), min_neighbours, ["via"], "left"
    )
    return edges_with_min.select("node", coalesce("lowest", "via").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    new_source = when(col("peer") == col("lowest"), col("node")).otherwise(col("peer"))
    return (
        join_aggregate(edges, min_neighbours, ["node"])
        .select(new_source.alias("node"), col("lowest").alias("peer"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "peer").union(edges.select("peer", "node"))
