"""Compute connected components without enumerating all pairs within a group.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A node's neighbours are only aggregated to their
minimum, which is joined back with salting, so high-degree nodes are spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from crewledger.operators.skew import salted_join, with_group_aggregates
from crewledger.storage.workspace import IterationCheckpointer


def build_group_edges(
    members: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build ``(node, other)`` edges from every member of a group to its smallest member."""
    aggregates = {"_smallest": F.min(node_col), "_largest": F.max(node_col)}
    has_multiple_nodes = col("_smallest") < col("_largest")
    valid_members = members.select(*keys, node_col).dropna()
    return with_group_aggregates(
        valid_members, keys, aggregates, [node_col], has_multiple_nodes
    ).select(col(node_col).alias("node"), col("_smallest").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by its smallest node."""
    node, other = col("node"), col("other")
    oriented_edges = edges.where(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    checkpointer = IterationCheckpointer()
    oriented_edges = checkpointer.store(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.store(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(other.alias("node"), other).distinct()
    return oriented_edges.union(roots).withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("other")).toDF("other", "_smallest")
    )
    joined_df = salted_join(edges, min_neighbours, ["other"], ["node"], "left")
    return joined_df.select("node", coalesce("_smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("_smallest"), col("node")).otherwise(col("other"))
    joined_df = with_group_aggregates(
        edges, ["node"], {"_smallest": F.min("other")}, ["other"]
    )
    return joined_df.select(
        source.alias("node"), col("_smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.where((col("side") == 0) & (col("links") > 1)).isEmpty()
