"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest path
length, the edge count never increases, and no task has to hold all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.operators.joins import join_summary
from crewmart.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node ID in its component.

    ``edges`` must have two columns of node IDs. Root nodes get no output row of their own.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = materialize(oriented_edges.distinct(), "links")
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        join_summary(edges, min_neighbours, ["low"], "left")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_summary(edges, _get_min_neighbours(edges), ["high"])
        .select(src_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("side") == 0).alias("links_downward"),
    )
    return degrees.filter(F.col("links_downward") & (F.col("links") > 1)).isEmpty()
