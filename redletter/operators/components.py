"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (2014). It converges in few iterations even for long chains, never
increases the edge count and never collects a whole component in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from redletter.operators.skew import with_group_aggregates
from redletter.sources.scratch import materialise


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``other``) edges to its component's smallest node, ``root``."""
    oriented_edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialise(oriented_edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialise(_large_star(edges), "links")
        edges = materialise(_small_star(edges).distinct(), "links")
    roots_df = edges.select("other", col("other").alias("itself")).distinct()
    return edges.union(roots_df).toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_smallest_neighbour(_symmetrise_edges(edges))
    return neighbours_df.filter(col("other") > col("node")).select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    neighbours_df = _with_smallest_neighbour(edges)
    return neighbours_df.select(
        source_node.alias("node"), col("smallest").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrise_edges(edges).groupBy("node")
    degrees_df = edges_by_node.agg(
        count("*").alias("degree"), F.min("other").alias("smallest")
    )
    return degrees_df.filter(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    smallest_neighbour = F.min("other").alias("smallest")
    return with_group_aggregates(
        edges, ["node"], [smallest_neighbour], spread_by=["other"]
    )
