"""Transitive closure of parent-child hierarchies of any depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from redletter.operators.skew import salted_join
from redletter.sources.scratch import materialise


def build_ancestor_closure(
    nodes_df: DataFrame, node_col: str, parent_col: str, salt_threshold: int = 250_000
) -> DataFrame:
    """Return one row per (``node_col``, ``ancestor``) pair, including each node with itself.

    Traversal stops at a null or unknown parent, or at a cycle. Each iteration doubles the path
    length by adding the ancestors of each node's farthest known ancestor (pointer jumping), so
    depth ``d`` takes about ``log2(d)`` iterations. A widely shared ancestor can skew the join key,
    so joins over more than ``salt_threshold`` pairs are salted.
    """
    self_pairs_df = nodes_df.select(
        col(node_col).alias("node"), col(node_col).alias("ancestor")
    )
    edges = nodes_df.select(
        col(node_col).alias("node"), col(parent_col).alias("ancestor")
    )
    search_depth = 1
    max_distance = 1
    n_pairs = nodes_df.count()
    valid_edges = _join_with_optional_salt(
        edges, self_pairs_df.select("ancestor"), "ancestor", n_pairs > salt_threshold
    )
    paths_df = valid_edges.withColumn("distance", lit(1).cast("bigint"))

    while max_distance == search_depth:
        observation = Observation()
        extended_df = _extend_ancestor_paths(
            paths_df, search_depth, salted=n_pairs > salt_threshold
        ).observe(
            observation,
            F.max("distance").alias("farthest"),
            count("*").alias("n_pairs"),
        )
        paths_df = materialise(extended_df, "lineage")
        metrics = observation.get
        search_depth = 2 * search_depth
        max_distance = metrics.get("farthest")
        n_pairs = metrics.get("n_pairs")

    ancestors_df = paths_df.filter(col("node") != col("ancestor")).drop("distance")
    return self_pairs_df.unionByName(ancestors_df).withColumnRenamed("node", node_col)


def _extend_ancestor_paths(
    paths_df: DataFrame, search_depth: int, salted: bool
) -> DataFrame:
    distance = col("distance")
    frontier_df = paths_df.filter(distance == search_depth).select(
        "node", col("ancestor").alias("via")
    )
    extensions_df = paths_df.withColumnRenamed("node", "via").withColumn(
        "distance", distance + search_depth
    )
    pairs_df = paths_df.unionByName(
        _join_with_optional_salt(frontier_df, extensions_df, "via", salted).drop("via")
    )
    return pairs_df.groupBy("node", "ancestor").agg(F.min(distance).alias("distance"))


def _join_with_optional_salt(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salted: bool
) -> DataFrame:
    return (
        salted_join(left_df, right_df, join_key, "node")
        if salted
        else left_df.join(right_df, join_key)
    )
