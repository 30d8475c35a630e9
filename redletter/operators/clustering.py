"""K-means that guarantees exactly k clusters and convergence to a given tolerance.

MLlib's k-means guarantees neither, and its result depends on how the input is partitioned.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    xxhash64,
)

Centroids = list[list[float]]


def k_means(
    df: DataFrame, vector_col: str, k: int, unsettled_share: float = 0.02
) -> DataFrame:
    """Add a zero-based ``cluster`` id and the ``distance`` from ``vector_col`` to its centroid.

    No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct vectors.
    Iteration stops when at most ``unsettled_share`` of the points are closer to another cluster's
    centroid. Each iteration is one aggregation over ``df`` that collects ``k`` rows.
    """
    seeds = (
        df.select(vector_col)
        .distinct()
        .orderBy(xxhash64(vector_col), vector_col)
        .take(k)
    )
    if not seeds:
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    prev_centroids, centroids = None, [row[vector_col] for row in seeds]
    while True:
        clusters = _compute_cluster_stats(df, vector_col, centroids, prev_centroids)
        n_reassigned = sum(cluster.moved for cluster in clusters.values())
        if prev_centroids and n_reassigned <= unsettled_share * sum(
            c.size for c in clusters.values()
        ):
            break
        if len(clusters) == len(centroids):
            prev_centroids, centroids = centroids, [
                clusters[i].mean for i in range(len(centroids))
            ]
        else:
            prev_centroids, centroids = None, _reseed_empty_cluster(
                df, vector_col, centroids, set(clusters)
            )

    assigned_df = df.withColumn(
        "cluster",
        _nearest_centroid_index(_squared_distances(vector_col, prev_centroids)),
    )
    squared_distance = get(_squared_distances(vector_col, centroids), col("cluster"))
    return assigned_df.withColumn("distance", sqrt(squared_distance))


def _compute_cluster_stats(
    df: DataFrame,
    vector_col: str,
    centroids: Centroids,
    prev_centroids: Centroids | None,
) -> dict[int, Row]:
    """Return each non-empty cluster's size, mean and number of points reassigned to it."""
    distances_df = df.select(
        vector_col,
        _squared_distances(vector_col, centroids).alias("now"),
        _squared_distances(vector_col, prev_centroids or centroids).alias("before"),
    )
    means_sql = ", ".join(
        f"avg(`{vector_col}`[{dim}])" for dim in range(len(centroids[0]))
    )
    is_reassigned = array_min("now") < get(
        "now", _nearest_centroid_index(col("before"))
    )
    stats_df = distances_df.groupBy(
        _nearest_centroid_index(col("now")).alias("number")
    ).agg(
        count("*").alias("size"),
        expr(f"array({means_sql})").alias("mean"),
        count_if(is_reassigned).alias("moved"),
    )
    return {cluster.number: cluster for cluster in stats_df.collect()}


def _reseed_empty_cluster(
    df: DataFrame, vector_col: str, centroids: Centroids, non_empty_ids: set[int]
) -> Centroids:
    """Replace one empty cluster's centroid with the point farthest from its nearest centroid."""
    min_squared_distance = array_min(_squared_distances(vector_col, centroids))
    farthest_point = df.orderBy(min_squared_distance.desc(), vector_col).first()[
        vector_col
    ]
    empty_id = min(set(range(len(centroids))) - non_empty_ids)
    return [
        farthest_point if i == empty_id else centroid
        for i, centroid in enumerate(centroids)
    ]


def _squared_distances(vector_col: str, centroids: Centroids) -> Column:
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'ARRAY<ARRAY<DOUBLE>>')"
    squared_diffs_sql = f"zip_with(centre, `{vector_col}`, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform({centroids_sql}, centre -> aggregate({squared_diffs_sql}, 0D, (sum, x) -> sum + x))"
    )


def _nearest_centroid_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")
