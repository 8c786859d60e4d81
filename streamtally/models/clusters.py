"""Deterministic k-means clustering that is independent of row order and partitioning.

MLlib's initialization samples each partition, so its result depends on the partitioning, and it
may return empty clusters. Here k-means++ sampling is driven by a hash of each row's id, and empty
clusters are reseeded. Each step is a single aggregation that returns at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
)

from streamtally.session import checkpoint

Centroid = tuple[float, ...]

MAX_ITERATIONS = 300
# Round means to this many digits to remove floating-point noise caused by summation order.
_SIGNIFICANT_DIGITS = 10


def assign_kmeans_clusters(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``cluster_no``, numbered from 0 in order of each cluster's minimum ``id_col``.

    Features are scaled to unit variance. Produces ``k`` clusters unless there are fewer distinct
    rows. At convergence, at most a ``tolerance`` fraction of rows is closer to another centroid.
    """
    df = checkpoint(df)
    points_df = df.withColumn("_point", _standardize_features(df, feature_cols))
    centroids = _seed_centroids(points_df, id_col, [], k)
    if not centroids:
        return df.withColumn("cluster_no", lit(0))

    prev_assignment, min_ids = lit(-1), []
    for _ in range(MAX_ITERATIONS):
        assignment = _nearest_centroid(centroids)
        stats_df = points_df.groupBy(assignment.alias("center")).agg(
            array(*(avg(col("_point")[i]) for i in range(len(feature_cols)))).alias(
                "mean"
            ),
            count("*").alias("size"),
            count_if(assignment != prev_assignment).alias("moved"),
            F.min(id_col).alias("lowest_id"),
        )
        stats = sorted(stats_df.collect())
        n_reassigned = sum(row.moved for row in stats)
        n_rows = sum(row.size for row in stats)
        if len(min_ids) == len(centroids) and n_reassigned <= tolerance * n_rows:
            labels = [sorted(min_ids).index(min_id) for min_id in min_ids]
            return points_df.withColumn(
                "cluster_no", lit(labels)[prev_assignment]
            ).drop("_point")
        prev_assignment, min_ids = assignment, [row.lowest_id for row in stats]
        means = [
            tuple(round(value, _SIGNIFICANT_DIGITS) for value in row.mean)
            for row in stats
        ]
        centroids = _seed_centroids(points_df, id_col, means, len(centroids))
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} iterations.")


def _standardize_features(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    feature_stats = df.agg(
        *(struct(F.min(name), F.max(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    return array(
        *(
            (
                lit(0.0)
                if low == high
                else (col(name) - low) / float(f"{stddev:.{_SIGNIFICANT_DIGITS}g}")
            )
            for name, (low, high, stddev) in zip(feature_cols, feature_stats)
        )
    )


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return the squared Euclidean distance from the row's point to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(_point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)) - 1


def _seed_centroids(
    points_df: DataFrame, id_col: str, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Sample additional centroids, weighted by squared distance to the nearest one (k-means++)."""
    exp_variate = -log((pmod(xxhash64(id_col), lit(2**52)) + 0.5) / 2**52)
    while len(centroids) < k:
        weight = array_min(_squared_distances(centroids)) if centroids else lit(1.0)
        sampled_row = (
            points_df.filter(weight > 0).orderBy(exp_variate / weight, id_col).first()
        )
        if sampled_row is None:
            break
        centroids = [*centroids, tuple(sampled_row["_point"])]
    return centroids
