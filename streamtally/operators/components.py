"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains
shrink geometrically. Each step is an aggregation and a join, so the neighbours of a high-degree
node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from streamtally.operators.joins import null_safe_join
from streamtally.session import stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots get no row.

    ``edges`` must have the columns ``high`` and ``low``, with ``high > low`` in every row.
    """
    edges = stage(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(small_star(large_star(edges)), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return null_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("points"), count("*").alias("n")
    )
    return degrees_df.filter((col("points") == 1) & (col("n") > 1)).isEmpty()
