"""Top-k selection for any sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from streamtally.functions.numeric import safe_percent
from streamtally.operators.joins import null_safe_join

DEFAULT_TOP_K = 5

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame, order: Sequence[Column], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their 1-based rank as ``place``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle, so
    large groups do not cause skew. The session's threshold for this is raised if ``k`` needs it.
    """
    conf = df.sparkSession.conf
    if k >= int(conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        conf.set(_WINDOW_GROUP_LIMIT_CONF, k + 1)
    if not within:
        df = df.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return (
        df.withColumn("place", rank)
        .filter(col("place") <= k)
        .withColumn("place", col("place").cast("long"))
    )


def top_k_with_share(
    counts: DataFrame,
    key: str,
    count_col: str,
    within: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each group's top ``k`` keys by ``count_col``, with ``share_pct`` of its total."""
    top_keys = top_k_per_group(counts, [desc(count_col), asc(key)], k, within)
    totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
    return (
        null_safe_join(top_keys, totals, within)
        .withColumn("share_pct", safe_percent(count_col, "_total"))
        .drop("_total")
    )
