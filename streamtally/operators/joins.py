"""Null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, but adaptive query execution (AQE) splits a skewed partition only if
    both sides are shuffled immediately before the join, which null-safe equality forces.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
