"""Clustering of misspelled labels, linking those at an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    substr,
    when,
)

from streamtally.functions.columns import sha256_digest
from streamtally.operators.components import find_connected_components
from streamtally.operators.joins import null_safe_join
from streamtally.operators.sequences import assign_sequence
from streamtally.session import checkpoint, parallelism

BLOCK_LENGTH = 512


def merge_misspellings(counts_df: DataFrame, key: str) -> DataFrame:
    """Add each key's ``family`` and that family's total attempts and successes.

    Two keys are linked if they differ by one code point insertion, deletion or substitution. A
    family is a connected component of these links, named after its key with the most attempts.
    """
    sortable_df = checkpoint(counts_df).withColumn("_rarity", -col("attempts"))
    nodes_df = checkpoint(assign_sequence(sortable_df, ["_rarity", key], "node"))
    components_df = find_connected_components(_build_edit_edges(nodes_df, key))
    members_df = nodes_df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return with_family_totals(members_df, key).drop("root", "node", "_rarity")


def with_family_totals(members_df: DataFrame, key: str) -> DataFrame:
    """Add the family name and totals, aggregated over rows with the same ``root``."""
    families_df = members_df.groupBy("root").agg(
        min_by(key, "node").alias("family"),
        F.sum("attempts").alias("family_attempts"),
        F.sum("successes").alias("family_successes"),
    )
    return null_safe_join(members_df, families_df, ["root"])


def _build_edit_edges(nodes_df: DataFrame, key: str) -> DataFrame:
    """Build edges with the connectivity of the single-edit graph, without pairwise comparisons.

    Each string is expanded into patterns with one wildcard at every possible position, either
    replacing a code point or inserted between two. Strings are one edit apart if and only if they
    share a pattern. All strings with the same pattern form a clique, so linking each one to the
    lowest node ID is sufficient.
    """
    patterns_df = _build_wildcard_patterns(
        nodes_df.repartition(parallelism(nodes_df.sparkSession), "node"), key
    )
    shared_patterns_df = (
        patterns_df.groupBy("hole", "rest")
        .agg(F.min("node").alias("low"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    # Use a sort-merge join: Spark underestimates exploded rows and might otherwise broadcast them.
    return (
        patterns_df.join(shared_patterns_df.hint("merge"), ["hole", "rest"])
        .filter(col("node") != col("low"))
        .select(col("node").alias("high"), "low")
    )


def _build_wildcard_patterns(nodes_df: DataFrame, key: str) -> DataFrame:
    """Return patterns as a wildcard position (``hole``) and a hash of the remainder (``rest``).

    Patterns are generated block by block. The text outside a block is hashed once for all of the
    block's positions, which avoids rescanning a long string for each one. ``width`` is the number
    of code points that the wildcard replaces.
    """
    start = col("start")
    width = col("width")
    offset = col("at")
    block_starts = sequence(lit(0), length(key), lit(BLOCK_LENGTH))
    outside_text = concat(
        left(key, start), substr(key, start + BLOCK_LENGTH + width + 1)
    )
    blocks_df = (
        nodes_df.withColumn("start", explode(block_starts))
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("block", substr(key, start + 1, BLOCK_LENGTH + width))
        .withColumn(
            "outside", when(outside_text == "", "-").otherwise(sha2(outside_text, 256))
        )
        .withColumn("last", least(length("block") - width, lit(BLOCK_LENGTH - 1)))
        .filter(col("last") >= 0)
    )
    remainder = concat(
        "outside", left("block", offset), substr("block", offset + width + 1)
    )
    return blocks_df.withColumn("at", explode(sequence(lit(0), "last"))).select(
        "node", (start + offset).alias("hole"), sha256_digest(remainder).alias("rest")
    )
