"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

A vector maps terms to signed integer weights. Each query term has an upper bound on its score
contribution. Terms whose combined upper bounds cannot reach the current k-th best score are
*non-essential*. Only the posting lists of essential terms are traversed. Non-essential lists are
probed in descending order of upper bound, and only for candidates that can still enter the top k.

Queries are split into blocks and vectors into shards, both of bounded size. Each (shard, block)
pair returns its local top k per query, and the results are merged. Nothing is broadcast or
collected.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from streamtally.functions.columns import named
from streamtally.llm.tasks import prepare_workers
from streamtally.session import parallelism, stage

# Each shard is indexed in two segments. The small first one sets the second's pruning threshold.
FIRST_SEGMENT_ROWS = 512

_MAX_LONG = 2**63 - 1
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "magnitude": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings: the number of vectors and queries a task processes at once.

    Shards are sized to match the cluster's parallelism, within the ``shard_rows`` range. These
    settings do not affect the results.
    """

    shard_rows: tuple[int, int] = (8 * 1024, 64 * 1024)
    block_queries: int = 8 * 1024


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Convert a dense vector to a term map from each index ``i`` to ``floor(scale * x[i])``.

    Returns null if the vector is null or contains a null or non-finite component.
    """
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    terms = transform(values, lambda x, i: struct(i, floor(x * scale)))
    return when(is_finite, map_from_entries(terms))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
    id_col: str = "vec_id",
    terms_col: str = "terms",
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ID and a map of integer terms; other columns are ignored. Vectors
    with the query's own ID are excluded, and ties are broken by ascending ID. If there are fewer
    than ``k`` candidates, all are returned.

    Missing terms and null weights count as 0, so an empty map scores 0. Rows with a null ID or map
    are dropped, and rows are deduplicated by ID, keeping the greatest vector. Scores that overflow
    64 bits are ranked but returned as null. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors, queries = (
        _deduplicate_vectors(df, id_col, terms_col) for df in (vectors, queries)
    )
    n_vectors, (min_rows, max_rows) = vectors.count(), layout.shard_rows
    n_shards = (
        math.ceil(
            n_vectors / min(max(n_vectors / parallelism(spark), min_rows), max_rows)
        )
        or 1
    )
    n_blocks = math.ceil(queries.count() / layout.block_queries) or 1

    def hash_to_bucket(n: int) -> Column:
        return pmod(xxhash64("id"), lit(n)).cast("int")

    def explode_buckets(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def group_by_shard_block(df: DataFrame, shard: Column, block: Column):
        keyed = df.withColumn("shard", shard).withColumn("block", block)
        return keyed.repartition(parallelism(spark), "shard", "block").groupBy(
            "shard", "block"
        )

    candidates = (
        group_by_shard_block(
            vectors, hash_to_bucket(n_shards), explode_buckets(n_blocks)
        )
        .cogroup(
            group_by_shard_block(
                queries, explode_buckets(n_shards), hash_to_bucket(n_blocks)
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id long, vec_id long, score long, magnitude double",
        )
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("magnitude"), desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class InvertedIndex:
    """An inverted index mapping each term to a posting list of rows in ascending order."""

    def __init__(self, terms: pa.ListArray, weights: pa.ListArray) -> None:
        self.n_rows = len(terms)
        rows = np.repeat(np.arange(len(terms)), terms.value_lengths())
        terms = terms.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        self.weights = weights.flatten().to_numpy()[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.bounds = np.append(starts, len(order))
        self.extremes = np.stack(
            [ufunc.reduceat(self.weights, starts) for ufunc in (np.minimum, np.maximum)]
        )

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, needed: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows scoring at least ``needed`` for the query, along with their scores."""
        indices = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > indices
        indices = indices[is_indexed]
        weights = weights[is_indexed]
        extremes = self.extremes[:, indices]
        if np.abs(extremes * weights.astype(float)).sum() > _MAX_LONG / 2:
            weights = weights.astype(object)
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        # Entry i is the maximum total contribution of the i terms with the lowest upper bounds.
        cumulative_bounds = [0, *itertools.accumulate(upper_bounds[order].tolist())]
        n_nonessential = sum(bound < needed for bound in cumulative_bounds[1:])
        slices = list(
            map(slice, self.bounds[indices[order]], self.bounds[indices[order] + 1])
        )
        weights = weights[order, None]

        scores = np.zeros(self.n_rows, weights.dtype)
        for postings, weight in zip(
            slices[n_nonessential:], weights[n_nonessential:], strict=True
        ):
            np.add.at(scores, self.rows[postings], self.weights[postings] * weight)
        rows = np.flatnonzero(scores >= needed - cumulative_bounds[n_nonessential])
        scores = scores[rows]
        for term_idx in reversed(range(n_nonessential)):
            if not len(rows):
                break
            scores += self._probe(slices[term_idx], rows) * weights[term_idx]
            competitive = np.flatnonzero(scores >= needed - cumulative_bounds[term_idx])
            rows = rows[competitive]
            scores = scores[competitive]
        return rows, scores

    def _probe(self, postings: slice, rows: np.ndarray) -> np.ndarray:
        """Look up each row's weight in a posting list, returning 0 for missing rows."""
        posting_rows = self.rows[postings]
        weights = self.weights[postings]
        if len(posting_rows) == self.n_rows:
            return weights[rows]
        indices = np.searchsorted(posting_rows[:-1], rows)
        return weights[indices] * (posting_rows[indices] == rows)


def _deduplicate_vectors(df: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    df = df.select(named(id_col).cast("long"), named(terms_col).cast("map<long, long>"))
    weights = transform(map_values("terms"), lambda weight: coalesce(weight, lit(0)))
    vector = struct(map_keys("terms").alias("terms"), weights.alias("weights"))
    deduped = (
        df.toDF("id", "terms").dropna().groupBy("id").agg(F.max(vector).alias("vector"))
    )
    return stage(deduped.select("id", "vector.*"), "vectors")


def _search_shard(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    segments = list(_build_indexes(vectors.sort_by("id")))
    results = []
    for query_id, terms, weights in zip(
        *queries.select(["id", "terms", "weights"]), strict=True
    ):
        query = query_id.as_py(), terms.values.to_numpy(), weights.values.to_numpy()
        for vec_id, score in _search_query(segments, k, *query):
            values = (
                query_id.as_py(),
                vec_id,
                score if abs(score) <= _MAX_LONG else None,
                float(score),
            )
            results.append(dict(zip(_RESULT_SCHEMA.names, values, strict=True)))
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)


def _build_indexes(vectors: pa.Table) -> Iterator[tuple[np.ndarray, InvertedIndex]]:
    for segment in filter(
        len, [vectors[:FIRST_SEGMENT_ROWS], vectors[FIRST_SEGMENT_ROWS:]]
    ):
        terms = segment["terms"].combine_chunks()
        weights = segment["weights"].combine_chunks()
        yield segment["id"].to_numpy(), InvertedIndex(terms, weights)


def _search_query(
    segments: list[tuple[np.ndarray, InvertedIndex]],
    k: int,
    query_id: int,
    terms: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Return the top ``k`` (ID, score) pairs for one query.

    IDs are in ascending order, so later segments lose ties and must exceed the k-th best score.
    """
    best_ids = best_scores = np.zeros(0, np.int64)
    for ids, index in segments:
        min_score = int(best_scores[-1]) + 1 if len(best_scores) == k else -math.inf
        rows, scores = index.reaching(terms, weights, min_score)
        not_self_match = ids[rows] != query_id
        best_ids = np.concatenate([best_ids, ids[rows][not_self_match]])
        best_scores = np.concatenate([best_scores, scores[not_self_match]])
        top_indices = np.argsort(-best_scores, kind="stable")[:k]
        best_ids = best_ids[top_indices]
        best_scores = best_scores[top_indices]
    return zip(best_ids.tolist(), best_scores.tolist(), strict=True)
