import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm.maxscore import InvertedIndex, SearchLayout, top_k_search
from streamtally.llm.plans import nearest_embeddings
from tests.frames import create_df
from tests.llm.corpora import (
    collect_sorted_tuples,
    with_conflicting_columns,
    write_dataset,
)

SPARSE_VECTOR_SCHEMA = "vec_id long, terms map<int, long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")

weights = st.integers(-9, 9) | st.sampled_from([2**62, -(2**62)])
sparse_vectors = st.dictionaries(st.integers(0, 7), weights, max_size=6)


def dot_product(left, right):
    return sum(weight * right.get(term, 0) for term, weight in left.items())


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = sorted(
            (-dot_product(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results, key=repr)


def search_embeddings(rows):
    vectors = {
        vec_id: {dim: math.floor(1024 * x) for dim, x in enumerate(embedding)}
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    return brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )


def build_postings(vectors):
    terms, values = (
        [list(getter(v)) for v in vectors] for getter in (dict.keys, dict.values)
    )
    return InvertedIndex(
        *(pa.array(lists, pa.list_(pa.int64())) for lists in (terms, values))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(sparse_vectors, min_size=1, max_size=12),
    sparse_vectors,
    st.integers(-30, 90),
)
def test_pruning_keeps_exactly_the_rows_meeting_score_threshold(
    vectors, query, min_score
):
    terms, values = (np.array(list(part), np.int64) for part in (query, query.values()))
    rows, scores = build_postings(vectors).reaching(terms, values, min_score)
    expected = {
        i: score
        for i, vector in enumerate(vectors)
        if (score := dot_product(query, vector)) >= min_score
    }
    assert dict(zip(rows.tolist(), scores.tolist(), strict=True)) == expected


def test_non_essential_terms_are_probed_only_for_competitive_rows(monkeypatch):
    postings = build_postings([{0: 50, 1: 1}, *[{1: 2}] * 1000])
    probed_rows = []
    original_probe = postings._probe
    monkeypatch.setattr(
        postings,
        "_probe",
        lambda term_index, rows: probed_rows.extend(rows)
        or original_probe(term_index, rows),
    )
    rows, scores = postings.reaching(np.array([0, 1]), np.array([1, 1]), needed=10)
    assert (rows.tolist(), scores.tolist(), probed_rows) == ([0], [51], [0])


def test_search_across_shards_and_blocks_matches_brute_force_with_ties(spark):
    rng = random.Random(5)
    vectors = {
        vec_id: {rng.randrange(30): rng.randint(-3, 3) for _ in range(vec_id % 7)}
        for vec_id in range(2500)
    }
    vectors |= {vec_id: {1: 2, 2: 2} for vec_id in range(0, 2500, 3)}
    vectors_df = with_conflicting_columns(
        create_df(spark, vectors.items(), SPARSE_VECTOR_SCHEMA), "id", "shard", "score"
    )
    layout = SearchLayout(shard_rows=(900, 900), block_queries=20)
    result_df = top_k_search(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 7, layout
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_search(
        vectors, range(0, 2500, 50), 7
    )


def test_edge_case_embeddings_match_brute_force(spark, tmp_path):
    rows = [
        (0, [0.5, -0.25]),
        (0, [0.5, -0.25]),
        (-100, [-(2.0**-20), 0.0]),
        (1, None),
        (100, [math.nan, 1.0]),
        (2, [-math.inf, 1.0]),
        (3, [None, 1.0]),
        (4, []),
        (5, [-1.0]),
        (200, [2.0**24, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_df(spark, rows, "vec_id long, embedding array<float>")
    result_df = nearest_embeddings(
        spark, write_dataset(tmp_path, embeddings=embeddings_df)
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == search_embeddings(rows)


def test_scores_overflowing_int64_are_ranked_but_null(spark):
    vectors_df = create_df(
        spark,
        [(0, {0: 2**40}), (1, {0: -(2**40)}), (2, {0: 1}), (3, {0: 2**41})],
        SPARSE_VECTOR_SCHEMA,
    )
    result_df = top_k_search(vectors_df, vectors_df.filter("vec_id = 0"), 5)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (0, 1, 3, None),
        (0, 2, 2, 2**40),
        (0, 3, 1, None),
    ]


def test_empty_tables(spark):
    empty_df = create_df(spark, [], SPARSE_VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, {0: 1})], SPARSE_VECTOR_SCHEMA)
    assert top_k_search(empty_df, single_row_df, 3).isEmpty()
    assert top_k_search(single_row_df, empty_df, 3).isEmpty()


def test_stored_embeddings_match_brute_force(spark, corpus_dir, stored):
    result_df = nearest_embeddings(spark, corpus_dir)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == search_embeddings(
        stored("embeddings", "vec_id", "embedding")
    )
