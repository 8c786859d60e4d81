import hashlib
import random

import pytest

from streamtally.llm import frames
from streamtally.llm.plans import repeated_passages
from streamtally.llm.substrings import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_dicts,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_dedup_substrings(docs, window_size):
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]

    def iter_ngrams(doc_id, words):
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        return (
            (start, b" ".join(words[start : start + window_size])) for start in starts
        )

    min_doc_ids = {}
    for doc_id, words in docs:
        for _, ngram in iter_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, words in docs:
        removed_indices = set()
        for start, ngram in iter_ngrams(doc_id, words):
            if min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, docs, settings):
    docs_df = with_conflicting_columns(
        create_texts_df(spark, docs), "n_words", "spans", "doc", "version"
    )
    rows = collect_dicts(remove_duplicate_substrings(docs_df, settings))
    assert all(row["spans"] == row["doc"] == row["a.b`c"] == "mine" for row in rows)
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            (row["kept_text"] or "").encode().split(),
        )
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup_substrings(docs, settings.window), key=repr
    )
    assert all(row["kept_text"] == row["text"] for row in rows if not row["n_removed"])


def test_removes_injected_duplicates_with_broadcast_automata(spark):
    shared_text = generate_text(1, 50)
    long_text = generate_text(2, 7000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (
                100 + n,
                f"{generate_text(10 + n, n)} {shared_text}\n{generate_text(90 + n, 30)}",
            )
            for n in range(30)
        ),
        (200, shared_text.rpartition(" ")[0]),
        (201, shared_text.upper()),
        (-5, long_text),
        (202, long_text.replace(" ", "\t ")),
        (202, long_text.replace(" ", "\t ")),
        (202, f"same id, other text {shared_text}"),
        (203, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (204, "again " * 120),
        (205, "again " * 50),
        (None, long_text),
    ]
    assert_matches_brute_force(spark, docs, SubstringDedupSettings(shard_words=4000))


@pytest.mark.parametrize("window", [1, 9])
def test_removes_random_duplicates_with_routed_automata(spark, monkeypatch, window):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(window)
    docs = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randrange(30)))) for n in range(90)
    ]
    settings = SubstringDedupSettings(
        window, shard_words=60, broadcast_shards=0, lane_words=200
    )
    assert_matches_brute_force(spark, docs, settings)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], SubstringDedupSettings())


def test_stored_documents_match_brute_force(spark, corpus_dir, stored):
    expected = [
        (*id_and_counts, hashlib.sha256(b" ".join(kept_words)).hexdigest())
        for *id_and_counts, kept_words in brute_force_dedup_substrings(
            stored("documents", "doc_id", "text"), 50
        )
    ]
    result_df = repeated_passages(spark, corpus_dir)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert collect_sorted_tuples(result_df, *result_df.columns) == sorted(
        expected, key=repr
    )
