import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from streamtally.llm.decontamination import (
    ContaminationSettings,
    decontaminate,
    find_contamination,
)
from streamtally.llm.plans import benchmark_contamination
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

QUESTION = generate_text(1, 30)
ITEMS = [
    (10, QUESTION),
    (9, f"{generate_text(2, 5)} {' '.join(QUESTION.split()[10:25])}"),
    (3, "Short, item!"),
    (3, "Short, item!"),
    (4, "item"),
    (5, "a b a"),
    (6, "?!"),
    (7, None),
    (None, "nameless question"),
]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, QUESTION.upper().replace(" ", " - ")),
    (21, " ".join(QUESTION.split()[:12])),
    (22, " ".join(QUESTION.split()[:13])),
    (23, f"{generate_text(3, 300_000, 'bb')} {QUESTION}"),
    (24, "a b a b a short ITEM b a"),
    (24, "a b a b a short ITEM b a"),
    (25, "item" + " filler" * 19),
    (26, "item" + " filler" * 20),
    (None, "the nameless question"),
]


def brute_force_contamination(docs, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids)
        ), contaminated


def create_items_df(spark, items=ITEMS):
    return create_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_regardless_of_item_sharding(
    spark, automaton_bytes
):
    docs_df = with_conflicting_columns(
        create_texts_df(spark, DOCS), "N_HIT", "items", "longest"
    )
    settings = ContaminationSettings(automaton_bytes=automaton_bytes)
    result_df = find_contamination(docs_df, create_items_df(spark), settings)
    assert {"items", "longest", "row", "a.b`c"} < set(result_df.columns)
    expected = sorted(brute_force_contamination(DOCS, ITEMS), key=repr)
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_drops_contaminated_documents_and_strips_matches_below_threshold(spark):
    prefix = generate_text(4, 400, "bb")
    suffix = generate_text(5, 400, "cc")
    rows = [
        (1, f"{prefix}: {QUESTION}.\n{suffix}"),
        (2, QUESTION),
        (3, prefix),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, rows), "n_hit"
    ).withColumn("size", lit(-1))
    cleaned_df = decontaminate(docs_df, create_items_df(spark), length="size")
    assert cleaned_df.dtypes == docs_df.dtypes
    cleaned_text = f"{prefix}: .\n{suffix}"
    expected = [(1, cleaned_text, len(cleaned_text)), (3, prefix, -1), (4, None, -1)]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "size") == expected
    contamination_df = find_contamination(docs_df, create_items_df(spark))
    assert collect_sorted_tuples(contamination_df, "doc_id", "longest_match") == [
        (1, 30),
        (2, 30),
        (3, 0),
        (4, 0),
    ]
    assert (
        "Exchange"
        not in contamination_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_tables(spark):
    assert find_contamination(
        create_texts_df(spark, []), create_items_df(spark)
    ).isEmpty()
    docs_df = create_texts_df(spark, [(1, QUESTION)])
    assert collect_sorted_tuples(
        decontaminate(docs_df, create_items_df(spark, [])), "text"
    ) == [(QUESTION,)]


def test_stored_documents_match_brute_force(spark, corpus_dir, stored):
    reference_rows = brute_force_contamination(
        stored("documents", "doc_id", "text"), stored("benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_rows
    ]
    result_df = benchmark_contamination(spark, corpus_dir)
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(result_df, *result_df.columns[:6]) == sorted(
        expected, key=repr
    )
