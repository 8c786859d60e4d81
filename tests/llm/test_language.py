import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from streamtally.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharNgrams,
    count_ngrams,
    fit_ngram_models,
    compute_surprisals,
)
from streamtally.llm.language import LanguageIdentifier
from streamtally.llm.plans import document_languages
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    collect_dicts,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_cross_entropy(train_texts, text):
    counts = {
        3: Counter(
            ngram for train_text in train_texts for ngram in trigrams(train_text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in trigrams(text)) / len(
        trigrams(text)
    )


def test_cross_entropy_matches_reference_and_model_size_is_bounded(spark):
    train_texts = [
        generate_text(1, 200, "bb"),
        "  Zü, 12 STACH!",
        "",
        generate_text(2, 50, "bb"),
    ]
    counts = count_ngrams(
        create_df(spark, [(text, "bb") for text in train_texts], LABELLED_SCHEMA), 3
    )
    texts = [generate_text(3, 20, "bb"), generate_text(4, 20, "cc"), "Ж", "7 ach"]
    ngrams = CharNgrams(pa.array(texts), 3)
    (surprisals,) = compute_surprisals(
        fit_ngram_models(counts, 3, 10_000).values(), ngrams.distinct
    )
    assert ngrams.mean(surprisals) == pytest.approx(
        [reference_cross_entropy(train_texts, text) for text in texts]
    )

    pruned_model = fit_ngram_models(counts, 3, 60)["bb"]
    assert 30 < len(pruned_model.weights.hashes) <= 60
    assert pruned_model.spent.values.max() < 1


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(n, 5 + n, lang), lang) for lang in SYLLABLES for n in range(120)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("привет мир", None),
        rows[0],
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(
            create_df(spark, rows + edge_cases, LABELLED_SCHEMA), "gram"
        )
    )


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    known_rows = [
        (generate_text(900 + n, 3 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    known_rows.append(
        (f"{generate_text(1, 50, 'aa')} {generate_text(2, 200_000, 'cc')}", "cc")
    )
    unknown_rows = [
        ("привет мир " * 9, None),
        ("the quick brown fox jumps over the lazy dog", None),
    ]
    for row in collect_dicts(
        identifier.identify(
            create_df(spark, known_rows + unknown_rows, LABELLED_SCHEMA)
        )
    ):
        assert row["lang_pred"] in ([row["lang"]] if row["lang"] else SYLLABLES)
        assert row["rejected"] == (row["lang"] is None) == (row["score"] < 0.5)


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = create_texts_df(spark, enumerate(EDGE_CASE_TEXTS * 2))
    predictions = collect_dicts(
        identifier.identify(with_conflicting_columns(docs_df, "Score", "rejected"))
    )
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES
            assert 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    assert identifier.identify(create_texts_df(spark, [])).isEmpty()


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_df = create_df(
        spark, [("kalo mina", "b"), ("kalo mina", "a")], LABELLED_SCHEMA
    )
    result_df = LanguageIdentifier.fit(tied_df).identify(tied_df)
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_language_is_undetermined_without_labelled_training_data(spark):
    unlabelled_df = create_df(spark, [("kalo mina", None)], LABELLED_SCHEMA)
    result_df = LanguageIdentifier.fit(unlabelled_df).identify(unlabelled_df)
    assert collect_sorted_tuples(result_df, "lang_pred", "score", "rejected") == [
        ("und", 0, False)
    ]


def test_held_out_accuracy_on_stored_documents(spark, corpus_dir, stored):
    labels = dict(stored("documents", "doc_id", "lang"))
    predictions = collect_dicts(document_languages(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    held_out = [row for row in predictions if row["held_out"]]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in held_out) <= 0.01 * len(held_out)
