from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from streamtally.session import stage
from tests.frames import create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    collect_dicts,
    with_conflicting_columns,
    write_dataset,
)

ITEM_SCHEMA = "item_id long, text string"
SOURCES = ("web", "web", "web", "books", None)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    question = generate_text(1000, 25)
    long_text = generate_text(1001, 20_000)
    clean_rows = [
        (n, generate_text(n, 150, lang), lang if n % 9 else None, SOURCES[n % 5])
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    injected_rows = [
        (200, None, "aa", "web"),
        (201, "", None, None),
        (202, "совсем другой язык " * 20, None, "web"),
        (210, clean_rows[0][1].upper(), "aa", "web"),
        (211, f"{long_text} {question} kalo", "aa", "web"),
        clean_rows[1],
        (220, f"{generate_text(1002, 50)} {question}", "aa", "web"),
        (150, f"{long_text} {question}", "aa", "web"),
    ]
    docs_df = create_df(spark, clean_rows + injected_rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text")
    )
    docs_df = with_conflicting_columns(
        docs_df, "rejected", "score", "fingerprint", "n_hit", "copies"
    )
    data_dir = write_dataset(
        tmp_path, benchmark=create_df(spark, [(1, question)], ITEM_SCHEMA)
    )

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(run_stage(spark, docs_df, data_dir))
        stage_outputs.append(collect_dicts(docs_df))
    language_filtered, deduplicated, decontaminated, mixed, written = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert decontaminated == Counter([*range(120), 150])
    assert deduplicated == decontaminated + Counter([220])
    assert language_filtered == deduplicated + Counter([1, 210, 211])
    cleaned_row = next(row for row in stage_outputs[2] if row["doc_id"] == 150)
    assert (cleaned_row["text"], cleaned_row["n_chars"]) == (
        f"{long_text} ",
        len(long_text) + 1,
    )
    assert set(mixed) < set(decontaminated)
    assert max(mixed.values()) == 3
    assert written == mixed


def test_empty_input(spark, tmp_path):
    tables = {
        "documents": create_df(spark, [], DOCUMENT_SCHEMA),
        "benchmark": create_df(spark, [], ITEM_SCHEMA),
    }
    result_df = corpus_pipeline.run_pipeline(spark, write_dataset(tmp_path, **tables))
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.isEmpty()
