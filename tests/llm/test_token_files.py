import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamtally.llm import simple8b, tokenizing
from streamtally.llm.plans import TOKENIZER_FILE, document_tokens
from streamtally.llm.token_files import TokenFile, read_tokens, write_tokens
from streamtally.llm.tokenizing import TokenizerSpec
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_dicts,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def load(filename, by_word):
    spec = TokenizerSpec.from_file(f"{os.environ['TOKENIZER_DIR']}/{filename}", by_word)
    reference_tokenizer = Tokenizer.from_str(spec.definition)
    return (
        spec,
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


@pytest.fixture(scope="module")
def word_tokenizer():
    return load(TOKENIZER_FILE, by_word=True)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=6))
def test_simple8b_round_trips_any_bit_width_and_decodes_blocks_independently(runs):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(0, 1 << bit_width, count, np.uint64) for bit_width, count in runs
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *chunks])
    words, block_sizes = simple8b.encode(values)
    assert simple8b.decode(words).tolist() == values.tolist()
    blocks = [
        tuple(simple8b.decode(block))
        for block in np.split(words, np.cumsum(block_sizes))[:-1]
    ]
    assert blocks == list(itertools.batched(values, simple8b.BLOCK_VALUES))


def test_simple8b_packs_maximum_values_per_word():
    def encode_to_words(*values):
        return simple8b.encode(np.array(values, np.uint64))[0].tolist()

    assert encode_to_words(*[1] * 60) == [0x2FFF_FFFF_FFFF_FFFF]
    assert encode_to_words(0xABC, 1, 2, 3, 4, 0xFFFFF, 5, 6) == [
        0xB004003002001ABC,
        0xD0000600005FFFFF,
    ]
    assert encode_to_words(0x9000_0000_0000_0007) == [0xF000_0000_0000_0007, 9]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aΣİ's \t\n\x0b\x1c\x85́ é1!"), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    spec, encode = word_tokenizer
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 40)
        token_ids, counts = spec.encode(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, np.cumsum(counts))[:-1]] == [
        *map(encode, texts)
    ]


def test_by_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="each word by itself"):
        load(BYTE_LEVEL_FILE, by_word=True)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), (BYTE_LEVEL_FILE, False)]
)
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, name, by_word
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, generate_text(n, 9 * n)) for n in range(40)),
    ]
    docs += [
        (70, "said twice"),
        (70, "said twice"),
        (71, generate_text(1, 30_000)),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, docs[::-1]), "id", "tie", "ids"
    )
    (spec, encode), output_dir = load(name, by_word), tmp_path / "token files"
    write_tokens(docs_df, str(output_dir), spec, end_id=2, file_tokens=2000)
    assert len(list(output_dir.glob("*.s8b"))) > 8
    # Simulate a partial file left by a task on a lost executor.
    (output_dir / "tokens-lost.s8b").write_bytes(b"half a file")

    rows = sorted(
        collect_dicts(read_tokens(spark, str(output_dir))), key=lambda row: row["start"]
    )
    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in rows]
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in docs]
    assert token_ids == [[*encode(text), 2] for _, text in docs]
    assert [row["start"] for row in rows] == [
        0,
        *itertools.accumulate(map(len, token_ids[:-1])),
    ]


def test_token_file_supports_range_reads_and_detects_truncation(
    spark, tmp_path, word_tokenizer
):
    (spec, encode), text = word_tokenizer, generate_text(1, 2000)
    write_tokens(create_texts_df(spark, [(1, text)]), str(tmp_path), spec, end_id=2)
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.s8b"))
    token_file = TokenFile(pa.BufferReader(content))
    for start, end in [(0, 1), (511, 513), (512, 1024), (700, 2900)]:
        assert token_file.ids(start, end).tolist() == encode(text)[start:end]
    assert len(content) < 3 * len(encode(text))
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(content[:-8]))


def test_empty_input(spark, tmp_path, word_tokenizer):
    write_tokens(create_texts_df(spark, []), str(tmp_path), word_tokenizer[0], end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_stored_documents_match_reference_tokenizer(
    spark, corpus_dir, stored, word_tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(stored("documents", "doc_id", "text")):
        token_ids = np.array([*word_tokenizer[1](text), 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    result_df = document_tokens(spark, corpus_dir)
    assert collect_sorted_tuples(result_df, *result_df.columns) == sorted(
        expected, key=repr
    )
