"""Test CSV and JSON handling against Python's parsers using generated and exhaustive inputs."""

import csv
import io
import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, transform

from streamtally.functions import codecs, csv_text, json_text
from tests.brute_force import basics
from tests.frames import evaluate_column_function

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
TEXT = st.text(
    st.one_of(st.sampled_from(',"\r\n\\ '), st.characters(codec="utf-8")), max_size=8
)


def generate_all_strings(symbols, max_length):
    return [
        "".join(parts)
        for length in range(1, max_length + 1)
        for parts in itertools.product(symbols, repeat=length)
    ]


def document(text):
    return json_text.JsonDocument(text, json_text.parse_with_checksum(text))


def read_record(record):
    return transform(csv_text.split_cells(record), lambda cell: csv_text.unquote(cell))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(TEXT, min_size=3, max_size=3), min_size=20, max_size=40))
def test_csv_line_round_trip(spark, records):
    def round_trip(cells):
        line = csv_text.format_csv_line(cells[0], cells[1], cells[2])
        return read_record(csv_text.strip_line_ending(line))

    assert (
        evaluate_column_function(spark, round_trip, records, "array<string>") == records
    )


def test_csv_parsing_matches_python_for_all_short_inputs(spark):
    texts = generate_all_strings(["a", ",", '"', "\n", "\r\n"], 6)
    expected = [
        [r for r in csv.reader(io.StringIO(text, newline="")) if r] for text in texts
    ]
    actual = evaluate_column_function(
        spark, lambda t: transform(csv_text.split_records(t), read_record), texts
    )
    assert [case for case in zip(texts, actual, expected) if case[1] != case[2]] == []


def test_large_quoted_field_does_not_overflow_stack(spark):
    field = 'a",\n' * 200_000
    line = '"' + field.replace('"', '""') + '",b'
    records = evaluate_column_function(
        spark, lambda text: read_record(csv_text.split_records(text)[0]), [line]
    )
    assert records == [[field, "b"]]


def test_json_validation_matches_python_for_all_short_inputs(spark):
    def classify_json(text):
        parsed = document(text)
        is_valid = parsed.is_valid()
        is_array = json_text.array_elements(text).isNotNull()
        return array(is_valid, is_valid & parsed.is_object(), is_array)

    json_text.allow_duplicate_json_keys(spark)
    texts = generate_all_strings(["{", "}", "[", "]", ",", '"a":', "1", '""', " "], 4)
    values = map(basics.json_value, texts)
    expected = [
        [v is not basics.INVALID, isinstance(v, dict), isinstance(v, list)]
        for v in values
    ]
    actual = evaluate_column_function(spark, classify_json, texts)
    assert [case for case in zip(texts, actual, expected) if case[1] != case[2]] == []


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | TEXT, min_size=20, max_size=40))
def test_json_string_round_trip(spark, texts):
    def read_value(text):
        return document(text).field("value").text(absent="absent")

    serialized = evaluate_column_function(spark, json_text.json_object, texts)
    assert [json.loads(json_string) for json_string in serialized] == [
        {"value": text} for text in texts
    ]
    assert evaluate_column_function(spark, read_value, serialized) == texts
    assert (
        evaluate_column_function(
            spark, read_value, [json.dumps({"value": text}) for text in texts]
        )
        == texts
    )


def test_json_numbers_preserve_text_and_value(spark):
    numbers = [
        "7",
        "1.0",
        "-0.0",
        "0.0005",
        "1740970515.5",
        "-20000000.0",
        "1" * 25,
        "0.1",
    ]
    numbers += ["-0", "1.50", "1e2", "1" * 45, "0.12345678901234567891"]
    texts = [f'{{"value": {number}}}' for number in numbers]
    assert (
        evaluate_column_function(
            spark, lambda text: document(text).field("value").text(), texts
        )
        == numbers
    )
    values = evaluate_column_function(
        spark, lambda text: document(text).field("value").number(), texts
    )
    assert values == [float(number) for number in numbers]


def test_number_wrapping_preserves_array_validity_and_elements(spark):
    texts = [
        f"[{inner}]"
        for inner in generate_all_strings(
            ['"', "\\", "0", "1", "-", ".", "e", ",", "|"], 5
        )
    ]
    texts += ["[{1: 2}]", "[{1 : 2}]", '[{"1": [1e999, "2|"]}]']
    values = map(basics.json_value, texts)
    expected = [
        None if v is basics.INVALID else list(map(basics.as_json, v)) for v in values
    ]
    actual = evaluate_column_function(spark, json_text.array_elements, texts)
    # Python parses -0 as 0.
    actual = [
        row and ["0" if element == "-0" else element for element in row]
        for row in actual
    ]
    assert [case for case in zip(texts, actual, expected) if case[1] != case[2]] == []


def test_field_lookup_in_wide_objects_with_duplicate_keys(spark):
    names = [
        f"{prefix}{index}"
        for index in range(200)
        for prefix in ("a", "z", "\uffeb", "🦊")
    ]
    other_fields = ", ".join(f'"{name}": "{"x" * 100}"' for name in names * 2)
    texts = [
        f'{{"value": [1, 2], {other_fields}, "value": "last", {other_fields}}}',
        f" {{{other_fields}}}",
    ]
    json_text.allow_duplicate_json_keys(spark)
    actual = evaluate_column_function(
        spark, lambda text: document(text).field("value").text(absent="-"), texts
    )
    assert actual == ["last", "-"]


def test_utf8_decoding_matches_python_strict_mode(spark):
    boundary_bytes = [
        0x00,
        0x7F,
        0x80,
        0x8F,
        0x90,
        0xA0,
        0xBF,
        0xC0,
        0xC2,
        0xE0,
        0xED,
        0xF0,
        0xF4,
        0xF5,
    ]
    payloads = [
        bytes(sequence)
        for n in range(5)
        for sequence in itertools.product(boundary_bytes, repeat=n)
    ]
    decoded = evaluate_column_function(spark, codecs.decode_utf8, payloads, "binary")
    assert decoded == [basics.decode_payload(payload) for payload in payloads]


def test_decode_base64_returns_null_for_invalid_input(spark):
    payloads = [b"aGk=", b"", b"%%%", b"/w==", None]
    assert evaluate_column_function(
        spark, codecs.decode_base64, payloads, "binary"
    ) == ["hi", "", None, None, None]
