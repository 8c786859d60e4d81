"""Tests for WARC parsing and revisit resolution. All archives, valid or corrupt, are synthetic."""

import gzip
import random

from streamtally.llm.revisits import canonical_url, resolve_revisits
from streamtally.llm.warc import parse_archives, read_warc
from tests.frames import evaluate_column_function, create_df
from tests.llm.corpora import (
    collect_dicts,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_warc_record(warc_type, record_id, url, seconds, block, *fields):
    date = (
        "never"
        if seconds is None
        else f"2025-03-09T07:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        *fields,
    ]
    headers += [f"WARC-Target-URI: <{url}>"] if url else []
    lines = ["WARC/1.1", *headers, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + body


def make_response_record(
    record_id, url, seconds, headers=(), body=b"", status=200, fields=()
):
    return make_warc_record(
        "response",
        record_id,
        url,
        seconds,
        make_http_response(status, headers, body),
        *fields,
    )


def make_revisit_record(record_id, url, seconds, headers=()):
    return make_warc_record(
        "revisit", record_id, url, seconds, make_http_response(304, headers), PROFILE
    )


def parsed(spark, *archives):
    return parse_archives(create_df(spark, zip(archives), "content binary"))


def test_canonical_url_normalizes_url_variants(spark):
    cases = {
        "HTTP://User@Host.Test:80": "http://host.test/",
        "https://h.test:443/A/b?z=1&utm_source=x&a=2&a=1#top": "https://h.test/A/b?a=2&a=1&z=1",
        "https://host.test:80/?gclid=1&": "https://host.test:80/",
        "dns:host.test": None,
        None: None,
    }
    assert evaluate_column_function(spark, canonical_url, cases) == list(cases.values())


def test_read_warc_splits_by_content_length_and_reports_corruption(spark, tmp_path):
    nested_payload = b"\xff\x00\r\n\r\n" + make_response_record("inner", "http://h/", 1)
    first_record = make_response_record(
        "a", "http://h/", 1, ["X-Long: one", "\ttwo", "Link: <a:b>"], nested_payload
    )
    last_record = make_warc_record("resource", "b", None, None, b"plain")
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(last_record) + b"\x1f\x8b"
    )
    corrupt_archive = (
        b"junk\nmore\n" + last_record + b"WARC/1.1\r\n\r\nx\n" + first_record[:-20]
    )
    (tmp_path / "two.warc").write_bytes(corrupt_archive)
    result_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_tuples(result_df, "record_id", "damage") == [
        ("a", "cut short"),
        ("a", None),
        ("b", None),
        ("b", None),
        (None, "broken compression"),
        (None, "no usable length"),
        (None, "text outside a record"),
    ]
    (valid_row,) = collect_dicts(result_df.filter("record_id = 'a' AND damage IS NULL"))
    assert (valid_row["status"], valid_row["target_uri"], valid_row["payload"]) == (
        200,
        "http://h/",
        nested_payload,
    )
    assert [[*h.values()] for h in valid_row["headers"]] == [
        ["x-long", "one two"],
        ["link", "<a:b>"],
    ]


def test_revisits_check_http_validators_and_merge_only_allowed_headers(spark):
    url, body = "http://h/p", b"x" * 3_000_000
    original_headers = [
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
    ]
    revisit_headers = ['etag: W/"1"', "Content-Length: 0", "VARY: c"]
    records = [
        make_response_record("old", url, 10, original_headers, b"loses the tie"),
        *[make_response_record("original", url, 10, original_headers, body)] * 2,
        make_response_record("missing", url, 11, status=404),
        make_response_record("partial", url, 12, fields=["WARC-Truncated: length"]),
        make_response_record("undated", url, None),
        make_response_record("nowhere", None, 1),
        *[make_revisit_record("weak", "HTTP://H:80/p#x", 20, revisit_headers)] * 2,
        make_revisit_record(
            "other tag", url, 20, ['ETag: "2"', "Last-Modified: Monday"]
        ),
        make_revisit_record("other date", url, 20, ["Last-Modified: Friday"]),
        make_response_record(
            "plain 304", url, 20, ["Last-Modified: Monday"], status=304
        ),
        make_warc_record("revisit", "bare", url, 20, b"", PROFILE),
        make_warc_record(
            "revisit",
            "other profile",
            url,
            20,
            b"",
            "WARC-Profile: identical-payload-digest",
        ),
        make_revisit_record("same time", url, 10),
        make_revisit_record("no time", url, None),
        make_revisit_record("no url", None, 20),
    ]
    captures_df = with_conflicting_columns(
        parsed(spark, b"".join(records), None, b""), "url", "capture"
    )
    resolved_rows = collect_dicts(resolve_revisits(captures_df))
    assert sorted((row["record_id"], row["outcome"]) for row in resolved_rows) == [
        ("bare", "assumed"),
        ("no time", "no_original"),
        ("no url", "no_original"),
        ("other date", "mismatch"),
        ("other tag", "mismatch"),
        ("plain 304", "validated"),
        ("same time", "no_original"),
        *[("weak", "validated")] * 2,
    ]
    for row in resolved_rows:
        assert row["payload"] == (
            body if row["outcome"] in ("validated", "assumed") else None
        )
    merged_headers = next(
        row["headers"] for row in resolved_rows if row["record_id"] == "weak"
    )
    expected = ["last-modified: Monday", "content-length: 9", 'etag: W/"1"', "vary: c"]
    assert [
        f"{header['name']}: {header['value']}" for header in merged_headers
    ] == expected


def test_skewed_url_is_sliced_and_matches_brute_force(spark, tiny_slices):
    rng = random.Random(3)
    captures = [
        (
            f"r{n}",
            f"http://h/{max(0, rng.randint(-9, 9))}",
            rng.randrange(900),
            n % 25 == 0,
        )
        for n in range(1500)
    ]
    archives = [
        (
            make_response_record(record_id, url, seconds, body=record_id.encode())
            if is_response
            else make_revisit_record(record_id, url, seconds)
        )
        for record_id, url, seconds, is_response in captures
    ]
    expected = []
    for record_id, url, seconds, is_response in captures:
        earlier_responses = [
            (t, other_id.encode())
            for other_id, u, t, has_payload in captures
            if has_payload and u == url and t < seconds
        ]
        expected += (
            []
            if is_response
            else [(record_id, max(earlier_responses, default=(0, None))[1])]
        )
    result_df = resolve_revisits(parsed(spark, *archives))
    assert collect_sorted_tuples(result_df, "record_id", "payload") == sorted(
        expected, key=repr
    )


def test_empty_input(spark):
    assert resolve_revisits(parsed(spark)).isEmpty()
