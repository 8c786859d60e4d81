"""Resolve "304 Not Modified" captures in a web archive to their original content.

When a page has not changed, a crawler stores only the 304 response. The content is in the latest
earlier full response for the same canonical URL, provided that both refer to the same version. The
as-of join is a running maximum over narrow rows, split into slices for URLs with many captures.
Payloads are shuffled only once, when they are joined to their revisits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from streamtally.functions.columns import let
from streamtally.operators.series import RunningAggregate, Series
from streamtally.session import stage

VALIDATED = "validated"
ASSUMED = "assumed"
MISMATCH = "mismatch"
NO_ORIGINAL = "no_original"

# Headers that a 304 response may update (RFC 9110, 15.4.5). None describes the payload's bytes.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"
_DEFAULT_PORT_PATTERN = "^(http:.*):80$|^(https:.*):443$"
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)/?([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``scheme://``.

    Scheme and host are lower-cased. User info, default ports, fragments and tracking parameters
    are removed, and the remaining parameters are sorted by name. The path is unchanged.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(lower(concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2")
    params = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    sortable_params = transform(
        params,
        lambda pair, index: struct(
            substring_index(pair, "=", 1), index, pair.alias("pair")
        ),
    )
    canonical_query = array_remove(
        array(array_join(sort_array(sortable_params)["pair"], "&")), ""
    )
    return when(
        url.rlike(_URL_PATTERN),
        concat_ws("?", concat(origin, lit("/"), path), canonical_query),
    )


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified capture in the ``records`` from ``warc.parse_archives``.

    A not-modified capture is a revisit record with the server-not-modified profile, or a response
    with status 304. Its original is the latest strictly earlier response with status 200 that is
    neither truncated nor damaged, with ties broken by the greatest record id. The ``outcome`` is

    * ``validated`` if their ETags match (weak comparison) or, when either ETag is missing, their
      Last-Modified headers match;
    * ``assumed`` if the capture has no cache validator;
    * ``mismatch`` otherwise: the page changed in a capture missing from the archive;
    * ``no_original`` if no original exists, which is always the case for a null URL or timestamp.

    Returns ``record_id``, ``target_uri``, ``url``, ``captured_at``, ``outcome``, ``original_id``,
    ``original_at``, ``headers`` and ``payload``. For the first two outcomes, the last two columns
    come from the original, with ``permitted_headers`` updated; otherwise they are null. Payloads
    may be empty or of any length. Duplicate captures each get a row, while originals are
    deduplicated. Empty input produces empty output, and other columns are not read.
    """
    warc_type = col("warc_type")
    status = col("status")
    is_full = col("is_full")
    is_intact = col("damage").isNull() & ~col("truncated").eqNullSafe(True)
    is_valid_original = (
        (warc_type == "response")
        & (status == 200)
        & is_intact
        & col("captured_at").isNotNull()
    )
    is_not_modified = when(warc_type == "response", status == 304).when(
        warc_type == "revisit", col("profile").contains("server-not-modified")
    )
    content_hash = xxhash64("record_id", "target_uri", "headers", "payload")
    capture_key = struct("captured_at", "record_id", content_hash.alias("content"))
    records = records.withColumns(
        {"is_full": is_valid_original.eqNullSafe(True), "capture": capture_key}
    )

    timeline = records.filter(is_full | is_not_modified).select(
        canonical_url(col("target_uri")).alias("url"),
        "captured_at",
        "is_full",
        when(is_full, col("capture")).alias("capture"),
        when(~is_full, struct("record_id", "target_uri", "headers")).alias("revisit"),
        # A unique tiebreaker lets skewed groups with one URL and timestamp be split into slices.
        monotonically_increasing_id().alias("row_no"),
    )
    timeline = stage(timeline, "captures")
    # Revisits sort first on equal timestamps, so they match only strictly earlier responses.
    latest = RunningAggregate.max(when(col("url").isNotNull(), col("capture")))
    series = Series.of(timeline, ["url"], ["captured_at", "is_full", "row_no"])
    revisits = series.with_running({"latest": latest}).to_frame().filter(~is_full)

    originals = records.filter(is_full).select("capture", "headers", "payload")
    if (
        not timeline.filter(is_full)
        .groupBy("capture")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        originals = originals.distinct()
    joined = revisits.join(
        originals.withColumnRenamed("capture", "latest"), "latest", "left"
    )

    revisit_headers = coalesce("revisit.headers", array())
    stored_headers = coalesce("headers", array())
    outcome = when(col("latest").isNull(), NO_ORIGINAL).otherwise(
        _compare_cache_validators(stored_headers, revisit_headers)
    )
    is_resolved = col("outcome").isin(VALIDATED, ASSUMED)
    return joined.withColumn("outcome", outcome).select(
        "revisit.record_id",
        "revisit.target_uri",
        "url",
        "captured_at",
        "outcome",
        col("latest.record_id").alias("original_id"),
        col("latest.captured_at").alias("original_at"),
        when(
            is_resolved,
            _merge_headers(stored_headers, revisit_headers, permitted_headers),
        ).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the first value of the header with this lower-case name, or null if absent."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _compare_cache_validators(
    stored_headers: Column, revisit_headers: Column
) -> Column:
    stored_etag, revisit_etag = (
        regexp_replace(header_value(h, "etag"), "^W/", "")
        for h in (stored_headers, revisit_headers)
    )
    stored_modified, revisit_modified = (
        header_value(h, "last-modified") for h in (stored_headers, revisit_headers)
    )
    return (
        when(
            coalesce(stored_etag == revisit_etag, stored_modified == revisit_modified),
            VALIDATED,
        )
        .when(revisit_etag.isNull() & revisit_modified.isNull(), ASSUMED)
        .otherwise(MISMATCH)
    )


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda header: ~array_contains(updates["name"], header["name"]),
        )
        return concat(unchanged, updates)

    return let(
        F.filter(
            revisit_headers, lambda header: header["name"].isin(*permitted_headers)
        ),
        apply_updates,
    )
