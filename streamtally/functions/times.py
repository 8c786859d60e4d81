"""Arithmetic and ISO 8601 conversion for UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert such values through the
session time zone, which shifts those that fall in a daylight-saving gap. These helpers do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    expr,
    lit,
    pmod,
    regexp_extract,
    replace,
    rpad,
    split_part,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from streamtally.functions.columns import ColumnOrName, as_column, let

# Durations in microseconds.
MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000 * MICROS_PER_MILLISECOND
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def floor_time(time: ColumnOrName, interval_micros: int) -> Column:
    """Round ``time`` down to a multiple of ``interval_micros`` since the Unix epoch."""
    return timestamp_add(
        "MICROSECOND", -pmod(to_micros(time), lit(interval_micros)), time
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(timestamp))


def from_utc_ntz(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware ``timestamp``, as watermarks require."""
    return timestamp_micros(to_micros(time))


def utc_now() -> Column:
    """Return the UTC start time of the current query or micro-batch."""
    return to_utc_ntz(current_timestamp())


def _iso_part(time: ColumnOrName, part: int) -> Column:
    text = replace(as_column(time).cast("string"), lit(" "), lit("T"))
    return split_part(text, lit("."), lit(part))


def iso_seconds(time: ColumnOrName) -> Column:
    """Format as ``2025-03-04T05:06:07+00:00``. Fractional seconds are truncated, not rounded."""
    return concat(_iso_part(time, 1), lit("+00:00"))


def iso_micros(time: ColumnOrName) -> Column:
    """Format as ``2025-03-04T05:06:07.080000``, omitting fractional seconds if they are zero."""
    padded = concat(_iso_part(time, 1), lit("."), rpad(_iso_part(time, 2), 6, "0"))
    return replace(padded, lit(".000000"))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text as a UTC timestamp, or null if invalid. The offset defaults to UTC."""

    def parse(value: Column) -> Column:
        local_time = regexp_extract(value, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
            "timestamp_ntz"
        )
        zone = regexp_extract(value, _ISO_TIMESTAMP_PATTERN, 2)
        offset = (
            when(zone != "", zone).otherwise("00:00").cast("interval hour to minute")
        )
        return local_time - offset

    return let(as_column(text), parse)
