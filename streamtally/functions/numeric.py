"""Percentages, scaling and strict number parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    pmod,
    reflect,
    regexp_extract,
    regexp_replace,
    rint,
    substring_index,
    when,
)

from streamtally.functions.columns import ColumnOrName, as_column, let

_DECIMAL_PATTERN = r"\A *+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?) *+\z"
_DOUBLE_WRITER = "com.fasterxml.jackson.core.io.NumberOutput"


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer with full 64-bit precision."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def sum_or_zero(values: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(values), lit(0))


def safe_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * count / total`` rounded to one decimal place, or 0.0 if ``total`` is 0.

    Rounds half to even, so 1 of 16 is 6.2 and 3 of 16 is 18.8. Ties are detected with integer
    arithmetic, which stays exact for large counts where a double would lose precision.
    """
    scaled = as_column(count).cast("long") * 1000
    total = as_column(total).cast("long")
    tenths = call_function("div", scaled, total)
    round_up = 2 * (scaled % total) + tenths % 2 > total
    return when(total > 0, (tenths + round_up.cast("long")) / 10.0).otherwise(0.0)


def scale_to(value: ColumnOrName, max_value: ColumnOrName, width: int) -> Column:
    """Scale ``value`` so that ``max_value`` maps to ``width``, rounding half to even."""
    value = as_column(value)
    max_value = as_column(max_value)
    return when(max_value > 0, rint(value / max_value * width)).otherwise(0).cast("int")


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def shortest_text(number: ColumnOrName) -> Column:
    """Format a finite double as its shortest round-trip string: ``150.0``, ``0.1``, ``1e-05``.

    Scientific notation is used only for magnitudes below 0.0001 or at least 1e+16.
    """
    value = as_column(number)
    # Before Java 19, a cast can give redundant or inexact digits. Spark's bundled Jackson does not.
    digits = reflect(lit(_DOUBLE_WRITER), lit("toString"), value, lit(True))
    padded = digits.cast("decimal(38,21)").cast("string")
    mantissa, exponent = (substring_index(digits, "E", side) for side in (1, -1))
    one_digit = format_string("%.0e", value)
    return (
        when(value.isNull() | (value == 0), value.cast("string"))
        .when(
            F.abs(value).between(1e-4, 1e16 - 2),
            regexp_replace(padded, r"(?<!\.)0+\z", ""),
        )
        .when(one_digit.cast("double") == value, one_digit)
        .otherwise(format_string("%se%+03d", mantissa, exponent.cast("int")))
    )


def normalize_json_number(number_text: ColumnOrName) -> Column:
    """Normalize a JSON numeric literal. Integers of any length keep integer notation."""
    number_text = as_column(number_text)
    return (
        when(number_text == "-0", "0")
        .when(number_text.rlike(r"\A-?\d+\z"), number_text)
        .otherwise(shortest_text(number_text.cast("double")))
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input.

    A sign, an exponent and surrounding spaces are allowed. A plain cast would also accept
    ``150.2F``, ``0x1p3``, ``NaN`` and ``inf``.
    """
    number = regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return let(number, lambda parsed: when(is_finite(parsed), parsed))
