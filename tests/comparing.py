"""Order-independent comparison of query results."""

import json
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from streamtally.operators.attempts import IDLE_PHRASES

ANY_IDLE_PHRASE = "<idles>"

_IDLE = re.compile("|".join(IDLE_PHRASES))
_JSON_COLUMNS = {"payload", "element"}
_INEXACT_COLUMNS = {"smoothed", "adjusted_rate"}


def collect_rows(df):
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order.

    JSON columns are compared by exact parsed value, and all idle phrases are treated as equal. If
    the last column is a long floating-point sum, it is compared with a tolerance for rounding.
    """
    columns = df.schema.names
    actual, expected = (
        [
            tuple(_normalize_value(*cell) for cell in zip(columns, row, strict=True))
            for row in rows
        ]
        for rows in (collect_rows(df), expected)
    )
    if columns[-1] in _INEXACT_COLUMNS:
        assert len(actual) == len(expected)
        actual_by_key, expected_by_key = (
            {row[:-1]: row[-1] for row in rows} for rows in (actual, expected)
        )
        assert actual_by_key == pytest.approx(expected_by_key, rel=1e-11, abs=1e-11)
        return
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not (missing or extra), (
        f"{missing.total()} of {len(expected)} rows are missing, such as"
        f" {str(list(missing)[:3]):.900}; {extra.total()} are extra: {str(list(extra)[:3]):.900}"
    )


def _normalize_value(column, value):
    if not isinstance(value, str):
        return value
    value = _IDLE.sub(ANY_IDLE_PHRASE, value)
    if column not in _JSON_COLUMNS:
        return value
    try:
        parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return value
    return json.dumps(
        parsed, sort_keys=True, default=lambda number: f"<{Fraction(number)}>"
    )
