"""Parse and format CSV in string columns. Quotes are escaped by doubling; backslashes are literal.

``from_csv`` cannot distinguish empty fields from missing ones and parses only a single record with
a fixed schema, so records and cells are split with regular expressions. All quantifiers are
possessive, which gives linear time and constant stack depth on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_remove,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)

from streamtally.functions.columns import ColumnOrName, as_column
from streamtally.functions.text import null_to_empty

# The closing quote is optional: an unclosed quote runs to the end of the text.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+'
_CELL_IN_FILE_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"({_CELL_IN_FILE_PATTERN}(?:,{_CELL_IN_FILE_PATTERN})*+)(?:\r?\n|\z)"
)
_CELL_IN_RECORD_PATTERN = rf",({_QUOTED_PATTERN}[^,]*+)"
# Matches quoted text followed by an escaped quote, or by the closing quote and any trailing text.
_QUOTED_SEGMENT_PATTERN = r'(?s)(?:\A"|\G)([^"]*+)(?:"(")|"?+(.*+))'


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into records, dropping LF or CRLF terminators and empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "")


def strip_line_ending(text: ColumnOrName) -> Column:
    """Remove trailing CR and LF characters."""
    return rtrim(text, lit("\r\n"))


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, preserving quotes. Use ``cell_at`` to read their values."""
    record = as_column(record)
    quoted_cells = regexp_extract_all(
        concat(lit(","), record), lit(_CELL_IN_RECORD_PATTERN)
    )
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape its inner quotes."""
    content = regexp_replace(cell, _QUOTED_SEGMENT_PATTERN, "$1$2$3")
    return when(cell.startswith('"'), content).otherwise(cell)


def cell_at(cells: ColumnOrName, index: Column | int) -> Column:
    """Return the unquoted cell at the zero-based ``index``, or null if out of bounds."""
    return unquote(get(cells, index))


def column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last header column that exactly matches ``name``."""
    matches = transform(
        split_cells(header), lambda cell, i: when(unquote(cell) == name, i)
    )
    return array_max(matches)


def quote(text: ColumnOrName) -> Column:
    """Wrap text in double quotes, escaping inner quotes by doubling. Nulls are preserved."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def format_csv_line(*fields: ColumnOrName) -> Column:
    """Join text fields into one record, quoting only where needed. Null is written as empty."""
    cells = [
        when(as_column(field).rlike('[,"\r\n]'), quote(field)).otherwise(
            null_to_empty(field)
        )
        for field in fields
    ]
    return concat_ws(",", *cells)
