"""Parse source files into records.

Each file is a row with ``file_id`` and ``file_text``. It is parsed once, in the task that reads
it, and its records are numbered by position, so no shuffle is needed. As with messages,
``reason`` holds the rejection reason for an invalid file or record and is null otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    get,
    inline_outer,
    is_valid_utf8,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from streamtally.functions.columns import evaluate_once
from streamtally.functions.csv_text import (
    cell_at,
    column_index,
    split_cells,
    split_records,
    unquote,
)
from streamtally.functions.json_text import (
    JsonDocument,
    allow_duplicate_json_keys,
    array_elements,
    parse_with_checksum,
)
from streamtally.functions.numeric import parse_decimal
from streamtally.functions.text import null_to_empty
from streamtally.operators.messages import filter_accepted, reject


def parse_json_files(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``elements``, the JSON text of each top-level array element.

    Files that are not a single JSON array are rejected as ``invalid_json`` or ``not_array``.
    """
    allow_duplicate_json_keys(files.sparkSession)
    text = col("file_text")
    is_unparsed = col("elements").isNull()
    is_json = JsonDocument(text, parse_with_checksum(text)).is_valid()
    parsed = _reject_unreadable(files).withColumn(
        "elements", evaluate_once(array_elements(text))
    )
    validated = reject(parsed, is_unparsed & is_json, "not_array")
    return reject(validated, is_unparsed, "invalid_json").drop("file_text")


def explode_json_elements(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into one row per element, with its 0-based ``pos`` and ``text``."""
    exploded = filter_accepted(parsed).select(
        "*", posexplode("elements").alias("pos", "text")
    )
    return exploded.withColumn("pos", col("pos").cast("long")).drop("elements")


def parse_csv_files(files: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Replace ``file_text`` with the data ``records`` and the ``indexes`` of the required columns.

    Headers are resolved per file. Files without a required column are rejected as
    ``missing_column``.
    """
    lines = col("_lines")
    indexes = array(*(column_index(get(lines, 0), name) for name in required_cols))
    parsed = (
        _reject_unreadable(files)
        .withColumn("_lines", evaluate_once(split_records("file_text")))
        .withColumns(
            {"indexes": indexes, "records": F.slice(lines, 2, array_size(lines))}
        )
    )
    has_missing_column = exists("indexes", lambda index: index.isNull())
    return reject(parsed, has_missing_column, "missing_column").drop(
        "file_text", "_lines"
    )


def explode_csv_rows(
    parsed: DataFrame, names: Sequence[str], keep_quoted_empty: bool = False
) -> DataFrame:
    """Explode accepted files into records with a 1-based ``row_no`` and the required cells.

    Cells are unquoted, but not trimmed or cast, and returned as the columns in ``names``. Empty
    or missing cells become null. With ``keep_quoted_empty``, a quoted ``""`` is an empty string.
    """

    def parse_cell(cell: Column) -> Column:
        is_empty = cell == "" if keep_quoted_empty else cell.isin("", '"', '""')
        return when(~is_empty, unquote(cell))

    cells = {
        name: parse_cell(get("_cells", col("indexes")[index]))
        for index, name in enumerate(names)
    }
    return (
        filter_accepted(parsed)
        .select("*", posexplode("records").alias("_at", "_record"))
        .withColumn("_cells", split_cells("_record"))
        .withColumns({"row_no": (col("_at") + 1).cast("long"), **cells})
        .drop("indexes", "records", "_at", "_record", "_cells")
    )


def parse_measurement_files(files: DataFrame, column: str) -> DataFrame:
    """Replace ``file_text`` with the ``numbers`` parsed from one CSV column and ``bad_records``.

    ``bad_records`` holds the ``row_no`` and text of records whose cell is not a finite decimal.
    """

    def bad_record_or_null(record: Column, index: Column) -> Column:
        bad_record = struct(
            (index + 1).cast("long").alias("row_no"), record.alias("record")
        )
        return when(get("_parsed", index).isNull(), bad_record)

    cells = transform("records", lambda record: split_cells(record))
    parsed = transform(
        cells, lambda row: parse_decimal(cell_at(row, col("indexes")[0]))
    )
    return (
        parse_csv_files(files, [column])
        .withColumn("_parsed", evaluate_once(parsed))
        .withColumn("numbers", array_compact("_parsed"))
        .withColumn(
            "bad_records", array_compact(transform("records", bad_record_or_null))
        )
        .drop("indexes", "records", "_parsed")
    )


def explode_measurements(parsed: DataFrame, output_col: str) -> DataFrame:
    """Explode accepted files into one row per number, with a 0-based ``pos`` and ``n_in_file``."""
    return (
        filter_accepted(parsed)
        .withColumn("n_in_file", array_size("numbers").cast("long"))
        .select("*", posexplode("numbers").alias("pos", output_col))
        .withColumn("pos", col("pos").cast("long"))
        .drop("numbers", "bad_records")
    )


def get_rejected_measurements(parsed: DataFrame) -> DataFrame:
    """Return a row per rejected file and a ``bad_number`` row per bad record in accepted files."""
    return parsed.filter(
        col("reason").isNotNull() | (array_size("bad_records") > 0)
    ).select(
        "file_id",
        "file_path",
        inline_outer(when(col("reason").isNull(), col("bad_records"))),
        coalesce("reason", lit("bad_number")).alias("reason"),
    )


def validate_json_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status``, element count and number of non-object elements."""
    non_objects = F.filter("elements", lambda element: ~element.startswith("{"))
    return _summarize_file_status(
        parse_json_files(files), array_size("elements"), array_size(non_objects)
    )


def validate_measurement_files(files: DataFrame, column: str) -> DataFrame:
    """Return each file's ``status``, record count and number of invalid values in ``column``."""
    n_bad = array_size("bad_records")
    return _summarize_file_status(
        parse_measurement_files(files, column), array_size("numbers") + n_bad, n_bad
    )


def _summarize_file_status(
    parsed: DataFrame, n_records: Column, n_bad: Column
) -> DataFrame:
    is_ok = col("reason").isNull()
    return parsed.select(
        "file_id",
        coalesce("reason", lit("ok")).alias("status"),
        when(is_ok, n_records).cast("long").alias("records"),
        when(is_ok, n_bad).cast("long").alias("bad_records"),
    )


def _reject_unreadable(files: DataFrame) -> DataFrame:
    reason = when(null_to_empty("file_text") == "", "empty").when(
        ~is_valid_utf8("file_text"), "invalid_utf8"
    )
    if "unread" in files.columns:
        reason = coalesce("unread", reason)
    return files.withColumn("reason", reason).drop("unread")
