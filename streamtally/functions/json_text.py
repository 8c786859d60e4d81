"""Strict JSON parsing that distinguishes absent fields from nulls and ``"12"`` from ``12``.

Input is parsed as a variant to preserve JSON types. Spark's parser stops after the first value
and ignores trailing content. To reject ``{"a": 1} junk``, each input is parsed as the first
element of an array whose second element is a checksum of the input: the checksum is parsed as
the second element only if the input was exactly one value.

Spark's parsers also round and reformat numbers. When a value is needed as text, numbers are
therefore wrapped in strings before parsing and unwrapped afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    rtrim,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from streamtally.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\(?s:.))*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Maps the first three letters of a variant type name to its JSON type.
_JSON_TYPES = (
    "map('VOI', 'null', 'BOO', 'boolean', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
    " 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
)

# Falsy JSON values, as serialized by Spark.
_FALSY_LITERALS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value; by default Spark rejects the object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_with_checksum(text: ColumnOrName) -> Column:
    """Parse text into a ``[value, checksum]`` variant for use with ``JsonDocument``."""
    return try_parse_json(concat(lit("["), text, lit(","), _checksum(text), lit("]")))


def array_elements(text: ColumnOrName) -> Column:
    """Return each element as JSON text, or null unless the input is exactly one array.

    Numeric literals are preserved. Each element is parsed as a separate variant, so Spark's
    variant size limit does not apply to the array as a whole.
    """

    def verify_and_extract(pair: Column) -> Column:
        checksum_matches = get(get(pair, 1), 0).try_cast("string") == _checksum(text)
        elements = transform(
            get(pair, 0), lambda value: _unwrap_numbers(to_json(value))
        )
        return when(checksum_matches, elements)

    with_checksum = concat(
        lit("["), _wrap_numbers(text), lit(",["), _checksum(text), lit("]]")
    )
    return let(
        from_json(with_checksum, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        verify_and_extract,
    )


def _wrap_numbers(text: ColumnOrName) -> Column:
    """Rewrite ``1e2`` as ``"1e2|"`` and ``"a"`` as ``"|a"``. Invalid JSON stays invalid."""
    return regexp_replace(
        text, rf'"({_STRING_CONTENT_PATTERN})"?|({_NUMBER_PATTERN})(?!\s*+:)', '"$2|$1"'
    )


def _unwrap_numbers(text: Column) -> Column:
    return regexp_replace(
        text, rf'(")\|({_STRING_CONTENT_PATTERN}")|"([^"|]++)\|"', "$1$2$3"
    )


def _checksum(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


@dataclass(frozen=True)
class JsonDocument:
    """Raw JSON ``text`` and its ``parsed`` variant from ``parse_with_checksum``."""

    text: Column
    parsed: Column

    def is_valid(self) -> Column:
        """Check that the text is exactly one standard JSON value of any type. Never null."""
        return try_variant_get(self.parsed, "$[1]", "long").eqNullSafe(
            xxhash64(self.text)
        )

    def is_object(self) -> Column:
        """Check whether the document is a JSON object, assuming it is valid."""
        return self.text.startswith("{") | self.text.rlike(r"\A\s+\{")

    def field(self, name: str) -> JsonField:
        """Return the top-level field that exactly matches ``name``."""
        value = try_variant_get(self.parsed, f'$[0]["{name}"]', "variant")
        return JsonField(name, value, self.text)


@dataclass(frozen=True)
class JsonField:
    """Typed accessors for a field. ``value`` is its variant, null only if the field is absent."""

    name: str
    value: Column
    document: Column

    def json_type(self) -> Column:
        """Return the JSON type: absent, null, boolean, number, string, array or object."""
        type_prefix = substring(schema_of_variant(self.value), 1, 3)
        return coalesce(try_element_at(expr(_JSON_TYPES), type_prefix), lit("absent"))

    def is_missing(self) -> Column:
        """Check whether the field is absent or null. ``0`` and ``""`` are not missing."""
        return coalesce(self._holds("VOID"), lit(True))

    def text(self, absent: str | None = None, null: str | None = None) -> Column:
        """Return a string's content, other values as compact JSON, or the absent/null default."""
        return (
            when(self._holds("STRING", "BOOLEAN"), self.value.cast("string"))
            .when(self.value.isNull(), lit(absent))
            .when(self._holds("VOID"), lit(null))
            .otherwise(self._as_written())
        )

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return when(self._holds("STRING"), self.value.cast("string"))

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean, otherwise null."""
        return when(self._holds("BOOLEAN"), self.value.try_cast("boolean"))

    def integer(self) -> Column:
        """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
        return when(self._holds("BIGINT"), self.value.try_cast("long"))

    def number(self) -> Column:
        """Return the value as a double if it is a finite JSON number, otherwise null."""
        # Strings and overflowed numbers are serialized with quotes, so the cast returns null.
        return to_json(self.value).try_cast("double")

    def numeral(self, number: Column) -> Column:
        """Format the field's ``number``, using integer notation only if the source did."""
        # A variant drops the sign of zero and only identifies integers that fit in 64 bits.
        needs_reparse = (number == 0) | (F.abs(number) >= 2.0**63)
        formatted = coalesce(self.integer().cast("string"), number.cast("string"))
        return when(needs_reparse, self._as_written()).otherwise(formatted)

    def truthy(self) -> Column:
        """Return false for absent, null, false, zero or empty values. ``"false"`` is truthy."""
        return coalesce(~to_json(self.value).isin(*_FALSY_LITERALS), lit(False))

    def _as_written(self) -> Column:
        """Reparse the value from raw JSON, as variants lose field order and number formatting."""
        wrapped_key = f"|{self.name}"
        reparsed = from_json(
            _wrap_numbers(self.document), StructType().add(wrapped_key, "string")
        )[wrapped_key]
        return rtrim(_unwrap_numbers(reparsed), lit("|"))

    def _holds(self, *variant_types: str) -> Column:
        return schema_of_variant(self.value).isin(*variant_types)
