"""Serializers and deserializers that convert between message text and payload bytes.

A codec is any column-to-column function, so a ``pandas_udf`` can handle formats that Spark does
not support. A deserializer should return null for malformed input instead of raising.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import base64, lit, replace, try_to_binary, try_validate_utf8

Codec = Callable[[Column], Column]


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are malformed."""
    return try_validate_utf8(payload.cast("string"))


def encode_base64(text: Column) -> Column:
    """Encode the text's UTF-8 bytes as padded Base64 without line breaks."""
    return encode_utf8(replace(base64(encode_utf8(text)), lit("\r\n")))


def decode_base64(payload: Column) -> Column:
    """Decode a Base64 payload to text. Inverse of ``encode_base64``."""
    return decode_utf8(try_to_binary(decode_utf8(payload), lit("base64")))
