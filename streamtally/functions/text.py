"""Cleaning, comparing and redacting text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    greatest,
    initcap,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    replace,
    rpad,
    substr,
    substring,
    upper,
    when,
)

from streamtally.functions.columns import ColumnOrName, as_column

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that parse as boolean true.
TRUE_TOKENS = ("1", "true", "t", "yes", "y")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or whitespace-only."""
    return ltrim(null_to_empty(text), lit(WHITE_SPACE)) == ""


def normalize_key(text: ColumnOrName) -> Column:
    """Trim and lowercase text, treating null as an empty string."""
    return lower(strip(null_to_empty(text)))


def normalize_label(text: ColumnOrName) -> Column:
    """Normalize a key for grouping and display: ``" red FOX "`` becomes ``"Red fox"``."""
    normalized = normalize_key(text)
    first_char = substring(normalized, 1, 1)
    # Title case differs from uppercase only outside ASCII, and is much more expensive.
    capitalized = when(octet_length(first_char) > 1, initcap(first_char)).otherwise(
        upper(first_char)
    )
    return concat(capitalized, substr(normalized, lit(2)))


def normalize_match_key(text: ColumnOrName) -> Column:
    """Build a match key that ignores case and surrounding whitespace, so ß matches SS.

    Lowercasing and then uppercasing matches the same strings as Unicode case folding, except that
    it would map the dotless ı to I. That letter is therefore replaced with İ, which never
    occurs in lowercase text. The key is for comparison only, not for display.
    """
    return upper(replace(normalize_key(text), lit("ı"), lit("İ")))


def parse_bool_token(text: ColumnOrName) -> Column:
    """Check whether the trimmed text is in ``TRUE_TOKENS``, ignoring case. Never null."""
    return normalize_key(text).isin(*TRUE_TOKENS)


def redact(text: ColumnOrName, replacements: Iterable[tuple[Column, str]]) -> Column:
    """Apply literal ``(secret, placeholder)`` replacements in sequence.

    Order matters: once a username is replaced, a path that contained it no longer matches. Null
    or empty secrets are skipped.
    """
    redacted = as_column(text)
    for secret, placeholder in replacements:
        redacted = replace(redacted, null_to_empty(secret), lit(placeholder))
    return redacted


def redact_local_details(
    text: ColumnOrName,
    user: ColumnOrName,
    home_dir: ColumnOrName,
    work_dir: ColumnOrName,
) -> Column:
    """Redact the logging process's username, home and working directory from a log message."""
    return redact(
        text,
        [
            (as_column(user), "USER"),
            (as_column(home_dir), "~"),
            (as_column(work_dir), "PROJECT_ROOT"),
            (lit("\\"), "/"),
        ],
    )


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points. Unlike ``rpad``, this never truncates."""
    return rpad(text, greatest(length(text), lit(width)), " ")
