"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, sha2, transform, unhex

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse the result.

    Catalyst's predicate pushdown inlines the projected expression into the filter, which would
    repeat an expensive parse. It cannot push the filter below a generator.
    """
    return explode(array(value))


def sha256_digest(value: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 of text or bytes, to group long values without shuffling them."""
    return unhex(sha2(value, 256))
