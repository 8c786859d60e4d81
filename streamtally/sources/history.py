"""Tables that are updated incrementally in daily batches."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from streamtally.operators.leaderboard import sum_outcome_counts, with_success_rate
from streamtally.session import stage
from streamtally.sources.locations import Location
from streamtally.sources.outputs import AppendTable, KeyedTable


def daily_batches(
    df: DataFrame, day_col: str
) -> Iterator[tuple[datetime.date, DataFrame]]:
    """Yield ``(date, batch)`` for each date in ``day_col``, in order. ``df`` is scanned once."""
    staged = stage(df, "days", partition_by=day_col)
    for (date,) in sorted(staged.select(day_col).distinct().collect()):
        yield date, staged.filter(col(day_col) == date).drop(day_col)


class OutcomeHistory:
    """Append-only table of all outcomes, including duplicates, with their batch date."""

    SCHEMA = "batch_day date, label string, is_valid boolean, ts timestamp_ntz"

    def __init__(self, location: Location) -> None:
        self._table = AppendTable(location, self.SCHEMA, batch_column="batch_no")

    def append(self, day: datetime.date, outcomes: DataFrame) -> None:
        """Append a batch without modifying existing rows. Raise on a schema mismatch."""
        batch = outcomes.withColumn("batch_day", lit(day))
        self._table.check(batch)
        if not batch.isEmpty():
            self._table.append(
                batch, max(map(int, self._table.batches()), default=-1) + 1
            )

    def read(self) -> DataFrame:
        """Return the full history."""
        return self._table.read()


class DailyTally:
    """Table of cumulative outcome counts into which each day is merged exactly once.

    ``keys`` is the DDL schema of the key columns. The list of merged days is committed atomically
    with the counts, so an interrupted merge leaves the last committed state and can be retried. A
    merge reads and writes only the keys present in that day's batch.
    """

    def __init__(self, location: Location, keys: str) -> None:
        schema = (
            f"{keys}, attempts bigint, successes bigint, success_rate_pct double,"
            " first_day date, last_day date"
        )
        self._table = KeyedTable(location, schema, StructType.fromDDL(keys).names)

    def merged_days(self) -> list[datetime.date]:
        """Return the days merged so far, in merge order."""
        return [datetime.date.fromisoformat(day) for day in self._table.note().split()]

    def merge(self, day: datetime.date, daily_counts: DataFrame) -> bool:
        """Merge one day's counts. Return False without writing if the day was already merged."""
        merged_days = self.merged_days()
        if day in merged_days:
            return False
        batch = daily_counts.withColumns({"first_day": lit(day), "last_day": lit(day)})
        combined = (
            self._table.read(matching=daily_counts)
            .drop("success_rate_pct")
            .unionByName(batch)
        )
        updated = sum_outcome_counts(
            combined,
            self._table.keys,
            first_day=F.min("first_day"),
            last_day=F.max("last_day"),
        )
        commit_metadata = "\n".join(date.isoformat() for date in [*merged_days, day])
        self._table.upsert(
            with_success_rate(updated), self._table.version() + 1, commit_metadata
        )
        return True

    def read(self) -> DataFrame:
        """Return one row per key, with its counts and the first and last day it was seen."""
        return self._table.read()
