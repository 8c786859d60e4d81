"""Parquet output tables with atomic, exactly-once batch writes.

Each batch is written to a hidden staging directory and then renamed to its final path, so readers
never see partial writes and replayed batches are detected. Like Spark's streaming checkpoints, this
requires a file system with atomic renames. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from streamtally.operators.dedup import keep_last
from streamtally.operators.joins import null_safe_join
from streamtally.sources.locations import Location

# A keyed table compacts its latest versions to stay within this limit.
MAX_LIVE_VERSIONS = 16
# Keyed table files are sorted by key hash bucket and use small pages to enable page skipping.
KEY_BUCKETS = 4096
_SMALL_PAGES = {
    "parquet.page.row.count.limit": "512",
    "parquet.enable.dictionary": "false",
}

_NOTE = "_note.txt"
_KEYS = "_keys.txt"


class OutputTable:
    """A directory of Parquet files with a fixed schema."""

    def __init__(self, folder: Location, schema: StructType | str) -> None:
        self.folder = folder.make_folder()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        return df.select(*self.schema.names)

    def _commit(
        self, rows: DataFrame, name: str, note: str = "", **options: str
    ) -> None:
        staging_dir = self.folder.draft()
        rows.write.options(**options).parquet(staging_dir.path)
        if note:
            staging_dir.add_text(_NOTE, note)
        staging_dir.move_to(self.folder / name)


class AppendTable(OutputTable):
    """An append-only table with one partition per batch. Duplicate rows are preserved.

    Include ``batch_column`` in the schema to read it back. Input batches must not contain it.
    """

    def __init__(
        self, folder: Location, schema: StructType | str, batch_column: str = "batch_id"
    ) -> None:
        super().__init__(folder, schema)
        self.batch_column = batch_column
        for name in self.folder.names()[:1]:
            self.check(
                folder.spark.read.parquet((folder / name).path), "stored history"
            )

    def append(self, rows: DataFrame, batch_id: object) -> None:
        """Append ``rows`` under ``batch_id``, unless that batch is already committed."""
        self.check(rows)
        name = f"{self.batch_column}={batch_id}"
        if (self.folder / name).exists():
            _consume_batch(rows)
        else:
            self._commit(rows, name)

    def read_batch(self, batch_id: object) -> DataFrame:
        """Read a single committed batch."""
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        rows = reader.parquet(f"{self.folder.path}/{self.batch_column}={batch_id}")
        return rows.select(*self.schema.names)

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        return [name.partition("=")[2] for name in self.folder.names()]

    def check(self, rows: DataFrame, label: str = "batch") -> None:
        """Raise ``ValueError`` if the column names or types do not match the table schema."""
        expected = {
            field.name: field.dataType.simpleString()
            for field in self.schema
            if field.name != self.batch_column
        }
        if dict(rows.dtypes) != expected:
            raise ValueError(
                f"The {label} has the columns {dict(rows.dtypes)}, not {expected}."
            )


class TextLog(OutputTable):
    """A human-readable log stored as UTF-8 text files, with one directory per batch."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, "line string")

    def read(self) -> DataFrame:
        """Read the lines of all batches."""
        lines = self.folder.spark.read.text(self.folder.path, lineSep="\n")
        return lines.select(col("value").alias("line"))

    def append(self, lines: DataFrame, batch_id: object) -> None:
        """Append a text column under ``batch_id``, unless that batch is already committed."""
        target_dir = self.folder / f"batch_id={batch_id}"
        staging_dir = self.folder.draft()
        if not target_dir.exists():
            lines.write.text(staging_dir.path)
            staging_dir.move_to(target_dir)


class _Version(NamedTuple):
    """A delta covering versions ``since`` to ``number``, or a full snapshot if ``since`` is 0."""

    number: int
    since: int

    @property
    def name(self) -> str:
        return f"version={self.number:012d}-since-{self.since}"


class KeyedTable(OutputTable):
    """A versioned, merge-on-read table with one current row per key.

    Batches that touch few keys need little I/O: versions store only changed rows, and lookups on
    the ``lookup`` columns (all key columns by default) skip the Parquet pages of other keys.
    Version numbers must increase; a write at or below the latest version leaves the table as is.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        keys: Sequence[str],
        lookup: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.lookup = list(lookup or keys)
        self._bucket = pmod(xxhash64(*self.lookup), lit(KEY_BUCKETS)).cast("int")
        self._written_here: list[_Version] = []
        if not (folder / _KEYS).exists():
            folder.add_text(_KEYS, "\n".join(keys))

    def version(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max((version.number for version in self._live_versions()), default=-1)

    def note(self) -> str:
        """Return the note committed with the latest version."""
        note_files = [
            self.folder / version.name / _NOTE for version in self._live_versions()[-1:]
        ]
        return (
            note_files[0].read_text() if note_files and note_files[0].exists() else ""
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the lookup keys in ``matching``."""
        versions = self._live_versions()
        if not versions:
            return super().read().limit(0)
        rows = self._scan(versions)
        if matching is not None:
            buckets = [
                str(row[0])
                for row in matching.select(self._bucket).distinct().collect()
            ]
            rows = rows.filter(f"_bucket IN ({', '.join(buckets) or 'NULL'})")
            rows = null_safe_join(
                rows, matching.select(*self.lookup).distinct(), self.lookup, "semi"
            )
        if len(versions) > 1:
            rows = keep_last(rows, self.keys, "version")
        return rows.filter(~col("_removed")).select(*self.schema.names)

    def replace(self, rows: DataFrame, version: int, note: str = "") -> None:
        """Overwrite the table with ``rows``, storing ``note`` in the same commit."""
        self._write(rows.withColumn("_removed", lit(False)), _Version(version, 0), note)

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        note: str = "",
        removes: Column | bool = False,
    ) -> None:
        """Update existing keys and insert new ones. Delete keys for which ``removes`` is true."""
        live_versions = self._live_versions()
        since = version
        rows = rows.select(*self.schema.names, lit(removes).alias("_removed"))
        if len(live_versions) >= MAX_LIVE_VERSIONS:
            to_compact = self._worth_merging(live_versions)
            old_df = self._scan(to_compact).select(*rows.columns, "version")
            new_df = rows.withColumn("version", lit(f"{version:012d}"))
            rows = keep_last(old_df.union(new_df), self.keys, "version")
            since = to_compact[0].since
            if to_compact == live_versions:
                rows = rows.filter(~col("_removed"))
        self._write(rows, _Version(version, since), note)

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add("_removed", "boolean")
            .add("_bucket", "integer")
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.folder.path}/{version.name}" for version in versions)
        )

    def _worth_merging(self, versions: list[_Version]) -> list[_Version]:
        """Select the most recent versions for compaction.

        A large version is rewritten only once the later versions add up to at least its size.
        """
        sizes = [(self.folder / version.name).size() for version in versions]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return versions[next(start_indices, -1) :]

    def _write(self, rows: DataFrame, version: _Version, note: str) -> None:
        previous_versions = self._live_versions()
        if previous_versions and version.number <= previous_versions[-1].number:
            _consume_batch(rows)
            return
        bucketed = rows.select(
            *self.schema.names, "_removed", self._bucket.alias("_bucket")
        )
        self._commit(
            bucketed.sortWithinPartitions("_bucket"), version.name, note, **_SMALL_PAGES
        )
        # Keep the previous snapshot for active readers. Versions of earlier runs are never deleted.
        for superseded in set(self._written_here) - set(previous_versions):
            (self.folder / superseded.name).remove()
            self._written_here.remove(superseded)
        self._written_here.append(version)

    def _live_versions(self) -> list[_Version]:
        """Return the versions not superseded by a later compaction or overwrite."""
        live: list[_Version] = []
        for name in self.folder.names():
            version = _Version(*map(int, name.partition("=")[2].split("-since-")))
            live = [
                *(earlier for earlier in live if earlier.number < version.since),
                version,
            ]
        return live


def read_output(folder: Location) -> DataFrame:
    """Read the current rows of any output table with at least one committed batch."""
    if not folder.names():
        raise FileNotFoundError(f"There are no rows at {folder.path}.")
    df = folder.spark.read.parquet(folder.path)
    if not (folder / _KEYS).exists():
        return df
    keys = (folder / _KEYS).read_text().splitlines()
    return KeyedTable(
        folder, df.drop("version", "_removed", "_bucket").schema, keys
    ).read()


def _consume_batch(rows: DataFrame) -> None:
    """Evaluate and discard a replayed batch, since Spark saves state only as rows are consumed."""
    rows.write.format("noop").mode("append").save()
