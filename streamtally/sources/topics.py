"""Topics: ordered message logs backed by Kafka, a directory or a table of recorded messages.

A message has ``msg_offset``, ``arrived_at`` and a binary ``payload``. It may also have *headers*,
typed columns such as the ID of the thermometer that sent it. Readers select headers with a DDL
schema, such as ``"smoker_id bigint"``. Payloads are decoded into ``text`` on read, for use with
the operators in ``streamtally.operators.messages``. Messages from Kafka or a partitioned directory
also have ``msg_partition``, and their offsets are per partition.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from streamtally.functions.codecs import Codec, decode_utf8, encode_utf8
from streamtally.functions.columns import ColumnOrName, as_column
from streamtally.functions.times import to_utc_ntz, utc_now
from streamtally.operators.messages import decode_text
from streamtally.operators.sequences import assign_sequence_for_write
from streamtally.sources.locations import Location
from streamtally.sources.segments import SegmentStore, sort_if_requested
from streamtally.sources.tables import MESSAGE_SCHEMA, read_table, stream_table

MESSAGE_COLUMNS = ("msg_offset", "arrived_at", "payload")
DEFAULT_BROKERS = "localhost:9092"
DEFAULT_BATCH_MESSAGES_PER_CORE = 1_000_000
# The Kafka header that identifies which producer run sent a message.
RUN_HEADER = "producer_run"
DEFAULT_PARTITIONS = 8

_PARTITIONING_FILE = "_partitioning.txt"

logger = logging.getLogger(__name__)


def partition_columns(messages: DataFrame) -> list[str]:
    """Return the columns needed, in addition to ``msg_offset``, to uniquely identify a message."""
    return [name for name in messages.columns if name == "msg_partition"]


class Topic(ABC):
    """Base class for readable topics."""

    def __init__(
        self, spark: SparkSession, name: str, deserializer: Codec = decode_utf8
    ) -> None:
        if not (name or "").strip():
            raise ValueError("A topic needs a name that is not blank.")
        self.spark = spark
        self.name = name.strip()
        self.deserializer = deserializer

    def read(self, headers: str = "") -> DataFrame:
        """Read all messages currently in the topic."""
        return decode_text(self._messages(headers, streaming=False), self.deserializer)

    def stream(self, headers: str = "") -> DataFrame:
        """Stream messages from the earliest offset, in bounded micro-batches."""
        return decode_text(self._messages(headers, streaming=True), self.deserializer)

    def log_id(self) -> str:
        """Return the ID under which consumers checkpoint their progress in this message log."""
        return self.name

    @abstractmethod
    def _messages(self, headers: str, streaming: bool) -> DataFrame:
        """Return the raw messages with the requested headers."""


class WritableTopic(Topic):
    """Base class for topics that also accept writes, from one producer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        serializer: Codec = encode_utf8,
        deserializer: Codec = decode_utf8,
    ) -> None:
        super().__init__(spark, name, deserializer)
        self.serializer = serializer

    def run_id(self) -> str:
        """Return the ID of the current producer run."""
        return self.log_id()

    @abstractmethod
    def start_afresh(self) -> None:
        """Start a new run, so subsequent reads see only messages sent after this call."""

    @abstractmethod
    def send(
        self,
        records: DataFrame,
        text: ColumnOrName,
        headers: Sequence[ColumnOrName] = (),
        order: Sequence[str] = (),
        segment: str | None = None,
    ) -> None:
        """Append one message per record, sorted by the unique key ``order`` or in input order.

        Pass a ``segment`` name to make the call idempotent, if the topic supports it.
        """

    def send_numbered(
        self,
        records: DataFrame,
        text: ColumnOrName,
        position_col: str,
        part_col: str,
        segment: str | None = None,
    ) -> None:
        """Send records already numbered from 0 by ``position_col``, skipping the sort.

        The records must form sorted ranges, indexed by ``part_col``, each within one partition.
        """
        self.send(records, text, segment=segment)


class FolderTopic(WritableTopic):
    """A topic backed by Parquet files. The topic name is the directory path.

    Offsets are increasing but not contiguous. ``start_afresh`` deletes no data: it creates the next
    ``run-N`` directory, and readers use the latest run.
    """

    _segments: SegmentStore | None = None
    _fixed_run: int | None = None

    def folder_id(self) -> str:
        """Return an ID shared by all runs: the directory name plus a hash of its path."""
        uri = Location(self.spark, self.name).uri()
        return (
            f"{uri.rpartition('/')[2]}-{hashlib.sha256(uri.encode()).hexdigest()[:8]}"
        )

    def log_id(self) -> str:
        """Return an ID combining the folder ID and the current run number."""
        return f"{self.folder_id()}-run-{self.run_no()}"

    def run_no(self) -> int:
        """Return the current run number, starting at 1."""
        names = Location(self.spark, self.name).names()
        run_numbers = (
            int(name.removeprefix("run-")) for name in names if name.startswith("run-")
        )
        return self._fixed_run or max(run_numbers, default=1)

    def at_run(self, run_no: int) -> Topic:
        """Return a view of the topic pinned to ``run_no``, ignoring later runs."""
        topic = FolderTopic(self.spark, self.name, self.serializer, self.deserializer)
        topic._fixed_run = run_no
        return topic

    def start_afresh(self) -> None:
        """Start a new run, or keep the current one if unused: a consumer may be waiting on it."""
        if self._run().files():
            self._run(ahead=1)

    def send(
        self,
        records: DataFrame,
        text: ColumnOrName,
        headers: Sequence[ColumnOrName] = (),
        order: Sequence[str] = (),
        segment: str | None = None,
    ) -> None:
        """Append the messages, with exactly-once semantics if ``segment`` is set."""
        ordered = sort_if_requested(records, order)
        position = monotonically_increasing_id()
        self._run().append(self._as_messages(ordered, position, text, headers), segment)

    def send_numbered(
        self,
        records: DataFrame,
        text: ColumnOrName,
        position_col: str,
        part_col: str,
        segment: str | None = None,
    ) -> None:
        """Write each sorted range without a shuffle and commit the files in range order."""
        messages = self._as_messages(records, col(position_col), text, [part_col])
        self._run().append(
            messages.sortWithinPartitions(part_col, "msg_offset"), segment, part_col
        )

    def restore(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their original offsets and timestamps."""
        self._run().append(sort_if_requested(messages, ["msg_offset"]))

    def _as_messages(
        self,
        records: DataFrame,
        position: Column,
        text: ColumnOrName,
        headers: Sequence[ColumnOrName],
    ) -> DataFrame:
        return records.select(
            (position + self._next_offset()).alias("msg_offset"),
            utc_now().alias("arrived_at"),
            self.serializer(as_column(text)).alias("payload"),
            *headers,
        )

    def _messages(self, headers: str, streaming: bool) -> DataFrame:
        schema = f"{MESSAGE_SCHEMA}, {headers}" if headers else MESSAGE_SCHEMA
        if (Location(self.spark, self.name) / _PARTITIONING_FILE).exists():
            schema = f"msg_partition int, {schema}"
        return self._run().stream(schema) if streaming else self._run().read(schema)

    def _run(self, ahead: int = 0) -> SegmentStore:
        run_dir = Location(self.spark, self.name) / f"run-{self.run_no() + ahead}"
        if self._segments is None or self._segments.folder.path != run_dir.path:
            self._segments = SegmentStore(run_dir)
        return self._segments

    def _next_offset(self) -> int:
        for path in reversed(self._run().files()):
            messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(path)
            max_offset = messages.agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


class PartitionedTopic(FolderTopic):
    """A file-backed topic that is hash-partitioned on the ``key`` column.

    Messages with the same key, including null, go to the same partition. Offsets are contiguous
    from 0 within each partition, and there is no ordering across partitions. The directory can also
    be read by a plain ``FolderTopic``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str,
        partitions: int = DEFAULT_PARTITIONS,
    ) -> None:
        super().__init__(spark, name)
        if partitions < 1:
            raise ValueError(f"A topic needs at least one partition, not {partitions}.")
        self.key, self.partitions = key, partitions
        folder = Location(spark, self.name)
        expected_spec = f"{partitions} partitions by {key}"
        if not (folder / _PARTITIONING_FILE).exists():
            if self._run().files():
                raise ValueError(
                    f"The topic {self.name} holds messages without a partition."
                )
            folder.add_text(_PARTITIONING_FILE, expected_spec)
        if (actual_spec := (folder / _PARTITIONING_FILE).read_text()) != expected_spec:
            raise ValueError(
                f"The topic {self.name} has {actual_spec}, not {expected_spec}."
            )

    def send(
        self,
        records: DataFrame,
        text: ColumnOrName,
        headers: Sequence[ColumnOrName] = (),
        order: Sequence[str] = (),
        segment: str | None = None,
    ) -> None:
        """Append the messages to their partitions, sorted by the required ``order`` columns."""
        if not order:
            raise ValueError("Numbering the messages of a partition needs an order.")
        partition_id = pmod(xxhash64(self.key), lit(self.partitions)).cast("int")
        df = records.withColumn("_partition", partition_id)
        # Each segment is committed with its end offsets, which are where the next segment starts.
        start_offsets = (
            json.loads(self._run().last_note() or "null") or [0] * self.partitions
        )
        row_counts = dict(df.groupBy("_partition").count().collect())
        end_offsets = [
            offset + row_counts.get(i, 0) for i, offset in enumerate(start_offsets)
        ]
        messages = assign_sequence_for_write(
            df, order, "_place", "_part", ["_partition"]
        ).select(
            col("_partition").alias("msg_partition"),
            (col("_place") + lit(start_offsets)[col("_partition")]).alias("msg_offset"),
            utc_now().alias("arrived_at"),
            self.serializer(as_column(text)).alias("payload"),
            *headers,
            (col("_part").cast("long") * self.partitions + col("_partition")).alias(
                "part"
            ),
        )
        sorted_messages = messages.sortWithinPartitions("part", "msg_offset")
        self._run().append(sorted_messages, segment, "part", json.dumps(end_offsets))

    def send_numbered(
        self,
        records: DataFrame,
        text: ColumnOrName,
        position_col: str,
        part_col: str,
        segment: str | None = None,
    ) -> None:
        """Send the records, assigning new per-partition offsets in ``position_col`` order."""
        self.send(records, text, order=[position_col], segment=segment)


class RecordedTopic(Topic):
    """A topic backed by a table of recorded messages.

    Streaming in offset order requires a ``sorted_copy`` directory. Consumers that do not depend on
    ordering can skip the copy with ``ordered=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        ordered: bool = True,
        sorted_copy: str | None = None,
    ) -> None:
        super().__init__(spark, name)
        self.data_dir = data_dir
        self.order = ["msg_offset"] if ordered else []
        self.sorted_copy = sorted_copy

    def _messages(self, headers: str, streaming: bool) -> DataFrame:
        columns = [*MESSAGE_COLUMNS, *parse_header_schema(headers).names]
        table_args = self.spark, self.data_dir, self.name
        if streaming:
            return stream_table(*table_args, columns, self.order, self.sorted_copy)
        return read_table(*table_args).select(*columns)


class KafkaTopic(WritableTopic):
    """A Kafka topic. Requires the ``spark-sql-kafka`` package in the Spark session.

    The header named by ``key`` is sent as the record key, so each series stays ordered within one
    partition. Kafka does not guarantee ordering across partitions, and delivery is at least once.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        brokers: str = DEFAULT_BROKERS,
        key: str | None = None,
        options: Mapping[str, str] | None = None,
        serializer: Codec = encode_utf8,
        deserializer: Codec = decode_utf8,
    ) -> None:
        super().__init__(spark, name, serializer, deserializer)
        self.key = key
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}
        self._run_id: str | None = None

    def run_id(self) -> str:
        """Return the ID of the run this instance started, or a new ID per call if there is none."""
        return self._run_id or uuid.uuid4().hex

    def start_afresh(self) -> None:
        """Start a new run and set its ID as the ``RUN_HEADER`` header of subsequent messages.

        Existing messages are retained, since only a broker administrator may purge a Kafka topic.
        """
        self._run_id = uuid.uuid4().hex
        logger.warning(
            "The Kafka topic %s keeps its earlier messages. New ones have the header %s=%s.",
            self.name,
            RUN_HEADER,
            self._run_id,
        )

    def send(
        self,
        records: DataFrame,
        text: ColumnOrName,
        headers: Sequence[ColumnOrName] = (),
        order: Sequence[str] = (),
        segment: str | None = None,
    ) -> None:
        """Append the messages with at-least-once semantics. ``segment`` is ignored."""
        writer = self.to_records(records, text, headers, order).write.format("kafka")
        writer.options(topic=self.name, **self.options).save()

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        max_offsets = (
            DEFAULT_BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(max_offsets),
            "includeHeaders": "true",
            **self.options,
        }

    def to_records(
        self,
        records: DataFrame,
        text: ColumnOrName,
        headers: Sequence[ColumnOrName] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Convert records to the schema expected by Spark's Kafka sink."""
        if order and self.key:
            # Kafka preserves per-key ordering only if a single writer sends each key.
            records = records.repartition(self.key).sortWithinPartitions(*order)
        else:
            records = sort_if_requested(records, order)
        messages = records.select(
            self.serializer(as_column(text)).alias("value"), *headers
        )
        values = {
            name: encode_utf8(col(name).cast("string")) for name in messages.columns[1:]
        }
        if self._run_id:
            values[RUN_HEADER] = encode_utf8(lit(self._run_id))
        key = values.pop(self.key, lit(None).cast("binary"))
        header_pairs = array(
            *(struct(lit(name), value) for name, value in values.items())
        )
        return messages.select(
            key.alias("key"),
            "value",
            header_pairs.cast("array<struct<key: string, value: binary>>").alias(
                "headers"
            ),
        )

    def from_records(self, records: DataFrame, headers: str = "") -> DataFrame:
        """Convert records from Spark's Kafka source to the message schema."""

        def get_header(name: str) -> Column:
            matches = F.filter("headers", lambda header: header["key"] == name)
            return (
                col("key")
                if name == self.key
                else try_element_at(matches, lit(-1))["value"]
            )

        return records.select(
            col("partition").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            to_utc_ntz("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
            *(
                decode_utf8(get_header(field.name))
                .try_cast(field.dataType)
                .alias(field.name)
                for field in parse_header_schema(headers)
            ),
        )

    def _messages(self, headers: str, streaming: bool) -> DataFrame:
        reader = self.spark.readStream if streaming else self.spark.read
        records = reader.format("kafka").options(**self.read_options()).load()
        return self.from_records(records, headers)


def parse_header_schema(headers: str) -> StructType:
    """Parse a DDL string of header columns. An empty string yields an empty schema."""
    return StructType.fromDDL(headers) if headers else StructType()
