"""Shared infrastructure for streaming jobs: query lifecycle, checkpoints and output tables."""

from __future__ import annotations

import datetime
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from streamtally.operators.messages import (
    filter_accepted,
    select_rejected,
    drop_raw_payloads,
)
from streamtally.session import default_settings, is_local
from streamtally.sources.locations import Location
from streamtally.sources.outputs import AppendTable, KeyedTable, OutputTable, TextLog
from streamtally.sources.topics import MESSAGE_COLUMNS, Topic, partition_columns

# State grows with the number of keys, so it is kept on disk rather than on the heap. Sessions
# are merged before the shuffle, so that a hot key is reduced to a few rows.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.noDataProgressEventInterval": "1s",
}

MAX_LOGGED_LINES = 20

BatchHandler = Callable[[DataFrame, int], None]

_COALESCE_CACHED_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_HEARTBEAT_SOURCE = "RatePerMicroBatch"
_POLL_SECONDS = 0.05
_TOPIC_POLL_SECONDS = 1

logger = logging.getLogger(__name__)


class TopicRestarted(RuntimeError):
    """Raised in follow mode when a producer starts a new run and the old run is fully consumed."""


@dataclass(frozen=True)
class ConsumerGroup:
    """A named consumer group. A new group starts at the earliest offset; an existing one resumes.

    Checkpoints and output tables are stored under ``folder``. With ``follow``, jobs run until they
    are stopped. Otherwise they terminate after processing the data available at startup.
    """

    name: str
    folder: str
    follow: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.strip())
        if not self.name:
            raise ValueError("A consumer group needs a name that is not blank.")

    def open(self, spark: SparkSession, job_name: str, *topics: Topic) -> StreamJob:
        """Create a job. A restarted topic has a new log ID, so the job gets a new directory."""
        topic_logs = [(topic, topic.log_id()) for topic in topics]
        path = "/".join(
            [self.folder, self.name, job_name, *(log_id for _, log_id in topic_logs)]
        )
        return StreamJob(Location(spark, path), self.follow, topic_logs)


class StreamJob:
    """The streaming queries of one job, and the tables that they write."""

    def __init__(
        self, home: Location, follow: bool, topic_logs: Sequence[tuple[Topic, str]] = ()
    ) -> None:
        self.home = home
        self.follow = follow
        self.queries: list[StreamingQuery] = []
        self.tables: dict[str, OutputTable] = {}
        self._writers: list[DataStreamWriter] = []
        self._logs = topic_logs
        self._logs_checked = time.monotonic()

    def read(self, table: str) -> DataFrame:
        """Return the current contents of one of the job's output tables."""
        return self.tables[table].read()

    def wait(self, until: Callable[[], bool] = lambda: False) -> StreamJob:
        """Block until the job ends or ``until`` returns true, then stop it. Raise if a query fails.

        If a producer restarts the topic, a job in follow mode finishes the old run and raises
        ``TopicRestarted``; ``run_with_restarts`` then continues with the new run.
        """
        try:
            self._poll(lambda: until() or self._is_superseded())
            if self.follow and self._has_new_run() and not until():
                has_caught_up = self._catching_up()
                self._poll(lambda: until() or has_caught_up())
                if not until():
                    raise TopicRestarted(
                        f"The topic of {self.home.path} was started afresh."
                    )
        finally:
            self.stop()
        return self

    def stop_when_caught_up(self) -> StreamJob:
        """Run a follow-mode job at its trigger interval until it has no new data, then stop it."""
        return self.wait(self._catching_up())

    def stop(self) -> None:
        """Stop immediately. An interrupted batch is reprocessed on the next start."""
        for query in self.queries:
            query.stop()

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        """Register an append-only output table, written one batch at a time."""
        self.tables[name] = table = AppendTable(self.home / name, schema)
        return table

    def text_log(self, name: str) -> TextLog:
        """Register an append-only text log, written one batch at a time."""
        self.tables[name] = log = TextLog(self.home / name)
        return log

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        lookup: Sequence[str] = (),
    ) -> KeyedTable:
        """Register an output table with one current row per key."""
        self.tables[name] = table = KeyedTable(self.home / name, schema, keys, lookup)
        return table

    def store(self, name: str, rows: DataFrame) -> StreamJob:
        """Add a query that appends a stream to the table ``name``, exactly once."""
        self.tables[name] = table = OutputTable(self.home / name, rows.schema)
        return self._add(
            name, rows.writeStream.format("parquet").option("path", table.folder.path)
        )

    def on_batch(
        self,
        rows: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        interval: float = 0,
    ) -> StreamJob:
        """Add the job's main query. In follow mode, it triggers every ``interval`` seconds."""
        return self._add(
            "main", rows.writeStream.outputMode(mode).foreachBatch(handler), interval
        )

    def on_accepted(
        self,
        messages: DataFrame,
        handler: BatchHandler,
        columns: Sequence[str],
        headers: Sequence[str] = (),
        interval: float | None = None,
    ) -> StreamJob:
        """Add a main query that passes the ``columns`` of accepted messages to ``handler``.

        Each batch is parsed once. Rejected messages go to ``quarantine`` unchanged, with their
        ``headers`` and rejection reason. If ``interval`` is set, a batch runs at that interval
        even when there is no new data.
        """
        quarantine_cols = [*partition_columns(messages), *MESSAGE_COLUMNS, *headers]
        quarantine = self.append_table(
            "quarantine", select_rejected(messages, quarantine_cols).schema
        )

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            quarantine.append(select_rejected(batch, quarantine_cols), batch_id)
            handler(filter_accepted(batch).select(*columns), batch_id)

        projected = drop_raw_payloads(messages).select(
            *dict.fromkeys([*quarantine_cols, "reason", *columns])
        )
        if interval is not None:
            projected = with_heartbeat(projected)
        return self.on_batch(
            projected, with_cached_batch(route_batch), interval=interval or 0
        )

    def start(self) -> StreamJob:
        """Start all added queries without blocking. If one fails to start, stop the others."""
        spark = self.home.spark
        settings = dict(STREAM_SETTINGS)
        if is_local(spark):
            # Spark's default would have one machine open 200 state stores for every batch.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            try:
                while self._writers:
                    self.queries.append(self._writers.pop(0).start())
            except Exception:
                self.stop()
                raise
        return self

    def _poll(self, until: Callable[[], bool]) -> None:
        running = self.queries
        while running and not until():
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]

    def _has_new_run(self) -> bool:
        self._logs_checked = time.monotonic()
        return any(topic.log_id() != log_id for topic, log_id in self._logs)

    def _is_superseded(self) -> bool:
        is_check_due = time.monotonic() > self._logs_checked + _TOPIC_POLL_SECONDS
        return self.follow and is_check_due and self._has_new_run()

    def _catching_up(self) -> Callable[[], bool]:
        """Return a predicate for whether every query polled after this call and found no data."""
        now = datetime.datetime.now(datetime.UTC)

        def is_caught_up(query: StreamingQuery) -> bool:
            progress = query.lastProgress
            if (
                not progress
                or datetime.datetime.fromisoformat(progress.timestamp) <= now
            ):
                return False
            topic_sources = (
                source
                for source in progress.sources
                if _HEARTBEAT_SOURCE not in source.description
            )
            return all(
                source.startOffset == source.endOffset for source in topic_sources
            )

        return lambda: all(map(is_caught_up, self.queries))

    def _add(
        self, name: str, writer: DataStreamWriter, interval: float = 0
    ) -> StreamJob:
        if self.follow:
            writer = writer.trigger(
                processingTime=f"{round(interval * 1000)} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        checkpoint_path = f"{self.home.path}/checkpoints/{name}"
        self._writers.append(writer.option("checkpointLocation", checkpoint_path))
        return self


def run_with_restarts(
    start_job: Callable[[], StreamJob],
    restarts: int,
    pause: float = 1,
    until: Callable[[], bool] = lambda: False,
) -> StreamJob:
    """Start a consumer and wait for it, resuming after a failure such as a lost connection.

    In follow mode, it also switches to each new producer run, which does not count as a restart.
    """
    while True:
        try:
            return start_job().wait(until)
        except TopicRestarted as exc:
            logger.info("%s Following the new run.", exc)
        except StreamingQueryException as exc:
            if (restarts := restarts - 1) < 0:
                raise
            logger.warning("Resuming in %s seconds after: %s", pause, exc)
            time.sleep(pause)


def log_batch_preview(
    rows: Callable[[], DataFrame], line: Column, order_by: Sequence[Column | str]
) -> None:
    """Log a batch's first rows if INFO logging is enabled. The output table has the full result."""
    if logger.isEnabledFor(logging.INFO):
        preview = (
            rows().orderBy(*order_by).limit(MAX_LOGGED_LINES + 1).select(line).collect()
        )
        for (text,) in preview[:MAX_LOGGED_LINES]:
            logger.info("%s", text)
        if len(preview) > MAX_LOGGED_LINES:
            logger.info("The output table holds the rest of this batch.")


def with_heartbeat(rows: DataFrame) -> DataFrame:
    """Union the stream with a heartbeat that forces a batch on every trigger but adds no rows."""
    heartbeat = heartbeat_stream(rows.sparkSession).filter(col("value") < 0).select()
    return rows.unionByName(heartbeat, allowMissingColumns=True)


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with exactly one row per trigger, so a query runs even without new data."""
    options = {"rowsPerBatch": 1, "numPartitions": 1}
    return spark.readStream.format("rate-micro-batch").options(**options).load()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    with default_settings(rows.sparkSession, _COALESCE_CACHED_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler that reads its batch more than once so that the batch is cached."""

    def cached_handler(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handler(batch, batch_id)

    return cached_handler
