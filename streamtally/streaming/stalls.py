"""Streaming consumers that detect stalls in temperature readings.

A rolling window needs rows from earlier micro-batches. A stateful function could provide them, but
it would receive all of a batch's rows for one key in a single task. These jobs instead store the
last few rows of each series in a state table, prepend them to the next batch, and run the batch
operators, which distribute a hot key across many tasks. Streams and backfills therefore share one
implementation.

Each job writes its outputs before updating its lookback state, so a batch replayed after a restart
finds either the same lookback rows or all of its outputs already committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from streamtally.functions.report_text import format_stall_line
from streamtally.operators.joins import null_safe_join
from streamtally.operators.messages import field
from streamtally.operators.ranking import top_k_per_group
from streamtally.operators.readings import parse_readings
from streamtally.operators.series import RunningAggregate, Series
from streamtally.operators.stalls import (
    DEFAULT_RULE,
    StallRule,
    detect_stalls,
    stall_transitions,
)
from streamtally.sources.topics import Topic, partition_columns
from streamtally.streaming.jobs import (
    BatchHandler,
    ConsumerGroup,
    StreamJob,
    log_batch_preview,
    cached,
    with_cached_batch,
)

_BATCH_ID_COL = "from_batch"


def alert_on_stalls(
    topic: Topic,
    group: ConsumerGroup,
    size: int = DEFAULT_RULE.size,
    threshold: float = DEFAULT_RULE.threshold,
    key: str = "smoker_id",
    headers: str = "smoker_id bigint",
) -> StreamJob:
    """Detect stalls in a topic of JSON readings and append them to ``alerts``.

    A reading triggers an alert when the window of ``size`` readings ending at it has a temperature
    range within ``threshold``. Each value of the header ``key``, including null, is one series
    ordered by offset. Alerts retain the ``headers`` columns and include a human-readable ``line``,
    which is logged and written with its key to the text files in ``lines``. Invalid messages go to
    ``quarantine`` and are excluded from all windows.
    """
    rule = StallRule(size, threshold)
    job = group.open(topic.spark, "stall_alerts", topic)
    header_cols = StructType.fromDDL(headers).names
    numeral = field("temperature").numeral(col("temperature"))
    messages = parse_readings(topic.stream(headers)).withColumn("numeral", numeral)
    id_cols = [*partition_columns(messages), "msg_offset"]
    columns = [*id_cols, *header_cols, "reading_ts", "temperature", "numeral"]
    line = format_stall_line("reading_ts", "numeral", "window_size")
    write_alerts = _make_alert_writer(
        job, messages.select(*columns), key, "msg_offset", rule, line=line
    )
    text_log = job.text_log("lines")
    log_line = format_string("[%s %s] %s", lit(key), key, "line")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        write_alerts(readings, batch_id)
        batch_alerts = job.tables["alerts"].read_batch(batch_id)
        text_log.append(batch_alerts.select(log_line), batch_id)
        log_batch_preview(lambda: batch_alerts, log_line, id_cols)

    return job.on_accepted(messages, process_batch, columns, header_cols).start()


def alert_on_rows(
    readings: DataFrame,
    group: ConsumerGroup,
    key: str = "smoker_id",
    row_id: str = "reading_id",
    rule: StallRule = DEFAULT_RULE,
) -> StreamJob:
    """Append stalls to ``alerts`` for any stream whose batches arrive in ``row_id`` order."""
    job = group.open(readings.sparkSession, "stalled_rows")
    process_batch = _make_alert_writer(job, readings, key, row_id, rule)
    return job.on_batch(readings, with_cached_batch(process_batch)).start()


def _make_alert_writer(
    job: StreamJob,
    readings: DataFrame,
    key: str,
    row_id: str,
    rule: StallRule,
    **extra_cols: Column,
) -> BatchHandler:
    template_df = readings.withColumn("window_size", lit(0)).withColumns(extra_cols)
    alerts_table = job.append_table("alerts", template_df.schema)

    def write_alerts(df: DataFrame, batch_id: int) -> None:
        stalls = detect_stalls(df, [key], [_BATCH_ID_COL, row_id], rule)
        alerts_table.append(
            _filter_to_batch(stalls, batch_id).withColumns(extra_cols), batch_id
        )

    return _with_lookback(job, readings, key, row_id, rule.size, write_alerts)


def notify_of_transitions(
    readings: DataFrame,
    group: ConsumerGroup,
    key: str = "smoker_id",
    row_id: str = "reading_id",
    rule: StallRule = DEFAULT_RULE,
) -> StreamJob:
    """Append the readings at which a stall began or ended to ``notices``.

    ``readings`` must be a stream whose batches arrive in ``row_id`` order. A stall's start and end
    notices share a ``stall_no``, which numbers the stalls in each series from 1.
    """
    job = group.open(readings.sparkSession, "stall_transitions")
    template_df = readings.withColumns(
        {"transition": lit(""), "stall_no": lit(0).cast("long")}
    )
    notices_table = job.append_table("notices", template_df.schema)
    count_schema = template_df.select(key, col("stall_no").alias("n_stalls")).schema
    counts_table = job.keyed_table("stall_counts", count_schema, [key])
    running_stall_count = RunningAggregate.sum(
        (col("transition") == "began").cast("long")
    )

    def write_notices(df: DataFrame, batch_id: int) -> None:
        transitions = stall_transitions(df, [key], [_BATCH_ID_COL, row_id], rule)
        with cached(_filter_to_batch(transitions, batch_id)) as batch_transitions:
            series = Series.of(batch_transitions, [key], [row_id]).with_running(
                {"new": running_stall_count}
            )
            notices = (
                null_safe_join(
                    series.to_frame(),
                    counts_table.read(matching=batch_transitions),
                    [key],
                    "left",
                )
                .withColumn("stall_no", coalesce("n_stalls", lit(0)) + col("new"))
                .drop("n_stalls", "new")
            )
            notices_table.append(notices, batch_id)
        latest_counts = (
            notices_table.read_batch(batch_id).groupBy(key).agg(F.max("stall_no"))
        )
        counts_table.upsert(latest_counts.toDF(key, "n_stalls"), batch_id)

    process_batch = _with_lookback(job, readings, key, row_id, rule.size, write_notices)
    return job.on_batch(readings, with_cached_batch(process_batch)).start()


def track_status(
    readings: DataFrame,
    group: ConsumerGroup,
    key: str = "smoker_id",
    order_by: Sequence[str] = ("taken_at", "reading_id"),
    rule: StallRule = DEFAULT_RULE,
) -> StreamJob:
    """Upsert each series' latest reading, ``n_readings`` and ``stalled`` into the ``status`` table.

    Recency is determined by ``order_by`` rather than arrival order, so a late-arriving reading never
    overwrites a newer one. The ``tail`` column holds the readings used to compute ``stalled``.
    """
    job = group.open(readings.sparkSession, "smoker_status")
    columns = [*order_by, rule.value]
    readings = readings.select(key, *columns)

    def compute_status(tails: DataFrame) -> DataFrame:
        values = col("tail")[rule.value]
        value_range = when(
            F.size(values) >= rule.size, array_max(values) - array_min(values)
        )
        latest_cols = (element_at("tail", -1)[name].alias(name) for name in columns)
        stalled = rule.allows(value_range).alias("stalled")
        return tails.select(key, *latest_cols, "n_readings", stalled, "tail")

    template_df = readings.select(
        key,
        array(struct(*columns)).alias("tail"),
        lit(0).cast("long").alias("n_readings"),
    )
    status_table = job.keyed_table("status", compute_status(template_df).schema, [key])

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        previous_status = status_table.read(matching=batch_df)
        combined_df = previous_status.select(key, inline("tail")).unionByName(batch_df)
        partial_counts = previous_status.select(key, "n_readings").union(
            batch_df.select(key, lit(1))
        )
        totals = partial_counts.groupBy(key).agg(
            F.sum("n_readings").alias("n_readings")
        )
        tails = _collect_tails(combined_df, [key], order_by, rule.size)
        status_table.upsert(
            compute_status(null_safe_join(tails, totals, [key])), batch_id
        )

    return job.on_batch(readings, with_cached_batch(upsert_status)).start()


def _with_lookback(
    job: StreamJob,
    stream_df: DataFrame,
    key: str,
    row_id: str,
    n_rows: int,
    handler: BatchHandler,
) -> BatchHandler:
    """Wrap ``handler`` so each batch also includes the previous ``n_rows`` rows of its series.

    Rows are tagged with their source batch ID, which together with ``row_id`` defines their order.
    """
    order_by = [_BATCH_ID_COL, row_id]

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn(_BATCH_ID_COL, lit(batch_id).cast("long"))

    template_df = with_batch_id(stream_df, 0)
    tail = array(struct(*_tail_columns(template_df, [key], order_by))).alias("tail")
    state_table = job.keyed_table(
        "carried", template_df.select(key, tail).schema, [key]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            state_table.read(matching=batch_df).select(key, inline("tail"))
        ) as lookback_df:
            combined_df = lookback_df.unionByName(with_batch_id(batch_df, batch_id))
            handler(combined_df, batch_id)
            state_table.upsert(
                _collect_tails(combined_df, [key], order_by, n_rows), batch_id
            )

    return process_batch


def _filter_to_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.filter(col(_BATCH_ID_COL) == batch_id).drop(_BATCH_ID_COL)


def _tail_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def _collect_tails(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Return one row per key, with its last ``n_rows`` rows in the sorted array ``tail``."""
    latest_rows = top_k_per_group(df, [desc(name) for name in order_by], n_rows, keys)
    tail = sort_array(collect_list(struct(*_tail_columns(df, keys, order_by))))
    return latest_rows.groupBy(*keys).agg(tail.alias("tail"))
