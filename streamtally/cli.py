"""Command-line interface with one subcommand per producer, consumer and end-to-end job."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from streamtally.functions.report_text import BAR_WIDTH
from streamtally.operators.attempts import CSV, JSON
from streamtally.operators.ranking import DEFAULT_TOP_K
from streamtally.operators.snapshots import REPORT_INTERVAL_SECONDS
from streamtally.operators.stalls import DEFAULT_RULE, StallRule
from streamtally.plans.catalog import all_plans
from streamtally.session import get_session
from streamtally.sources.locations import Location
from streamtally.sources.logs import load_logs
from streamtally.sources.outputs import read_output
from streamtally.sources.topics import (
    DEFAULT_PARTITIONS,
    FolderTopic,
    KafkaTopic,
    WritableTopic,
)
from streamtally.streaming import (
    counts,
    end_to_end,
    leaderboards,
    producers,
    relays,
    stalls,
)
from streamtally.streaming.jobs import ConsumerGroup, StreamJob, run_with_restarts
from streamtally.streaming.sessions import MAX_LATENESS, SESSION_GAP, close_sessions

WIRE_FORMATS = {wire_format.name: wire_format for wire_format in (JSON, CSV)}

_OPTIONS = {
    "source": {"required": True, "help": "a source file, or a folder of them"},
    "choices": {"required": True, "help": "a Parquet table of choices"},
    "rules": {"required": True, "help": "the rule sheet, a CSV file with a header"},
    "format": {
        "required": True,
        "choices": WIRE_FORMATS,
        "help": "how attempts are written",
    },
    "topic": {
        "required": True,
        "help": "a topic folder, or with --brokers a Kafka topic",
    },
    "target": {"required": True, "help": "the topic to forward to"},
    "brokers": {"help": "Kafka bootstrap servers, such as localhost:9092"},
    "quarantine": {"required": True, "help": "where to list what cannot be sent"},
    "pace": {"type": float, "help": "messages per second (default: all at once)"},
    "passes": {
        "type": int,
        "default": 1,
        "help": "how often to play the source (default: 1)",
    },
    "forever": {"action": "store_true", "help": "replay without end; needs --pace"},
    "log": {"help": "a folder for a record of every message sent"},
    "output": {"required": True, "help": "the folder for progress and output tables"},
    "group": {"default": "default", "help": "the consumer group; a known one resumes"},
    "follow": {"action": "store_true", "help": "keep waiting for new messages"},
    "restarts": {
        "type": int,
        "default": 3,
        "help": "how often to resume after a failure",
    },
    "window-size": {
        "type": int,
        "default": DEFAULT_RULE.size,
        "help": "readings per window",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_RULE.threshold,
        "help": "a stall's range",
    },
    "partitions": {
        "type": int,
        "default": DEFAULT_PARTITIONS,
        "help": "partitions of the target",
    },
    "silence": {"default": SESSION_GAP, "help": "the longest pause within a session"},
    "lateness": {
        "default": MAX_LATENESS,
        "help": "how late a message may be, such as '1 hour'",
    },
    "interval": {
        "type": float,
        "default": REPORT_INTERVAL_SECONDS,
        "help": "seconds per report",
    },
    "top": {"type": int, "default": DEFAULT_TOP_K, "help": "places per report"},
    "bar-width": {
        "type": int,
        "default": BAR_WIDTH,
        "help": "length of the leader's bar",
    },
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], StreamJob]


def publish_posts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish the elements of JSON array files to a topic."""
    topic = _topic(spark, args)
    passes = None if args.forever else args.passes
    return producers.publish_posts(
        args.source, topic, args.quarantine, args.pace, passes, log=args.log
    )


def publish_readings(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish temperature readings from thermometer CSV files to a topic."""
    topic = _topic(spark, args, key="smoker_id")
    passes = None if args.forever else args.passes
    return producers.publish_readings(
        args.source, topic, args.quarantine, args.pace, passes, log=args.log
    )


def publish_attempts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Evaluate choices against the rule sheet and publish them to a topic."""
    choices_df = spark.read.parquet(args.choices)
    wire_format = WIRE_FORMATS[args.format]
    topic = _topic(spark, args)
    return producers.publish_attempts(
        choices_df, args.rules, topic, wire_format, args.pace, log=args.log
    )


def count_authors(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a running count of messages per author."""
    return counts.count_messages(_topic(spark, args), _build_consumer_group(args))


def count_authors_across_runs(spark: SparkSession, args: Arguments) -> StreamJob:
    """Count messages per author across producer restarts that recreate the topic folder."""
    return counts.count_across_runs(
        FolderTopic(spark, args.topic), _build_consumer_group(args)
    )


def stall_alerts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Alert when a thermometer's readings plateau."""
    topic = _topic(spark, args, key="smoker_id")
    return stalls.alert_on_stalls(
        topic, _build_consumer_group(args), args.window_size, args.threshold
    )


def partitioned_alerts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Repartition readings into a topic folder and raise stall alerts from it."""
    source = _topic(spark, args, key="smoker_id")
    rule = StallRule(args.window_size, args.threshold)
    return end_to_end.partitioned_stall_alerts(
        source, args.target, _build_consumer_group(args), args.partitions, rule
    )


def cook_sessions(spark: SparkSession, args: Arguments) -> StreamJob:
    """Sessionize readings per thermometer and write each session when it closes."""
    topic = _topic(spark, args, key="smoker_id")
    return close_sessions(
        topic, _build_consumer_group(args), args.silence, args.lateness
    )


def leaderboard(spark: SparkSession, args: Arguments) -> StreamJob:
    """Report totals and the best, worst and top-ranked evolutions."""
    topic = _topic(spark, args)
    wire_format = WIRE_FORMATS[args.format]
    return leaderboards.report_leaderboard(
        topic,
        _build_consumer_group(args),
        wire_format,
        args.interval,
        args.top,
        args.bar_width,
    )


def archive(spark: SparkSession, args: Arguments) -> StreamJob:
    """Archive every message in a topic exactly once."""
    return relays.archive_topic(_topic(spark, args), _build_consumer_group(args))


def csv_to_json(spark: SparkSession, args: Arguments) -> StreamJob:
    """Forward CSV attempts to another topic as typed JSON."""
    target = _topic(spark, args, option="target")
    return relays.bridge_csv_to_json(
        _topic(spark, args), target, _build_consumer_group(args)
    )


def posts_to_counts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Stream post files through a topic and count posts per author."""
    return end_to_end.posts_to_author_counts(
        spark, args.source, args.output, args.passes
    )


def cooks_to_alerts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Stream thermometer files through a topic and raise stall alerts."""
    rule = StallRule(args.window_size, args.threshold)
    return end_to_end.cooks_to_stall_alerts(
        spark, args.source, args.output, args.passes, rule
    )


def choices_to_leaderboard(spark: SparkSession, args: Arguments) -> StreamJob:
    """Evaluate choices, stream them through a topic and report the leaderboard."""
    choices_df = spark.read.parquet(args.choices)
    wire_format = WIRE_FORMATS[args.format]
    return end_to_end.choices_to_leaderboard(
        choices_df, args.rules, args.output, wire_format
    )


_FILE_PRODUCER_OPTIONS = (
    "source",
    "topic",
    "brokers",
    "quarantine",
    "pace",
    "passes",
    "forever",
    "log",
)
_CONSUMER_OPTIONS = ("topic", "brokers", "output", "group", "follow", "restarts")
_COMMANDS: dict[Command, Sequence[str]] = {
    publish_posts: _FILE_PRODUCER_OPTIONS,
    publish_readings: _FILE_PRODUCER_OPTIONS,
    publish_attempts: ("choices", "rules", "format", "topic", "brokers", "pace", "log"),
    count_authors: _CONSUMER_OPTIONS,
    count_authors_across_runs: ("topic", "output", "group", "follow", "restarts"),
    stall_alerts: (*_CONSUMER_OPTIONS, "window-size", "threshold"),
    partitioned_alerts: (
        *_CONSUMER_OPTIONS,
        "target",
        "partitions",
        "window-size",
        "threshold",
    ),
    cook_sessions: (*_CONSUMER_OPTIONS, "silence", "lateness"),
    leaderboard: (*_CONSUMER_OPTIONS, "format", "interval", "top", "bar-width"),
    archive: _CONSUMER_OPTIONS,
    csv_to_json: (*_CONSUMER_OPTIONS, "target"),
    posts_to_counts: ("source", "output", "passes"),
    cooks_to_alerts: ("source", "output", "passes", "window-size", "threshold"),
    choices_to_leaderboard: ("choices", "rules", "format", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("streamtally").setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"streamtally: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streamtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=_run_job, command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    logs_parser = subparsers.add_parser(
        "load-logs", help="Load a folder of text logs into a table."
    )
    logs_parser.add_argument(
        "--source", required=True, help="a folder of <program>_<process id>.log"
    )
    logs_parser.add_argument(
        "--output", required=True, help="a new folder for the records"
    )
    logs_parser.add_argument(
        "--quarantine", required=True, help="a new folder for what gives no record"
    )
    logs_parser.set_defaults(action=_load_logs)

    show_parser = subparsers.add_parser(
        "show", help="Show the current rows of a job's output table."
    )
    show_parser.add_argument("table", help="the table's folder, as the job printed it")
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    show_parser.set_defaults(action=_show_table)

    subparsers.add_parser("plans", help="List the ready-made plans.").set_defaults(
        action=_list_plans
    )
    run_parser = subparsers.add_parser(
        "run", help="Run a plan over a folder of stored tables."
    )
    run_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument("--data", required=True, help="the folder of stored tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result (default: show its first rows)"
    )
    run_parser.add_argument(
        "--path",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="one of the plan's optional paths, such as table=/data/landed",
    )
    run_parser.set_defaults(action=_run_plan)
    return parser


def _get_spark_session() -> SparkSession:
    spark = get_session()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _run_job(args: Arguments) -> None:
    spark = _get_spark_session()
    interrupted = threading.Event()
    previous_handler = signal.getsignal(signal.SIGINT)

    def start_job() -> StreamJob:
        job = args.command(spark, args)
        # PySpark's SIGINT handler would interrupt the blocking call that awaits the job.
        signal.signal(signal.SIGINT, lambda *_: interrupted.set())
        for name, table in job.tables.items():
            print(f"{name}: {table.folder.path}")
        return job

    try:
        run_with_restarts(
            start_job, getattr(args, "restarts", 0), until=interrupted.is_set
        )
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _load_logs(args: Arguments) -> None:
    records_df, quarantine_df = load_logs(
        _get_spark_session(), args.source, args.output, args.quarantine
    )
    print(
        f"records: {records_df.count()}\nfiles and lines left out: {quarantine_df.count()}"
    )


def _show_table(args: Arguments) -> None:
    read_output(Location(_get_spark_session(), args.table)).show(args.rows, truncate=60)


def _list_plans(_: Arguments) -> None:
    for name, plan in all_plans().items():
        print(f"{name:30} {plan.__doc__.splitlines()[0]}")


def _run_plan(args: Arguments) -> None:
    plan = all_plans()[args.plan]
    paths = dict(pair.partition("=")[::2] for pair in args.path)
    optional_params = [
        name
        for name, p in inspect.signature(plan).parameters.items()
        if p.default is None
    ]
    if not set(paths) <= set(optional_params):
        raise ValueError(f"The optional paths of {args.plan} are {optional_params}.")
    result_df = plan(_get_spark_session(), args.data, **paths)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _topic(
    spark: SparkSession, args: Arguments, option: str = "topic", key: str | None = None
) -> WritableTopic:
    name = getattr(args, option)
    return (
        KafkaTopic(spark, name, args.brokers, key)
        if args.brokers
        else FolderTopic(spark, name)
    )


def _build_consumer_group(args: Arguments) -> ConsumerGroup:
    return ConsumerGroup(args.group, args.output, args.follow)
