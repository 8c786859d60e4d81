"""Tests for consumer restarts, crash recovery, idle topics and malformed messages."""

import json
import logging
import time
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from streamtally.operators.attempts import CSV, JSON
from streamtally.plans import common
from streamtally.plans import end_to_end as end_to_end_plans
from streamtally.sources.outputs import KeyedTable, TextLog
from streamtally.sources.segments import SegmentStore
from streamtally.sources.tables import SCHEMAS
from streamtally.sources.topics import FolderTopic, RecordedTopic
from streamtally.streaming import end_to_end
from streamtally.streaming.counts import count_messages
from streamtally.streaming.jobs import ConsumerGroup, TopicRestarted, run_with_restarts
from streamtally.streaming.leaderboards import (
    rank_sliding_windows,
    report_leaderboard,
    explode_window_rankings,
)
from streamtally.streaming.relays import bridge_csv_to_json
from streamtally.streaming.reports import ReportSink
from streamtally.streaming.sessions import close_sessions, track_sessions
from streamtally.streaming.stalls import alert_on_stalls
from tests import datasets
from tests.brute_force import basics
from tests.brute_force import consumers as expected
from tests.brute_force import end_to_end as expected_end_to_end
from tests.brute_force import messages as expected_messages
from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df


@pytest.fixture
def group(tmp_path):
    return ConsumerGroup("first", str(tmp_path / "groups"))


@pytest.fixture
def same_folders(monkeypatch, tmp_path):
    """Pin scratch paths so a rerun plan reuses its consumer group, topics and sorted input."""
    monkeypatch.setattr(
        common, "scratch_path", lambda _, purpose: str(tmp_path / purpose)
    )


def send_json(topic, *payloads):
    messages_df = create_df(
        topic.spark, enumerate(map(json.dumps, payloads)), "at int, text string"
    )
    topic.send(messages_df, "text", order=["at"])


@pytest.mark.parametrize(
    ("plan", "write"),
    [
        ("choices_to_csv_leaderboard", "replace"),
        ("choices_to_json_leaderboard", "replace"),
        ("cook_files_to_stall_alerts", "upsert"),
        ("post_files_to_author_counts", "upsert"),
    ],
)
def test_producer_and_consumer_crashes_do_not_affect_results(
    spark, awkward_data, monkeypatch, tmp_path, fail_once, plan, write
):
    monkeypatch.setattr(end_to_end_plans, "scratch_path", lambda *_: str(tmp_path))
    run_plan = getattr(end_to_end_plans, plan)
    for target_class, method_name in [(SegmentStore, "append"), (KeyedTable, write)]:
        fail_once(target_class, method_name, afterwards=True)
        with pytest.raises((OSError, StreamingQueryException), match="made-up failure"):
            run_plan(spark, awkward_data)
    expected_rows = getattr(expected_end_to_end, plan)(datasets.load(awkward_data))
    assert_rows(run_plan(spark, awkward_data), expected_rows)


def test_consumer_groups_track_offsets_independently(topic, group):
    send_json(topic, {"author": "Ann"}, {})
    count_messages(topic, group).wait()
    send_json(topic, {"author": "Ann"}, {"author": None})
    expected_counts = [("Ann", 2), ("unknown", 1), (None, 1)]
    padded_args = FolderTopic(topic.spark, f" {topic.name}\t"), ConsumerGroup(
        " first ", group.folder
    )
    resumed_job = count_messages(*padded_args).wait()
    assert_rows(resumed_job.read("counts"), expected_counts)
    assert (
        sum(
            batch.numInputRows
            for q in resumed_job.queries
            for batch in q.recentProgress
        )
        == 2
    )
    new_group_job = count_messages(topic, ConsumerGroup("second", group.folder)).wait()
    assert_rows(new_group_job.read("counts"), expected_counts)


def test_consumer_restarts_after_transient_failure(topic, group, fail_once):
    send_json(topic, {"author": "Ann"})
    fail_once(KeyedTable, "upsert")
    job = run_with_restarts(lambda: count_messages(topic, group), restarts=1, pause=0)
    assert_rows(job.read("counts"), [("Ann", 1)])


def test_counts_reset_when_topic_restarts(topic, group):
    for author in ("Ann", "Bo"):
        topic.start_afresh()
        send_json(topic, {"author": author})
        assert_rows(count_messages(topic, group).wait().read("counts"), [(author, 1)])


def test_follow_mode_drains_current_producer_run_before_consuming_next(topic, group):
    jobs, deadline = [], time.monotonic() + 90

    def start_consumer():
        jobs.append(
            count_messages(topic, ConsumerGroup("live", group.folder, follow=True))
        )
        if len(jobs) == 1:
            send_json(topic, {"author": "Ann"})
            topic.start_afresh()
            send_json(topic, {"author": "Bo"})
        return jobs[-1]

    def has_committed_after_restart():
        assert time.monotonic() < deadline
        return len(jobs) > 1 and jobs[-1].tables["counts"].version() >= 0

    run_with_restarts(start_consumer, restarts=0, until=has_committed_after_restart)
    assert [collect_rows(job.read("counts")) for job in jobs] == [
        [("Ann", 1)],
        [("Bo", 1)],
    ]


def test_wait_raises_when_topic_restarts(topic, group):
    send_json(topic, {"author": "Ann"})
    job = count_messages(topic, ConsumerGroup("live", group.folder, follow=True))
    topic.start_afresh()
    deadline = time.monotonic() + 90
    with pytest.raises(TopicRestarted):
        job.wait(until=lambda: time.monotonic() > deadline)


def test_alerts_and_changed_counts_are_logged(topic, group, caplog):
    send_json(topic, {"timestamp": "noon", "temperature": 150, "author": "Ann"})
    with caplog.at_level(logging.INFO, "streamtally"):
        alert_on_stalls(topic, group, size=1).wait()
        count_messages(topic, group).wait()
    expected_alert = "[smoker_id null] STALL DETECTED at noon: Temp stable at 150°F over last 1 readings."
    assert expected_alert in caplog.messages
    assert "Messages with author Ann: 1" in caplog.messages


def test_alert_lines_are_written_exactly_once_with_normalized_numbers(
    topic, group, fail_once
):
    number_literals = [
        "150",
        "150.0",
        "1.5020e2",
        "15e1",
        "-0",
        "-0.0",
        "0.00001",
        "1e16",
        "1" * 45,
    ]
    payloads = [
        f'{{"timestamp": [1, "é"], "temperature": {literal}}}'
        for literal in number_literals
    ]
    topic.send(create_df(topic.spark, zip(payloads), "text string"), "text")
    fail_once(TextLog, "append", afterwards=True)
    job = run_with_restarts(
        lambda: alert_on_stalls(topic, group, size=1), restarts=1, pause=0
    )
    line = 'STALL DETECTED at [1,"é"]: Temp stable at {}°F over last 1 readings.'
    expected_lines = [line.format(json.loads(literal)) for literal in number_literals]
    assert_rows(job.read("alerts").select("line"), zip(expected_lines))
    assert_rows(
        job.read("lines"), [(f"[smoker_id null] {line}",) for line in expected_lines]
    )


def test_window_state_persists_across_restarts_and_skips_invalid_messages(topic, group):
    stable_readings = [{"timestamp": str(i), "temperature": 0} for i in range(4)]
    send_json(
        topic, *stable_readings[:2], {"timestamp": "no number", "temperature": "0"}
    )
    assert alert_on_stalls(topic, group, size=3).wait().read("alerts").isEmpty()
    send_json(topic, *stable_readings[2:])
    job = alert_on_stalls(topic, group, size=3).wait()
    assert_rows(
        job.read("alerts").select("reading_ts", "window_size"), [("2", 3), ("3", 3)]
    )
    assert_rows(job.read("quarantine").select("reason"), [("bad_temperature",)])


def at_minute(minute):
    return datasets.DST_GAP_TIME + timedelta(minutes=minute)


def restore_messages_at(topic, *minutes):
    rows = [
        (offset, at_minute(minute), None, None) for offset, minute in enumerate(minutes)
    ]
    topic.restore(create_df(topic.spark, rows, SCHEMAS["reading_topic"]))


@pytest.mark.parametrize(
    ("max_lateness", "sessions"),
    [(None, [(0, 90, 4), (500, 500, 1)]), ("1 hour", [(0, 30, 2), (90, 90, 1)])],
)
def test_late_message_merges_sessions_unless_closed(
    topic, group, max_lateness, sessions
):
    for minutes in [(0, 30, 90, 500), (60,)]:
        restore_messages_at(topic, *minutes)
        job = track_sessions(topic, group, max_lateness=max_lateness).wait()
    expected_rows = [
        (None, at_minute(start), at_minute(end), n) for start, end, n in sessions
    ]
    assert_rows(job.read("sessions"), expected_rows)


def test_sessions_close_and_messages_are_late_only_past_thresholds(topic, group):
    restore_messages_at(topic, 0, 30, 70, 59)
    job = close_sessions(topic, group).wait()
    assert job.read("sessions").isEmpty()
    restore_messages_at(topic, 58, 60, 111)
    job = close_sessions(topic, group).wait()
    assert_rows(job.read("sessions"), [(None, at_minute(0), at_minute(70), 4)])
    assert_rows(job.read("open"), [(None, at_minute(111), at_minute(111), 1)])
    late_rows = [(at_minute(minute), "late") for minute in (59, 58)]
    assert_rows(job.read("quarantine").select("arrived_at", "reason"), late_rows)


@pytest.mark.parametrize(("max_lateness", "counted"), [(None, 2), ("1 hour", 1)])
def test_late_attempt_updates_window_unless_closed(topic, group, max_lateness, counted):
    outcomes_df = topic.stream().selectExpr(
        "arrived_at AS ts", "'Fox' AS label", "true AS is_valid"
    )
    for minutes in [(0, 600), (5,)]:
        restore_messages_at(topic, *minutes)
        job = rank_sliding_windows(
            outcomes_df, group, length="15 minutes", max_lateness=max_lateness
        )
        windows_df = explode_window_rankings(job.wait().read("windows")).select(
            "window_start", "attempts"
        )
    assert_rows(windows_df, [(at_minute(0), counted), (at_minute(600), 1)])


def test_rejects_invalid_settings(topic, group):
    with pytest.raises(ValueError, match="window size"):
        alert_on_stalls(topic, group, size=0)
    with pytest.raises(ValueError, match="blank"):
        ConsumerGroup(" ", group.folder)


def test_every_message_is_processed_or_quarantined(spark, awkward_data, topic, group):
    db = datasets.load(awkward_data)
    outcomes = basics.group_by(
        expected_messages.project_outcomes(db), lambda row: row[0]
    )
    cases = [
        (
            "post_topic",
            lambda t: count_messages(t, group),
            expected_messages.post_authors(db),
            0,
        ),
        (
            "attempt_json_topic",
            lambda t: report_leaderboard(t, group, JSON),
            outcomes["json"],
            1,
        ),
        (
            "attempt_csv_topic",
            lambda t: report_leaderboard(t, group, CSV),
            outcomes["csv"],
            1,
        ),
        (
            "attempt_csv_topic",
            lambda t: bridge_csv_to_json(t, topic, group),
            expected.stream_transcode_csv_to_json(db),
            0,
        ),
    ]
    for topic_name, start_consumer, valid_rows, offset_index in cases:
        recorded_topic = RecordedTopic(spark, awkward_data, topic_name, ordered=False)
        quarantine_df = start_consumer(recorded_topic).wait().read("quarantine")
        valid_offsets = {row[offset_index] for row in valid_rows}
        rejected = [
            message
            for message in getattr(db, topic_name)
            if message.msg_offset not in valid_offsets
        ]
        assert_rows(quarantine_df.filter(col("reason") != "").drop("reason"), rejected)


def test_follow_mode_emits_reports_while_topic_is_idle(topic, group):
    job = report_leaderboard(
        topic, ConsumerGroup("live", group.folder, follow=True), JSON, 0.5
    )
    job.wait(until=lambda: len((job.home / "text").names()) >= 2)
    assert "(no data yet)" in ReportSink(job.home).latest_text()
    assert not any(query.isActive for query in job.queries)


def test_end_to_end_job_resumes_from_job_directory(spark, tmp_path, fail_once):
    ramp = [round(70 + 0.4 * minute, 1) for minute in range(1, 181)]
    plateau = [142.2, 142.0] * 30
    source = tmp_path / "cook.csv"
    source.write_text("\n".join(map(str, ["temperature", *ramp, *plateau])))

    def run_job():
        return end_to_end.cooks_to_stall_alerts(
            spark, str(source), str(tmp_path / "job"), passes=2
        )

    fail_once(SegmentStore, "_commit")
    with pytest.raises(OSError):
        run_job()
    expected_seqs = [*range(183, 240), *range(423, 480)]
    for _ in range(2):
        assert_rows(run_job().read("alerts").select("seq"), zip(expected_seqs))
