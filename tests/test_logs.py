"""Tests for text log ingestion. All log lines are synthetic."""

import time
from datetime import datetime

import pytest

from streamtally.cli import main
from streamtally.plans.leaderboards import leaderboard_from_logs
from streamtally.session import stage
from streamtally.sources.locations import Location
from streamtally.sources.logs import load_logs
from tests.comparing import assert_rows, collect_rows

TIME = datetime(2025, 3, 9, 2, 30)
MESSAGES = [
    *["", " a | b \r", "two\n\nlines\n", "é\u2028雲\r\nx", "long\n" * 200],
    *[
        "a\n2025-02-30 00:00:00 | INFO | no such day",
        "a\n2025-03-04 05:06:60 | INFO | no second",
    ],
    *[f"a\n{TIME} | info | no level", f"a\r{TIME} | INFO | no new line"],
]


def format_log(*messages):
    return "".join(f"{TIME} | INFO | {message}\n" for message in messages)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "my logs+").mkdir()
    return tmp_path / "my logs+"


@pytest.mark.usefixtures("tiny_slices")
def test_multiline_records_stay_intact_across_splits_and_slices(
    spark, folder, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    (folder / "my_app_7.log").write_bytes(format_log(*MESSAGES * 5).encode())
    (folder / "b_-2.LOG").write_text(format_log("unended").rstrip())
    records_df, quarantine_df = load_logs(spark, str(folder))
    expected_rows = [
        ("my_app", 7, i, TIME, "INFO", text) for i, text in enumerate(MESSAGES * 5, 1)
    ]
    assert_rows(records_df, [*expected_rows, ("b", -2, 1, TIME, "INFO", "unended")])
    assert quarantine_df.isEmpty()


def test_reports_unparsed_lines_and_files_without_records(spark, folder):
    file_contents = {
        "a_1.log": f"stray\n{format_log('kept')}too",
        "a_2.log": "",
        "a_3.log": "junk\n",
    }
    for name, text in (
        file_contents | dict.fromkeys(["_a_4.log", "a.log"], format_log("unread"))
    ).items():
        (folder / name).write_text(text)
    records_df, quarantine_df = load_logs(spark, str(folder))
    assert_rows(records_df.select("process_id", "message"), [(1, "kept\ntoo")])
    assert {
        (path.rpartition("/")[2], *rest) for path, *rest in collect_rows(quarantine_df)
    } == {
        ("a_1.log", "stray", "before_first_record"),
        ("a_2.log", None, "no_record"),
        ("a_3.log", "junk", "before_first_record"),
        ("a_3.log", None, "no_record"),
        ("_a_4.log", None, "no_record"),
        ("a.log", None, "other_name"),
    }


def test_lists_thousands_of_files_within_time_limit(spark, folder):
    names = [*(f"a_{i}.log" for i in range(5000)), "_old/.b_1.log", "c_2.log/d/e_3.log"]
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).touch()
    (folder / "empty_4.log").mkdir()
    source = Location(spark, str(folder))
    start_time = time.monotonic()
    listed_files = source.all_files()
    assert time.monotonic() - start_time < 5
    assert listed_files == sorted(f"file:{folder}/{name}" for name in names)


def test_small_log_files_are_packed_into_one_partition(
    spark, folder, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "8m")
    configure("spark.sql.files.minPartitionNum", 1)
    for process_id in range(100):
        (folder / f"a_{process_id}.log").write_text(format_log(f"from {process_id}"))
    staged_dfs = {}

    def stage_and_capture(df, purpose, *args):
        return staged_dfs.setdefault(purpose, stage(df, purpose, *args))

    monkeypatch.setattr("streamtally.sources.logs.stage", stage_and_capture)
    records_df, _ = load_logs(spark, str(folder))
    assert_rows(
        records_df.select("process_id", "message"),
        [(n, f"from {n}") for n in range(100)],
    )
    assert len(staged_dfs["log-lines"].inputFiles()) == 1


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, folder):
    assert all(df.isEmpty() for df in load_logs(spark, str(folder)))
    with pytest.raises(FileNotFoundError):
        load_logs(spark, str(folder / "missing"))


def test_rebuilds_leaderboard_from_loaded_logs(spark, folder, tmp_path, empty_data):
    (folder / "app_1.log").write_text(
        format_log("started", 'sent: e,s,fox,"a\nb",True,m,w,t,0')
    )
    records_path = tmp_path / "records"
    main(
        [
            "load-logs",
            f"--source={folder}",
            f"--output={records_path}",
            f"--quarantine={tmp_path}/rest",
        ]
    )
    leaderboard_df = leaderboard_from_logs(spark, empty_data, str(records_path))
    assert_rows(
        leaderboard_df.select("label", "attempts", "successes"), [("Fox", 1, 1)]
    )
