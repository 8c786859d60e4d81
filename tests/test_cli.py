import logging

import pytest

from streamtally.cli import main
from streamtally.plans.catalog import all_plans
from streamtally.sources.tables import table_path
from tests import datasets

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    """Provide a function that runs a CLI command and returns its printed output paths by name."""

    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command.split(), *flags])
        return dict(line.split(": ") for line in capsys.readouterr().out.splitlines())

    return run_command


def test_readings_file_produces_stall_alerts(spark, run, tmp_path):
    (tmp_path / "cook.csv").write_text("temperature\n1\n2\n2.5\n9\n")
    topic = tmp_path / "topic"
    output = tmp_path / "out"
    run(
        "publish-readings",
        source=tmp_path / "cook.csv",
        topic=topic,
        quarantine=tmp_path / "q",
    )
    output_paths = run(
        "stall-alerts", topic=topic, output=output, window_size=2, threshold=0.5
    )
    assert [
        row.temperature for row in spark.read.parquet(output_paths["alerts"]).collect()
    ] == [2.5]


def test_partitioned_readings_produce_alerts_and_sessions(spark, run, tmp_path):
    (tmp_path / "cook.csv").write_text("temperature\n1\n2\n2\n")
    topic = tmp_path / "topic"
    target = tmp_path / "partitioned"
    output = tmp_path / "out"
    run(
        "publish-readings",
        source=tmp_path / "cook.csv",
        topic=topic,
        quarantine=tmp_path / "q",
    )
    output_paths = run(
        "partitioned-alerts", topic=topic, target=target, output=output, window_size=2
    )
    (alert,) = spark.read.parquet(output_paths["alerts"]).collect()
    assert (alert.msg_offset, alert.msg_partition in range(8)) == (2, True)
    output_paths = run("cook-sessions", topic=target, output=output, silence="1 hour")
    assert [
        row.messages for row in spark.read.parquet(output_paths["open"]).collect()
    ] == [3]


def test_counts_persist_across_producer_runs(run, tmp_path, capsys):
    source = tmp_path / "posts.json"
    topic = tmp_path / "topic"
    source.write_text('[{"author": "Ann"}]')
    for _ in range(2):
        run("publish-posts", source=source, topic=topic, quarantine=tmp_path / "q")
        output_paths = run(
            "count-authors-across-runs", topic=topic, output=tmp_path / "out"
        )
    main(["show", output_paths["counts"]])
    assert "|2|Ann|1|0|2|" in capsys.readouterr().out.replace(" ", "")


def test_posts_file_produces_author_counts(run, tmp_path, capsys):
    source = tmp_path / "posts.json"
    source.write_text('[{"author": "Ann"}]')
    output_paths = run(
        "posts-to-counts", source=source, output=tmp_path / "out", passes=3
    )
    main(["show", output_paths["counts"]])
    assert "|Ann|3|" in capsys.readouterr().out.replace(" ", "")


def test_attempts_transcoded_from_csv_to_json_produce_leaderboard(
    run, tmp_path, caplog
):
    (tmp_path / "rules.csv").write_text("evolution,correct_action\nFox,Dig")
    choices = [
        (1, datasets.START, "Cub", "fox", "DIG"),
        (2, datasets.START, "Cub", "Fox", "nap"),
    ]
    choices_path = table_path(
        datasets.write_tables(tmp_path, attempt_choices=choices), "attempt_choices"
    )
    csv_topic = tmp_path / "csv"
    json_topic = tmp_path / "json"
    output = tmp_path / "out"
    run(
        "publish-attempts",
        choices=choices_path,
        rules=tmp_path / "rules.csv",
        format="csv",
        topic=csv_topic,
    )
    run("csv-to-json", topic=csv_topic, target=json_topic, output=output)
    with caplog.at_level(logging.INFO, "streamtally"):
        run("leaderboard", topic=json_topic, format="json", output=output, bar_width=4)
    assert "Fox       | ████ | 1 (50.0%)" in caplog.text


def test_lists_and_runs_plans(spark, run, capsys, awkward_data, tmp_path):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )
    run("run top_evolutions", data=awkward_data, output=tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_plan_accepts_optional_path_arguments(spark, run, empty_data, tmp_path):
    (tmp_path / "rules.csv").write_text("evolution,correct_action\na,x\nA,y\na,z\n")
    path_flags = (
        f"--path rule_file={tmp_path}/rules.csv --path table={tmp_path}/effective"
    )
    run(f"run load_rules {path_flags}", data=empty_data, output=tmp_path / "lines")
    lines = spark.read.parquet(f"{tmp_path}/lines").orderBy("line_no").collect()
    assert [line.status for line in lines] == ["overridden", "effective", "repeated"]
    (effective_rule,) = spark.read.parquet(f"{tmp_path}/effective").collect()
    assert effective_rule[:3] == (3, "A", "y")
    with pytest.raises(SystemExit, match="rule_file"):
        run("run load_rules --path sheet=x", data=empty_data)


def test_invalid_arguments_exit_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="blank"):
        run("count-authors", topic=" ", output=tmp_path)
    with pytest.raises(SystemExit):
        run("leaderboard", format="csv", output=tmp_path)
