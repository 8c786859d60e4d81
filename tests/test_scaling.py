"""Tests for physical plan properties that matter only at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, when

from streamtally import session
from streamtally.models import success
from streamtally.operators import components, spelling
from streamtally.operators.ranking import top_k_per_group
from streamtally.operators.rules import validate_actions
from streamtally.plans import (
    delivery,
    files,
    leaderboards,
    messages,
    models,
    posts,
    readings,
    rules,
)
from tests import datasets
from tests.brute_force import models as expected_models
from tests.brute_force import rules as expected_rules
from tests.comparing import assert_rows


@pytest.fixture
def explain(spark, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(job, scale="sf0.001"):
        job(spark, datasets.get_dataset_dir(scale)).explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


def test_rollup_prunes_columns_and_shuffles_partial_counts(explain):
    plan = explain(leaderboards.success_rollup)
    assert "EqualTo(event,evolution_attempt)" in plan
    assert (
        "ReadSchema: struct<event:string,chosen_evolution:string,is_valid:boolean>"
        in plan
    )
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [
        messages.decode_csv,
        messages.iso_timestamp,
        messages.project_outcomes,
        files.check_source_files,
        files.project_readings,
        files.scan_csv,
    ],
)
def test_decoding_avoids_shuffles_and_python_udfs(explain, job):
    plan = explain(job, "sf0.1")
    assert not find_shuffles(plan)
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("job", [messages.filter_event_type, messages.post_authors])
def test_filters_do_not_reparse_json(explain, job):
    assert explain(job).count("parseJson(") == 1


@pytest.mark.parametrize(
    "job",
    [
        leaderboards.top_k_per_species,
        leaderboards.format_bars,
        posts.top_authors_daily,
        rules.top_wrong_actions,
    ],
)
def test_top_k_applies_limit_before_shuffle(explain, job):
    assert re.search(r"WindowGroupLimit .* 5, Partial", explain(job))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "job",
    [
        delivery.assign_sequence,
        posts.replay_table,
        readings.detect_stalls_single_series,
    ],
)
def test_long_series_is_partitioned_by_slice(explain, job):
    assert re.search(r"Exchange hashpartitioning\(_slice", explain(job))


def test_stall_detection_pushes_down_filter_and_shuffles_once(explain):
    plan = explain(readings.detect_stalls)
    assert "LessThan(temperature,Infinity)" in plan
    assert find_shuffles(plan) == ["hashpartitioning"]


def test_top_k_applies_limit_before_shuffle_for_large_k(explain):
    def job(spark, _):
        df = spark.range(9000).withColumn("key", F.hash("id"))
        return top_k_per_group(df, [asc("id")], 1500, ["key"])

    assert re.search(r"WindowGroupLimit .* 1500, Partial", explain(job))


def test_topic_health_scans_each_topic_once(explain):
    assert explain(delivery.topic_health).count("FileScan") == 4


def test_small_rule_table_is_broadcast(explain):
    assert "BroadcastHashJoin" in explain(rules.validate_rules)


def test_tables_above_size_threshold_are_not_broadcast(
    spark, awkward_data, explain, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(success, "MAX_BROADCAST_BYTES", 1)
    db = datasets.load(awkward_data)
    assert "Broadcast" not in explain(rules.validate_rules)
    assert_rows(
        rules.validate_rules(spark, awkward_data), expected_rules.validate_rules(db)
    )
    rates_df = models.adjusted_success_rates(spark, awkward_data)
    assert "Broadcast" not in explain(lambda *_: rates_df)
    assert_rows(rates_df, expected_models.adjusted_success_rates(db))


def judge_by_a_large_sheet(edges):
    rules_df = edges.selectExpr(
        "high AS line_no", "hex(high) AS evolution", "'a' AS correct_action"
    )
    return validate_actions(
        edges.selectExpr("hex(low) AS key", "hex(high) AS action"),
        rules_df,
        "key",
        "action",
    )


def total_a_large_family(edges):
    members_df = edges.selectExpr(
        "low AS root", "high AS node", "1 AS attempts", "0 AS successes"
    )
    return spelling.with_family_totals(members_df, "node")


@pytest.mark.parametrize(
    "join", [judge_by_a_large_sheet, components.large_star, total_a_large_family]
)
def test_shuffle_joins_split_skewed_partitions(spark, configure, capsys, join):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 10 == 0, col("id") - 1).otherwise(0)
    edges = (
        spark.range(1, 30_000, numPartitions=8)
        .select("id", skewed_key)
        .toDF("high", "low")
    )
    joined_df = join(session.stage(edges))
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    folder = spark.conf.get(session.SHARED_FOLDER_CONF, None) or session.shared_folder(
        spark
    )
    paths = session.stage(spark.range(3)).inputFiles()
    assert paths and all(folder.removeprefix("file:") in path for path in paths)


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_CONF):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
