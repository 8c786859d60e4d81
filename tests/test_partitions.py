"""Tests for partitioned topics, whose offsets are ordered only within a partition."""

import pytest
from pyspark.errors import StreamingQueryException

from streamtally.plans import common
from streamtally.plans.end_to_end import stream_partitioned_topic
from streamtally.sources.outputs import KeyedTable
from streamtally.sources.topics import PartitionedTopic
from tests import datasets
from tests.brute_force import basics
from tests.brute_force.consumers import consume_stall_alerts
from tests.comparing import collect_rows


def verify_and_list_partitions(result_df, data_dir):
    """Verify messages, alerts, partition assignment and offsets; return the partition IDs used."""
    db = datasets.load(data_dir)
    rows = sorted(collect_rows(result_df))
    alert_offsets = {alert[0] for alert in consume_stall_alerts(db)}
    source_messages = [(m.msg_offset, m.smoker_id, m.payload) for m in db.reading_topic]
    assert [row[:3] for row in rows] == source_messages
    assert [row[5] for row in rows] == [row[0] in alert_offsets for row in rows]
    assert len({(row[1], row[3]) for row in rows}) == len({row[1] for row in rows})
    partitions = basics.group_by(rows, lambda row: row[3])
    for messages in partitions.values():
        assert [row[4] for row in messages] == list(range(len(messages)))
    return set(partitions)


def test_stored_topic_populates_all_partitions(spark):
    data_dir = datasets.get_dataset_dir("sf0.1")
    assert verify_and_list_partitions(
        stream_partitioned_topic(spark, data_dir), data_dir
    ) == set(range(8))


@pytest.mark.usefixtures("tiny_batches", "tiny_slices")
def test_relay_and_consumer_resume_after_failure(
    spark, awkward_data, monkeypatch, tmp_path, fail_once
):
    monkeypatch.setattr(
        common, "scratch_path", lambda _, purpose: str(tmp_path / purpose)
    )
    for sink_cls, write_method in [(PartitionedTopic, "send"), (KeyedTable, "upsert")]:
        fail_once(sink_cls, write_method, afterwards=True)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            stream_partitioned_topic(spark, awkward_data)
    assert (
        len(
            verify_and_list_partitions(
                stream_partitioned_topic(spark, awkward_data), awkward_data
            )
        )
        > 1
    )


def test_partition_count_cannot_change(spark, tmp_path):
    PartitionedTopic(spark, str(tmp_path), "smoker_id", 4)
    with pytest.raises(ValueError, match="has 4 partitions"):
        PartitionedTopic(spark, str(tmp_path), "smoker_id", 5)
    with pytest.raises(ValueError, match="at least one"):
        PartitionedTopic(spark, str(tmp_path), "smoker_id", 0)
