"""A single-key batch must read and write only a small fraction of a large state."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, xxhash64

from streamtally.sources import outputs
from streamtally.sources.history import DailyTally
from streamtally.sources.locations import Location
from streamtally.sources.outputs import KeyedTable
from streamtally.streaming import stalls
from streamtally.streaming.jobs import ConsumerGroup
from streamtally.streaming.sessions import track_sessions

N_KEYS = 120_000


@pytest.fixture
def traffic(spark, configure):
    """Yield a function that measures a call's file I/O as bytes read plus bytes written."""
    configure("parquet.hadoop.vectored.io.enabled", "false")
    hadoop_fs = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    def get_total_io_bytes():
        return sum(
            stats.getBytesRead() + stats.getBytesWritten()
            for stats in hadoop_fs.getAllStatistics()
        )

    def measure_io_bytes(func, *args):
        bytes_before = get_total_io_bytes()
        func(*args)
        return get_total_io_bytes() - bytes_before

    # Shrink the buffer, or read-ahead would read these small files in full.
    hadoop_conf = hadoop_fs.getLocal(spark._jsc.hadoopConfiguration()).getConf()
    original_buffer_size = hadoop_conf.get("io.file.buffer.size")
    hadoop_conf.set("io.file.buffer.size", "512")
    yield measure_io_bytes
    hadoop_conf.set("io.file.buffer.size", original_buffer_size)


def as_readings(topic):
    return topic.stream("smoker_id bigint").selectExpr(
        "msg_offset AS reading_id",
        "smoker_id",
        "arrived_at AS taken_at",
        "150D AS temperature",
    )


CONSUMERS = {
    "alerts": stalls.alert_on_stalls,
    "transitions": lambda topic, group: stalls.notify_of_transitions(
        as_readings(topic), group
    ),
    "status": lambda topic, group: stalls.track_status(as_readings(topic), group),
    "sessions": track_sessions,
}


@pytest.mark.parametrize("name", CONSUMERS)
def test_single_key_micro_batch_has_bounded_io(spark, topic, tmp_path, traffic, name):
    def measure_consumer_io(n_keys):
        messages_df = spark.range(n_keys, numPartitions=1).select(
            xxhash64("id").alias("smoker_id")
        )
        topic.send(
            messages_df, lit('{"timestamp": "t", "temperature": 150}'), ["smoker_id"]
        )
        return traffic(
            lambda: CONSUMERS[name](topic, ConsumerGroup("g", str(tmp_path))).wait()
        )

    measure_consumer_io(N_KEYS)
    state_bytes = Location(spark, f"{tmp_path}/g").size()
    assert 0 < measure_consumer_io(1) < state_bytes / 4


def test_single_key_daily_tally_merge_has_bounded_io(spark, tmp_path, traffic):
    tally_dir = Location(spark, str(tmp_path))

    def measure_merge_io(day, n_keys):
        counts_df = spark.range(n_keys).selectExpr(
            "xxhash64(id) key", "2L attempts", "1L successes"
        )
        return traffic(
            DailyTally(tally_dir, "key bigint").merge, date(2025, 3, day), counts_df
        )

    measure_merge_io(1, 2 * N_KEYS)
    assert 0 < measure_merge_io(2, 1) < tally_dir.size() / 4


def test_compacting_small_versions_does_not_rewrite_large_version(
    spark, tmp_path, traffic, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(Location(spark, str(tmp_path)), "id bigint", ["id"])
    table.upsert(spark.range(N_KEYS), 0)
    for version in range(1, 6):
        assert (
            traffic(table.upsert, spark.range(-version, 0), version)
            < table.folder.size() / 4
        )
    assert table.read().count() == N_KEYS + 5
