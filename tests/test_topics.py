import os
import zlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, pandas_udf, size

from streamtally.sources.locations import Location
from streamtally.sources.segments import SegmentStore
from streamtally.sources.topics import (
    RUN_HEADER,
    FolderTopic,
    KafkaTopic,
    RecordedTopic,
)
from streamtally.streaming.jobs import ConsumerGroup
from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df


def send_numbers(topic, start, stop, segment=None):
    numbers_df = topic.spark.range(start, stop).repartition(3)
    topic.send(numbers_df, col("id").cast("string"), order=["id"], segment=segment)


def read_numbers(topic):
    return [
        int(text)
        for _, text in sorted(collect_rows(topic.read().select("msg_offset", "text")))
    ]


@pytest.mark.parametrize("name", ["", " \t", None])
def test_rejects_blank_topic_name(spark, name):
    for topic_factory in (
        FolderTopic,
        KafkaTopic,
        lambda s, n: RecordedTopic(s, "folder", n),
    ):
        with pytest.raises(ValueError, match="blank"):
            topic_factory(spark, name)


def test_offsets_increase_across_sends_and_producers(spark, topic):
    send_numbers(topic, 0, 50)
    send_numbers(topic, 50, 50)
    send_numbers(topic, 50, 70)
    send_numbers(FolderTopic(spark, topic.name), 70, 90)
    assert read_numbers(topic) == list(range(90))


@pytest.mark.usefixtures("tiny_batches")
def test_stream_delivers_bounded_batches_in_order(spark, topic, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    send_numbers(topic, 0, 1800)
    for age, path in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        os.utime(path, (1000 - age,) * 2)
    batches = []
    job = ConsumerGroup("g", str(tmp_path)).open(spark, "order", topic)
    job.on_batch(
        topic.stream().select("text"),
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
    )
    job.start().wait()
    assert max(map(len, batches)) <= 200
    assert [int(text) for batch in batches for (text,) in batch] == list(range(1800))


@pytest.mark.usefixtures("tiny_batches")
def test_send_is_atomic_and_idempotent(topic, fail_once):
    fail_once(Location, "move_to")
    with pytest.raises(OSError):
        send_numbers(topic, 0, 500, segment="first")
    assert read_numbers(topic) == []
    fail_once(Location, "move_to", on_call=2)
    for _ in range(2):
        send_numbers(topic, 0, 500, segment="first")
    assert read_numbers(topic) == list(range(500))


def test_store_tracks_many_segments_without_loss_or_duplicates(spark, tmp_path):
    folder = Location(spark, f"{tmp_path}/many segments")
    store = SegmentStore(folder)
    for number in range(32):
        store.append(spark.range(number, number + 1, numPartitions=1), str(number))
    reopened_store = SegmentStore(folder)
    for name in ("3", "32"):
        reopened_store.append(spark.range(32, 33), name)
    assert_rows(reopened_store.read("id bigint"), zip(range(33)))


def test_stream_rejects_unsorted_recording(spark, awkward_data):
    with pytest.raises(ValueError, match="sorted_copy"):
        RecordedTopic(spark, awkward_data, "reading_topic").stream()


def test_start_afresh_hides_earlier_messages_without_deleting_files(topic, tmp_path):
    initial_log_id = topic.log_id()
    topic.start_afresh()
    assert topic.log_id() == initial_log_id
    send_numbers(topic, 0, 5)
    earlier_files = set(tmp_path.rglob("*.parquet"))
    topic.start_afresh()
    send_numbers(topic, 5, 7)
    assert read_numbers(topic) == [5, 6]
    assert topic.log_id() != initial_log_id
    assert earlier_files < set(tmp_path.rglob("*.parquet"))


def test_supports_pandas_udf_codec(spark, tmp_path):
    compress_udf = pandas_udf(
        lambda texts: texts.map(lambda t: zlib.compress(t.encode())), "binary"
    )
    decompress_udf = pandas_udf(
        lambda data: data.map(lambda d: zlib.decompress(d).decode()), "string"
    )
    topic = FolderTopic(spark, str(tmp_path), compress_udf, decompress_udf)
    send_numbers(topic, 0, 3)
    assert read_numbers(topic) == [0, 1, 2]
    assert (zlib.compress(b"2"),) in collect_rows(topic.read().select("payload"))


def test_kafka_reads_from_earliest_offset_in_bounded_batches(spark):
    options = KafkaTopic(
        spark, "posts", options={"maxOffsetsPerTrigger": "200"}
    ).read_options()
    assert options == {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "200",
        "includeHeaders": "true",
    }


def with_kafka_metadata(records_df):
    return records_df.selectExpr(
        "*", "3 partition", "4 offset", "timestamp_seconds(0) timestamp"
    )


def test_kafka_record_conversion_preserves_keys_and_headers(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 5)
    header_schema = "smoker bigint, sent_at timestamp_ntz"
    df = create_df(
        spark,
        [("é", 2**60 + 1, sent_at), (None, None, None)],
        f"text string, {header_schema}",
    )
    topic = KafkaTopic(spark, "readings", key="smoker")
    records_df = topic.to_records(df, "text", ["smoker", "sent_at"], order=["sent_at"])
    assert_rows(records_df.select("key"), [(str(2**60 + 1).encode(),), (None,)])
    assert_rows(topic.to_records(df, "text").select(size("headers")), [(0,), (0,)])

    delivered_df = with_kafka_metadata(records_df)
    metadata = 3, 4, datetime(1970, 1, 1)
    expected = [
        (*metadata, "é".encode(), 2**60 + 1, sent_at),
        (*metadata, None, None, None),
    ]
    assert_rows(topic.from_records(delivered_df, header_schema), expected)


def test_new_kafka_run_logs_warning_and_sets_run_header(spark, caplog):
    topic = KafkaTopic(spark, "posts")
    topic.start_afresh()
    assert "keeps its earlier messages" in caplog.text
    delivered_df = with_kafka_metadata(topic.to_records(spark.range(1), lit("text")))
    run_ids_df = topic.from_records(delivered_df, f"{RUN_HEADER} string").select(
        RUN_HEADER
    )
    assert_rows(run_ids_df, [(topic.run_id(),)])
