import json
from types import SimpleNamespace

import pytest

from moodstream.schemas import MESSAGE, WATCH_TERM
from moodstream.session import default_settings
from moodstream.sources import scratch
from moodstream.sources.feed import read_feed
from moodstream.sources.files import DiskUsage
from moodstream.sources.recording import Recording
from moodstream.sources.spreading import spread
from moodstream.sources.store import Batch
from moodstream.sources.tables import read_table
from moodstream.sources.topics import LATEST, FolderTopic, KafkaTopic, open_topic
from moodstream.streaming.runner import start
from tests.building import NOON, make_df, make_message, write_table
from tests.comparing import collect_sorted_rows


def test_read_feed_derives_sequence_and_account_from_event_payload(spark, tmp_path):
    line = json.dumps({"did": "fan", "time_us": 1_746_014_400_000_000})
    same_time_line, later_line = (
        json.dumps({"time_us": 1_746_014_400_000_000 + offset_us})
        for offset_us in (0, 1)
    )
    # The last line is intentionally truncated.
    (tmp_path / "landed.jsonl").write_text(
        "\n".join([later_line, line, same_time_line, "{}", "{}", '{"did":'])
    )
    events = read_feed(spark, str(tmp_path))
    assert collect_sorted_rows(events.filter("did IS NOT NULL").drop("seq")) == [
        (NOON, "fan", line)
    ]
    assert events.dropna(subset=["seq", "feed_time"]).count() == 6
    assert events.select("seq").distinct().count() == 5
    assert max(events.collect()).value == later_line


def test_open_topic_resolves_kafka_and_folder_uris():
    assert open_topic("kafka://a:9092,b:9092/raw") == KafkaTopic("a:9092,b:9092", "raw")
    assert open_topic("hdfs://cluster/raw") == FolderTopic("hdfs://cluster/raw")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:9092")


def test_kafka_read_options_include_topic_starting_offsets_and_batch_size():
    assert open_topic("kafka://a:9092/raw?security.protocol=SSL").read_options(
        LATEST, 100
    ) == {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }


def test_kafka_round_trip_assigns_unique_message_ids_and_drops_keys(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    topic = KafkaTopic("a:9092", "raw")
    messages = topic.to_messages(
        make_df(spark, schema, [(b"k", b"a", 0, 5, NOON), (None, b"b", 1, 5, NOON)])
    )
    assert messages.dtypes == make_df(spark, MESSAGE, []).dtypes
    assert messages.select("message_id").distinct().count() == 2
    assert collect_sorted_rows(topic.to_records(messages)) == [
        ("raw", b"a"),
        ("raw", b"b"),
    ]
    assert collect_sorted_rows(topic.to_records(messages, "msg_partition")) == [
        ("raw-0", b"a"),
        ("raw-1", b"b"),
    ]


def test_folder_topic_publish_is_idempotent_per_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages = make_df(spark, MESSAGE, [make_message(1, b"\xff")])
    for batch_id in (0, 0, 1):
        topic.publish(messages, Batch("job", batch_id))
    assert collect_sorted_rows(topic.read(spark)) == collect_sorted_rows(messages) * 2


def test_folder_topic_publish_rejects_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="would miss"):
        FolderTopic(str(tmp_path)).publish(make_df(spark, MESSAGE, []), Batch("job", 0))


def test_topic_streams_limit_batch_size_by_default(spark, tmp_path, run, monkeypatch):
    monkeypatch.setattr("moodstream.sources.spreading.BATCH_BYTES_PER_CORE", 1)
    topic = FolderTopic(str(tmp_path / "topic"))
    batches = []
    for i in range(3):
        topic.publish(make_df(spark, MESSAGE, [make_message(i, {})]), Batch("job", i))
    stream = topic.read_stream(spark, run.checkpoint).select("message_id")
    start(
        stream, lambda df, _: batches.append(collect_sorted_rows(df)), run
    ).awaitTermination()
    assert batches == [[(0,)], [(1,)], [(2,)]]
    assert "maxOffsetsPerTrigger" in KafkaTopic("a:9092", "raw").read_options(
        LATEST, None
    )


def test_publish_routed_creates_one_folder_topic_per_routing_key(spark, tmp_path):
    messages = make_df(
        spark,
        f"{MESSAGE}, term_id BIGINT",
        [(*make_message(n, b"x"), n % 2) for n in range(5)],
    )
    for _ in range(2):
        FolderTopic(str(tmp_path)).publish_routed(messages, "term_id", Batch("job", 0))
    assert collect_sorted_rows(
        FolderTopic(str(tmp_path)).read(spark, "term_id")
    ) == collect_sorted_rows(messages)
    assert collect_sorted_rows(
        FolderTopic(str(tmp_path / "1")).read(spark).select("message_id")
    ) == [(1,), (3,)]


def test_read_table_supports_csv(spark, tmp_path):
    (tmp_path / "terms.csv").write_text('term_id,keyword,lang\n1,"say ""a, b""",\n')
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "terms.csv"), WATCH_TERM)
    ) == [(1, 'say "a, b"', None)]


def test_replay_delivers_each_row_exactly_once_in_arrival_order(spark, awkward, run):
    recording = Recording(spark, str(awkward))
    batches = []
    for stream in recording.replay("feed_events", min_batches=4):
        start(
            stream.select("feed_time", "seq"),
            lambda df, _: batches.append(collect_sorted_rows(df)),
            run,
        ).awaitTermination()
    assert len(batches) == 4
    delivered_rows = [row for batch in batches for row in sorted(batch)]
    assert delivered_rows == sorted(
        collect_sorted_rows(recording.read("feed_events").select("feed_time", "seq"))
    )


def test_multi_file_recording_streams_in_bounded_batches(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr("moodstream.sources.spreading.BATCH_BYTES_PER_CORE", 1)
    (tmp_path / "raw_messages.parquet").mkdir()
    for i in range(3):
        write_table(
            tmp_path / "raw_messages.parquet" / f"{i}.parquet",
            MESSAGE,
            [make_message(i, {})],
        )
    stream = Recording(spark, str(tmp_path)).stream("raw_messages")
    batches = []
    start(
        stream.select("message_id"),
        lambda df, _: batches.append(collect_sorted_rows(df)),
        run,
    ).awaitTermination()
    assert sorted(batches) == [[(0,)], [(1,)], [(2,)]]


def test_repartitions_only_when_input_would_leave_cores_idle():
    stub_session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=16))
    df = SimpleNamespace(
        sparkSession=stub_session, repartition=lambda num_partitions: num_partitions
    )
    assert [spread(df, DiskUsage(1, 2**20)), spread(df, DiskUsage(500, 2**27))] == [
        8,
        16,
    ]
    assert all(
        spread(df, usage) is df
        for usage in (DiskUsage(0, 0), DiskUsage(1, 2**26), DiskUsage(10**6, 10**14))
    )


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path for path in scratch.written(spark.range(3)).inputFiles()
    )
    assert shared_dir in scratch.get_shared_dir(spark)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
