"""Streaming tests for the pipeline stages. Calling `start_...` with the same `RunConfig` restarts from its checkpoint."""

import os
import signal
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from moodstream.operators.points import decode_scored_posts
from moodstream.operators.posts import decode_raw_posts
from moodstream.operators.scoring import LexiconScorer
from moodstream.operators.watch import WatchTerms
from moodstream.schemas import FEED_EVENT, MESSAGE, WATCH_TERM
from moodstream.sources.points import POINTS, REJECTS, read_points
from moodstream.sources.store import Batch
from moodstream.sources.topics import LATEST, Console, FolderTopic
from moodstream.streaming import sinks
from moodstream.streaming.backlog import LEDGER, start_backlog_load
from moodstream.streaming.runner import RunConfig, run_until_stopped
from moodstream.streaming.stages import (
    Loader,
    start_enrich,
    start_feed_to_points,
    start_ingest,
    start_watch,
)
from tests.building import FileStreamSource, at, make_df, make_message, post_line
from tests.comparing import collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", FEED_EVENT)


@pytest.fixture
def source(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "source", MESSAGE)


@pytest.fixture
def target(tmp_path):
    return FolderTopic(str(tmp_path / "target"))


@pytest.fixture(params=[1000, 3], ids=["lexicon in the plan", "lexicon joined"])
def any_scorer(request, lexicon):
    return LexiconScorer(lexicon, max_inline_words=request.param)


def event(seq, text):
    return seq, at(seq), "fan", post_line(text)


def test_ingest_resumes_without_data_loss_or_new_duplicates(spark, feed, target, run):
    # The second event is intentionally truncated.
    start_ingest(
        feed.land(event(1, "nba 1"), (2, at(2), None, '{"nba')), target, run
    ).awaitTermination()
    start_ingest(
        feed.land(event(3, "nba 3"), event(1, "nba 1")), target, run
    ).awaitTermination()
    start_ingest(feed.stream, target, run).awaitTermination()
    assert collect_sorted_rows(decode_raw_posts(target.read(spark)).select("text")) == [
        ("nba 1",),
        ("nba 1",),
        ("nba 3",),
    ]
    assert target.read(spark).filter("msg_key IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "limits", [(), (0, 0)], ids=["terms in the plan", "terms joined"]
)
def test_watch_deduplicates_replayed_events_per_term(spark, feed, target, run, limits):
    terms = WatchTerms(
        make_df(spark, WATCH_TERM, [(1, "NBA", "en"), (2, "game", None)]), *limits
    )
    old = event(1, "nba game")
    recent = event(500, "game")
    for batch in (
        [old, old, recent],
        [recent, event(501, "other")],
        [old, event(502, "nba")],
    ):
        start_watch(feed.land(*batch), terms, target, run).awaitTermination()
    published_df = target.read(spark, "term_id").select("term_id", "message_id")
    assert collect_sorted_rows(published_df) == [(1, 1), (1, 502), (2, 1), (2, 500)]


def test_enrich_sets_watermark_without_dropping_late_posts(
    spark, source, target, run, any_scorer
):
    for i, created_at in enumerate(
        ["2025-04-30T12:00:00Z", "2025-04-30T12:00:01Z", "1999"]
    ):
        stream = source.land(
            make_message(i, {"text": "good", "created_at": created_at})
        )
        query = start_enrich(stream, any_scorer, target, run)
        query.awaitTermination()
    assert query.lastProgress.eventTime["watermark"] == "2025-04-30T11:59:51.000Z"
    scored_df = decode_scored_posts(target.read(spark)).select(
        "message_id", "polarity_v"
    )
    assert collect_sorted_rows(scored_df) == [(0, 0.6), (1, 0.6), (2, 0.6)]


def test_switching_between_inline_and_joined_lexicon_loses_no_messages(
    spark, source, target, store, run, lexicon, tmp_path
):
    load_config = RunConfig(str(tmp_path / "load"), run.trigger)
    for i, max_inline_words in enumerate([1000, 0, 1000]):
        stream = source.land(make_message(i, {"text": "good"}))
        scorer = LexiconScorer(lexicon, max_inline_words)
        start_enrich(stream, scorer, target, run).awaitTermination()
        Loader(store).start(
            target.read_stream(spark, load_config.checkpoint), load_config
        ).awaitTermination()
    assert collect_sorted_rows(
        read_points(store).select("point_id", "polarity_val")
    ) == [(0, 0.6), (1, 0.6), (2, 0.6)]


def test_ingest_logs_read_and_sent_counts(feed, target, run, caplog):
    with caplog.at_level("INFO", "moodstream"):
        run_until_stopped(
            start_ingest(feed.land(event(1, "nba"), event(2, "other")), target, run)
        )
    assert {"Batch 0, read: {'events': 2}", "Batch 0, sent: {'posts': 1}"} <= set(
        caplog.messages
    )


def test_starting_from_latest_skips_backlog_but_catches_up_after_restart(
    spark, tmp_path, target, run, scorer
):
    raw_topic = FolderTopic(str(tmp_path / "raw"))
    for i in range(3):
        raw_topic.publish(
            make_df(spark, MESSAGE, [make_message(i, {"text": "x"})]),
            Batch("producer", i),
        )
        start_enrich(
            raw_topic.read_stream(spark, run.checkpoint, LATEST), scorer, target, run
        ).awaitTermination()
    assert collect_sorted_rows(target.read(spark).select("message_id")) == [(1,), (2,)]


def test_console_mode_prints_messages(source, run, any_scorer, printed):
    start_enrich(
        source.land(make_message(1, {"text": "bad"})), any_scorer, Console(), run
    ).awaitTermination()
    assert (
        '{"text":"bad","ts":"2025-04-30T12:00:00.000Z","polarity_v":-0.6,' in printed()
    )


@pytest.mark.parametrize("step", ["write", "commit"])
def test_loader_stores_messages_exactly_once_after_write_or_commit_failure(
    source, store, run, monkeypatch, step
):
    Loader(store).start(
        source.land(make_message(1, {}), make_message(2, [])), run
    ).awaitTermination()
    original_step = getattr(store, step)

    def fail_after_step(*args, **kwargs):
        original_step(*args, **kwargs)
        raise OSError("disk gone")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="disk gone"
    ):
        patcher.setattr(store, step, fail_after_step)
        run_until_stopped(
            Loader(store).start(
                source.land(make_message(3, {}), make_message(4, [])), run
            )
        )
    for _ in range(2):
        Loader(store).start(source.stream, run).awaitTermination()
    assert collect_sorted_rows(read_points(store).select("point_id")) == [(1,), (3,)]
    assert collect_sorted_rows(store.read(REJECTS).select("message_id", "value")) == [
        (2, b"[]"),
        (4, b"[]"),
    ]


def test_loader_counts_messages_and_compacts_small_files(
    source, store, run, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    loader = Loader(store)
    for i in range(3):
        loader.start(
            source.land(make_message(i, {}), *[make_message(9, None)] * (i == 1)), run
        ).awaitTermination()
    assert loader.report() == "processed 3, failed 1"
    assert [folder.files for folder in store.folders(POINTS)] == [1]
    assert read_points(store).count() == 3


def test_backlog_load_resumes_after_last_committed_batch(
    source, store, run, monkeypatch
):
    source.land(
        *(
            make_message(i, {} if i != 4 else [], partition=i % 2)
            for i in (5, 3, 1, 4, 2)
        )
    )
    failing_loader = Loader(store)
    resumed_loader = Loader(store)

    def commit_and_fail(*args, **kwargs):
        Loader.commit(failing_loader, *args, **kwargs)
        raise OSError("crashed")

    monkeypatch.setattr(failing_loader, "commit", commit_and_fail)
    with pytest.raises(StreamingQueryException, match="crashed"):
        start_backlog_load(
            source.stream, failing_loader, run, max_messages=2
        ).awaitTermination()
    start_backlog_load(
        source.stream, resumed_loader, run, max_messages=2
    ).awaitTermination()
    start_backlog_load(
        source.land(make_message(6, {})), resumed_loader, run
    ).awaitTermination()
    assert collect_sorted_rows(store.read(LEDGER).drop("msg_partition")) == [
        (1, True, 1, 3),
        (2, True, 1, 3),
        (3, True, 2, 1),
        (4, False, 2, 1),
        (5, True, 3, 0),
        (6, True, 4, 0),
    ]
    assert (
        resumed_loader.processed,
        read_points(store).count(),
        store.read(REJECTS).count(),
    ) == (3, 5, 1)


def test_feed_to_points_resumes_from_checkpoint(feed, store, run, any_scorer):
    for batch in ([event(1, "nba solid")], [event(2, "nba slow"), event(3, "other")]):
        start_feed_to_points(
            feed.land(*batch), any_scorer, store, run
        ).awaitTermination()
    points = read_points(store).select("point_id", "point_time", "polarity_val")
    assert collect_sorted_rows(points) == [(1, at(1), 0.3), (2, at(2), -0.2)]


def test_sigterm_stops_idle_query(feed, target, run):
    original_handler = signal.getsignal(signal.SIGTERM)
    query = start_ingest(feed.stream, target, RunConfig(run.checkpoint))
    threading.Timer(0.5, os.kill, (os.getpid(), signal.SIGTERM)).start()
    run_until_stopped(query)
    assert not query.isActive
    assert signal.getsignal(signal.SIGTERM) is original_handler


def test_sigterm_lets_in_flight_batch_finish(source, store, run, monkeypatch):
    original_write = store.write

    def write_after_signal(*args):
        time.sleep(0.5)
        os.kill(os.getpid(), signal.SIGTERM)
        time.sleep(2)
        return original_write(*args)

    monkeypatch.setattr(store, "write", write_after_signal)
    run_until_stopped(
        Loader(store).start(
            source.land(make_message(1, {})), RunConfig(run.checkpoint, "1 second")
        )
    )
    assert read_points(store).count() == 1


def test_stages_run_concurrently_and_can_start_before_upstream(
    spark, feed, store, scorer, tmp_path
):
    raw_topic, scored_topic = (
        FolderTopic(str(tmp_path / name)) for name in ("raw", "scored")
    )
    load_config, enrich_config, ingest_config = (
        RunConfig(str(tmp_path / name)) for name in ("load", "enrich", "ingest")
    )
    queries = [
        Loader(store).start(
            scored_topic.read_stream(spark, load_config.checkpoint), load_config
        ),
        start_enrich(
            raw_topic.read_stream(spark, enrich_config.checkpoint, LATEST),
            scorer,
            scored_topic,
            enrich_config,
        ),
        start_ingest(feed.stream, raw_topic, ingest_config),
    ]
    feed.land(event(1, "nba solid"))
    for query in reversed(queries):
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(
        read_points(store).select("point_id", "polarity_val")
    ) == [(1, 0.3)]
