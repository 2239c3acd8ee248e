"""Run the ingest, enrich and load stages over a recording, individually or end to end."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from moodstream.functions.sentiment import (
    avg_polarity,
    avg_subjectivity,
    label_counts,
    post_count,
)
from moodstream.functions.times import floor_time
from moodstream.operators import feed
from moodstream.operators.points import decode_scored_posts
from moodstream.operators.posts import decode_raw_posts
from moodstream.operators.stages import load
from moodstream.operators.watch import WatchTerms
from moodstream.plans.workspace import Workspace, create_recording_scorer
from moodstream.schemas import (
    KEYWORD,
    LANGUAGE,
    POINT_FIELDS,
    POLARITY_LABELS,
    RAW_POST_FIELDS,
    SCORED_POST_FIELDS,
)
from moodstream.sources.points import REJECTS, read_points
from moodstream.sources.recording import Recording
from moodstream.sources.store import Store
from moodstream.streaming.backlog import LEDGER, start_backlog_load
from moodstream.streaming.stages import (
    Loader,
    start_enrich,
    start_feed_to_points,
    start_ingest,
    start_watch,
)


def ingest_feed(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Ingest the recorded feed and return the published raw-post messages."""
    workspace = Workspace(spark)
    raw_topic = workspace.topic("raw")
    events = Recording(spark, folder).stream("feed_events")
    start_ingest(
        events, raw_topic, workspace.run("ingest"), keyword, lang
    ).awaitTermination()
    return decode_raw_posts(raw_topic.read(spark)).select(*RAW_POST_FIELDS)


def ingest_watch_terms(
    spark: SparkSession, folder: str, num_batches: int = 1
) -> DataFrame:
    """Return the raw-post messages published for each watch term, deduplicated by event."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    terms = WatchTerms(recording.read("watch_terms"))
    watch_topic = workspace.topic("watched")
    for events in recording.replay(
        "feed_events", num_batches, unused=["did"], ordered=False
    ):
        start_watch(
            events, terms, watch_topic, workspace.run("watch")
        ).awaitTermination()
    published = decode_raw_posts(watch_topic.read(spark, "term_id")).withColumnRenamed(
        "message_id", "seq"
    )
    return published.select("term_id", "seq", *RAW_POST_FIELDS)


def post_previews(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Return a log of the posts that ingest publishes, with a text preview of each."""
    return feed.build_ingest_log(
        feed.extract_keyword_posts(
            Recording(spark, folder).spread("feed_events"), keyword, lang
        )
    )


def enrich_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the recorded raw posts and return the published scored messages."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    scored_topic = workspace.topic("scored")
    scorer = create_recording_scorer(recording)
    start_enrich(
        recording.stream("raw_messages"), scorer, scored_topic, workspace.run("enrich")
    ).awaitTermination()
    posts = decode_scored_posts(scored_topic.read(spark))
    score_cols = {
        name: posts[name].cast("float") for name in ("polarity_v", "subjectivity_v")
    }
    return posts.withColumns(score_cols).select(*SCORED_POST_FIELDS)


def load_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load the recorded scored messages and return the stored points."""
    messages = Recording(spark, folder).stream("scored_messages")
    return read_points(_load_into_store(messages, Workspace(spark))).select(
        *POINT_FIELDS
    )


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the recorded scored messages that fail validation and read them back with their errors."""
    store = Workspace(spark).store
    _, rejects = load(Recording(spark, folder).spread("scored_messages"))
    store.append(REJECTS, rejects)
    return store.read(REJECTS).select("message_id", "msg_partition", "error")


def feed_to_points(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Run a single streaming query from the recorded feed to the store and return the stored points."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    events = recording.stream("feed_events")
    scorer = create_recording_scorer(recording)
    start_feed_to_points(
        events, scorer, workspace.store, workspace.run("direct"), keyword, lang
    ).awaitTermination()
    return read_points(workspace.store).select(*POINT_FIELDS)


def feed_to_dashboard(
    spark: SparkSession, folder: str, keyword: str = KEYWORD, lang: str = LANGUAGE
) -> DataFrame:
    """Run the recorded feed through all three stages and return per-minute sentiment from the store."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    raw_topic = workspace.topic("raw")
    scored_topic = workspace.topic("scored")
    enrich_run = workspace.run("enrich")
    start_ingest(
        recording.stream("feed_events"),
        raw_topic,
        workspace.run("ingest"),
        keyword,
        lang,
    ).awaitTermination()
    raw_messages = raw_topic.read_stream(spark, enrich_run.checkpoint)
    start_enrich(
        raw_messages, create_recording_scorer(recording), scored_topic, enrich_run
    ).awaitTermination()
    points = read_points(
        _load_into_store(
            scored_topic.read_stream(spark, workspace.run("load").checkpoint), workspace
        )
    )
    return points.groupBy(
        floor_time("point_time", "1 minute").alias("window_start")
    ).agg(
        post_count(),
        *label_counts("polarity_cat", *POLARITY_LABELS),
        avg_polarity(),
        avg_subjectivity(),
    )


def drain_topic_backlog(
    spark: SparkSession, folder: str, num_batches: int = 8, min_batch_size: int = 100
) -> DataFrame:
    """Drain the backlog and return the batch that loaded each message.

    The batch size is the backlog size divided by `num_batches`, or `min_batch_size` if that is larger.
    """
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    batch_size = max(
        min_batch_size,
        math.ceil(recording.read("scored_messages").count() / num_batches),
    )
    backlog = recording.backlog("scored_messages")
    start_backlog_load(
        backlog, Loader(workspace.store), workspace.run("drain"), batch_size
    ).awaitTermination()
    return workspace.store.read(LEDGER)


def _load_into_store(messages: DataFrame, workspace: Workspace) -> Store:
    loader = Loader(workspace.store)
    loader.start(messages, workspace.run("load")).awaitTermination()
    loader.report()
    return workspace.store
