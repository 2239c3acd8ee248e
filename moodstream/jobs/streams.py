"""Streaming jobs. Each runs until stopped and resumes from its checkpoint on restart."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodstream import schemas
from moodstream.jobs.scorers import LEXICON, load_scorer
from moodstream.operators import stages
from moodstream.operators.search import SavedSearches
from moodstream.operators.watch import WatchTerms
from moodstream.schemas import KEYWORD, LANGUAGE, MEASUREMENT
from moodstream.sources.feed import read_feed
from moodstream.sources.store import Store
from moodstream.sources.tables import read_table
from moodstream.sources.topics import EARLIEST, LATEST, Console, open_topic
from moodstream.streaming import series, windows
from moodstream.streaming.alerts import ALERTS, start_alerts
from moodstream.streaming.backlog import MAX_MESSAGES, start_backlog_load
from moodstream.streaming.early_likes import start_early_likes
from moodstream.streaming.gauges import start_gauges
from moodstream.streaming.learned import start_labelling
from moodstream.streaming.live_posts import start_live_posts
from moodstream.streaming.recorder import start_recorder
from moodstream.streaming.redeliveries import start_redelivery_filter
from moodstream.streaming.runner import AVAILABLE, RunConfig, run_until_stopped
from moodstream.streaming.sessions import start_sessions
from moodstream.streaming.stages import (
    Loader,
    start_enrich,
    start_feed_to_points,
    start_ingest,
    start_watch,
)

PUBLISH, CONSOLE = ENRICH_MODES = ("publish", "console")

POINT_VIEWS = {
    "final_windows": windows.start_final_windows,
    "label_windows": windows.start_label_windows,
    "scoreboard": windows.start_scoreboard,
    "hashtag_windows": windows.start_hashtag_windows,
    "hashtag_gauges": start_gauges,
    "frequent_words": windows.start_frequent_words,
    "repaired_series": series.start_repaired_series,
}
ACTIVITY_VIEWS = {"sessions": start_sessions, "early_likes": start_early_likes}

# The largest per-batch limit that a streaming source accepts.
_UNLIMITED_BATCH_SIZE = 2**31 - 1


def ingest(
    spark: SparkSession,
    feed: str,
    target: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    feed_format: str = "text",
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Publish new posts from the feed that match the keyword and language."""
    events = read_feed(spark, feed, True, feed_format, max_per_batch)
    run_until_stopped(
        start_ingest(
            events,
            open_topic(target),
            RunConfig(checkpoint, trigger),
            keyword,
            language,
        )
    )


def enrich(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str | None = None,
    mode: str = PUBLISH,
    starting_offsets: str = LATEST,
    scorer: str = LEXICON,
    lexicon: str | None = None,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Clean, score and label raw posts, and publish or print them."""
    if mode != CONSOLE and not target:
        raise ValueError(f"enrich needs a target unless its mode is {CONSOLE!r}")
    # Use a separate checkpoint per mode so that a console run does not advance the publishing job's offsets.
    run_config = RunConfig(f"{checkpoint}/{mode}", trigger)
    messages = open_topic(source).read_stream(
        spark, run_config.checkpoint, starting_offsets, max_per_batch
    )
    sink = Console() if mode == CONSOLE else open_topic(target)
    run_until_stopped(
        start_enrich(messages, load_scorer(spark, scorer, lexicon), sink, run_config)
    )


def load(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    measurement: str = MEASUREMENT,
    indexed: bool = True,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Store scored posts as points, starting from the earliest offset, and quarantine invalid messages."""
    messages = open_topic(source).read_stream(
        spark, checkpoint, EARLIEST, max_per_batch
    )
    loader = Loader(Store(spark, store), measurement, indexed)
    try:
        run_until_stopped(loader.start(messages, RunConfig(checkpoint, trigger)))
    finally:
        loader.report()


def drain(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    measurement: str = MEASUREMENT,
    max_messages: int = MAX_MESSAGES,
) -> None:
    """Load the backlog of scored posts in bounded batches, record each in the load_ledger table, and stop."""
    messages = open_topic(source).read_stream(
        spark, checkpoint, EARLIEST, _UNLIMITED_BATCH_SIZE
    )
    loader = Loader(Store(spark, store), measurement)
    start_backlog_load(
        messages, loader, RunConfig(checkpoint, AVAILABLE), max_messages
    ).awaitTermination()


def direct(
    spark: SparkSession,
    feed: str,
    store: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    scorer: str = LEXICON,
    lexicon: str | None = None,
    measurement: str = MEASUREMENT,
    searches: str | None = None,
    indexed: bool = True,
    feed_format: str = "text",
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Ingest, enrich and load in a single stream that also updates the live_series and alerts tables."""
    events = read_feed(spark, feed, True, feed_format, max_per_batch)
    run_config = RunConfig(checkpoint, trigger)
    loaded_scorer = load_scorer(spark, scorer, lexicon)
    views = [(series.LIVE_SERIES, series.minute_totals)]
    if searches:
        views.append(
            (
                ALERTS,
                SavedSearches(
                    read_table(spark, searches, schemas.SAVED_SEARCH)
                ).matches,
            )
        )
    target_store = Store(spark, store)
    run_until_stopped(
        start_feed_to_points(
            events,
            loaded_scorer,
            target_store,
            run_config,
            keyword,
            language,
            measurement,
            views,
            indexed,
        )
    )


def record(
    spark: SparkSession,
    feed: str,
    target: str,
    store: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Ingest each landed event once into the topic and the feed_archive and feed_counters tables."""
    events = read_feed(spark, feed, True, max_files_per_batch=max_per_batch)
    run_config = RunConfig(checkpoint, trigger)
    run_until_stopped(
        start_recorder(
            events,
            open_topic(target),
            Store(spark, store),
            run_config,
            keyword,
            language,
        )
    )


def watch(
    spark: SparkSession,
    feed: str,
    watch_terms: str,
    target: str,
    checkpoint: str,
    feed_format: str = "text",
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Ingest posts for multiple keywords, publishing to one raw-post topic per watch term."""
    events = read_feed(spark, feed, True, feed_format, max_per_batch)
    terms = WatchTerms(read_table(spark, watch_terms, schemas.WATCH_TERM))
    run_until_stopped(
        start_watch(events, terms, open_topic(target), RunConfig(checkpoint, trigger))
    )


def deduplicate_topic(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    horizon: str = "10 minutes",
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Forward a topic's messages, dropping duplicates caused by producer retries."""
    messages = open_topic(source).read_stream(
        spark, checkpoint, EARLIEST, max_per_batch
    )
    state_store = Store(spark, f"{checkpoint}/memory")
    run_until_stopped(
        start_redelivery_filter(
            messages,
            open_topic(target),
            state_store,
            RunConfig(checkpoint, trigger),
            horizon,
        )
    )


def label(
    spark: SparkSession,
    source: str,
    model: str,
    store: str,
    checkpoint: str,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Label raw posts with a trained model and write them to the labelled_posts table."""
    messages = open_topic(source).read_stream(
        spark, checkpoint, EARLIEST, max_per_batch
    )
    run_until_stopped(
        start_labelling(
            messages, model, Store(spark, store), RunConfig(checkpoint, trigger)
        )
    )


def serve(
    spark: SparkSession,
    view: str,
    source: str,
    store: str,
    checkpoint: str,
    delay: str | None = None,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Maintain a live view of the scored posts in the table of the same name."""
    points = _read_points_stream(spark, source, checkpoint, max_per_batch)
    start_view = _bind_settings(POINT_VIEWS[view], view, delay=delay)
    run_until_stopped(
        start_view(points, Store(spark, store), RunConfig(checkpoint, trigger))
    )


def alert(
    spark: SparkSession,
    source: str,
    searches: str,
    store: str,
    checkpoint: str,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Match every scored post against the saved searches and write the matches to the alerts table."""
    points = _read_points_stream(spark, source, checkpoint, max_per_batch)
    saved_searches = SavedSearches(read_table(spark, searches, schemas.SAVED_SEARCH))
    run_until_stopped(
        start_alerts(
            points, saved_searches, Store(spark, store), RunConfig(checkpoint, trigger)
        )
    )


def count_loads(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Write counts of valid and invalid scored messages per partition and hour to the load_counters table."""
    messages = open_topic(source).read_stream(
        spark, checkpoint, EARLIEST, max_per_batch
    )
    run_until_stopped(
        windows.start_load_counters(
            messages, Store(spark, store), RunConfig(checkpoint, trigger)
        )
    )


def follow(
    spark: SparkSession,
    activity: str,
    feed: str,
    store: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    scorer: str = LEXICON,
    lexicon: str | None = None,
    retention: str | None = None,
    feed_format: str = "text",
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Track accounts' posting sessions or early likes on posts in the table named after the activity."""
    events = read_feed(spark, feed, True, feed_format, max_per_batch)
    run_config = RunConfig(checkpoint, trigger)
    loaded_scorer = load_scorer(spark, scorer, lexicon)
    start_view = _bind_settings(ACTIVITY_VIEWS[activity], activity, retention=retention)
    run_until_stopped(
        start_view(
            events, loaded_scorer, Store(spark, store), run_config, keyword, language
        )
    )


def apply_edits(
    spark: SparkSession,
    feed: str,
    store: str,
    checkpoint: str,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    feed_format: str = "text",
    trigger: str | None = None,
    max_per_batch: int | None = None,
) -> None:
    """Maintain the live_posts table: posts matching the keyword, with edits and deletes applied."""
    events = read_feed(spark, feed, True, feed_format, max_per_batch)
    run_until_stopped(
        start_live_posts(
            events,
            Store(spark, store),
            RunConfig(checkpoint, trigger),
            keyword,
            language,
        )
    )


def _bind_settings(start_job: Callable, name: str, **settings: str | None) -> Callable:
    overrides = {key: value for key, value in settings.items() if value is not None}
    if unsupported := overrides.keys() - inspect.signature(start_job).parameters.keys():
        raise ValueError(f"{name} has no use for a {' or '.join(unsupported)}")
    return partial(start_job, **overrides)


def _read_points_stream(
    spark: SparkSession, source: str, checkpoint: str, max_per_batch: int | None
) -> DataFrame:
    points, _ = stages.load(
        open_topic(source).read_stream(spark, checkpoint, EARLIEST, max_per_batch)
    )
    return points
