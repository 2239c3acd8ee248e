"""Long-running jobs that move posts from the feed to the store. Each starts and restarts independently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.times import Duration
from moodstream.operators import stages
from moodstream.operators.feed import extract_new_posts
from moodstream.operators.points import validate_messages, load_stats, split_rejects
from moodstream.operators.posts import encode_scored_posts
from moodstream.operators.scoring import Scorer
from moodstream.operators.watch import WatchTerms
from moodstream.operators.word_index import refresh_index
from moodstream.schemas import ALLOWED_LATENESS, KEYWORD, LANGUAGE, MEASUREMENT
from moodstream.sources.points import POINTS, REJECTS, storable
from moodstream.sources.scratch import checkpoint_df
from moodstream.sources.store import (
    Batch,
    ConcurrentModificationError,
    Folder,
    Store,
    Table,
)
from moodstream.sources.topics import Target
from moodstream.streaming.replays import DeduplicatedBatch, event_table, with_digest
from moodstream.streaming.runner import (
    BatchSink,
    RunConfig,
    start,
    start_with_transform,
    with_watermark,
)
from moodstream.streaming.sinks import idempotent_sink

log = logging.getLogger(__name__)

WATCHED_EVENTS = event_table("watched_events")

# Materialized views, each a table and the transform that derives its new rows from a batch.
Views = Sequence[tuple[Table, Callable[[DataFrame], DataFrame]]]


def start_ingest(
    events: DataFrame,
    target: Target,
    run: RunConfig,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
) -> StreamingQuery:
    """Publish the feed's keyword posts as raw-post messages. Malformed events are skipped.

    Each batch's progress reports the number of events read and sent; the difference is the number skipped.
    """
    messages = stages.ingest(
        events.observe("read", F.count("*").alias("events")), keyword, lang
    )
    return start(messages.observe("sent", F.count("*").alias("posts")), target, run)


def start_watch(
    events: DataFrame, terms: WatchTerms, target: Target, run: RunConfig
) -> StreamingQuery:
    """Publish each post once per matching watch term, using the target's route for that `term_id`.

    Published events are tracked in the checkpoint directory for deduplication.
    """
    posts = extract_new_posts(with_digest(events)).select(
        "seq", "digest", "feed_time", "text", "langs", "created_at"
    )
    state_store = Store(events.sparkSession, f"{run.checkpoint}/memory")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_events = DeduplicatedBatch(
            batch_df, state_store, WATCHED_EVENTS
        ).first_deliveries()
        routed = terms.route(new_events.select(batch_df.columns).drop("digest"))
        # Publish before committing, so a batch retried after a failure here still sees the previous state.
        target.publish_routed(stages.to_raw_messages(routed), "term_id", batch)
        state_store.append(WATCHED_EVENTS, new_events, batch)

    return start(
        terms.screen(posts),
        idempotent_sink(state_store, process_batch, WATCHED_EVENTS),
        run,
    )


def start_enrich(
    messages: DataFrame,
    scorer: Scorer,
    target: Target,
    run: RunConfig,
    delay: Duration = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Score raw-post messages and publish them to a topic or the console. Late posts are not dropped."""
    posts = with_watermark(stages.prepare_posts_for_scoring(messages), "ts", delay)
    return start_with_transform(
        lambda df: encode_scored_posts(scorer(df)), scorer.row_wise, posts, target, run
    )


class Loader:
    """Loads scored messages into the store, committing each batch's points and rejects atomically.

    `processed` and `failed` count the messages that this loader has committed. If `indexed`, each
    batch is added to the word index as well.
    """

    def __init__(
        self, store: Store, measurement: str = MEASUREMENT, indexed: bool = False
    ):
        self.store = store
        self.measurement = measurement
        self.processed = 0
        self.failed = 0
        self._indexed = indexed

    def start(self, messages: DataFrame, run: RunConfig) -> StreamingQuery:
        """Start loading, rejecting invalid messages. A failed write ends the query, and a restart replays its batch."""
        sink = idempotent_sink(self.store, self.commit, POINTS, REJECTS)
        return start(
            validate_messages(messages, self.measurement),
            _with_indexing(sink, self.store, self._indexed),
            run,
        )

    def report(self) -> str:
        """Log and return a summary of the processed and failed counts."""
        summary = f"processed {self.processed}, failed {self.failed}"
        log.info("Loader totals: %s", summary)
        return summary

    def commit(
        self,
        validated: DataFrame,
        batch: Batch | None,
        views: Views = (),
        drop: Sequence[Folder] = (),
    ) -> None:
        """Write a batch from `validate_messages`, update `views` and remove the `drop` folders in a single commit."""
        # Keep raw bytes only for rejects, which halves the data cached between writes.
        validated = validated.withColumn(
            "value", F.when(F.col("error").isNotNull(), F.col("value"))
        ).persist()
        try:
            processed, failed, last_text = load_stats(validated).first()
            points, rejects = split_rejects(validated)
            folders = self.store.write(
                POINTS,
                storable(points.withColumnsRenamed(stages.MESSAGE_TO_POINT_COLUMNS)),
            )
            if failed:
                folders += self.store.write(REJECTS, rejects)
            self.store.commit(
                folders + _write_views(self.store, views, validated), drop, batch
            )
        finally:
            validated.unpersist()
        self.processed += processed
        self.failed += failed
        log.info(
            "Stored a batch: processed %d, failed %d, last text %r",
            processed,
            failed,
            last_text,
        )


def start_feed_to_points(
    events: DataFrame,
    scorer: Scorer,
    store: Store,
    run: RunConfig,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
    measurement: str = MEASUREMENT,
    views: Views = (),
    indexed: bool = False,
) -> StreamingQuery:
    """Store the feed's keyword posts as points, without intermediate topics.

    `views` are updated in the same commit as each batch's points. If `indexed`, the points are added to the word index.
    """

    def to_points(df: DataFrame) -> DataFrame:
        return stages.feed_to_points(df, scorer, keyword, lang, measurement)

    def process_batch(points: DataFrame, batch: Batch) -> None:
        scored_points = checkpoint_df(points) if views else points
        store.commit(
            _write_views(store, [(POINTS, storable), *views], scored_points),
            batch=batch,
        )

    sink = idempotent_sink(store, process_batch, POINTS, *(table for table, _ in views))
    return start_with_transform(
        to_points,
        scorer.row_wise,
        events.drop("did"),
        _with_indexing(sink, store, indexed),
        run,
    )


def _write_views(store: Store, views: Views, df: DataFrame) -> list[Folder]:
    return [
        folder
        for table, transform in views
        for folder in store.write(table, transform(df))
    ]


def _with_indexing(sink: BatchSink, store: Store, indexed: bool) -> BatchSink:
    def write_and_index(batch_df: DataFrame, batch: Batch) -> None:
        sink(batch_df, batch)
        # Searches stay complete with a stale index, so a commit conflict only slows them until the next batch.
        with suppress(ConcurrentModificationError):
            refresh_index(store)

    return write_and_index if indexed else sink
