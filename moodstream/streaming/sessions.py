"""Sessionize each account's keyword posts using an inactivity gap.

An account's posts in the same gap-sized time bucket always share a session. Each batch stores partial aggregates
per account and bucket, which `read_sessions` merges. Unlike with a watermark, an arbitrarily late post can still
extend a session or merge two. High-volume accounts are also pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.sentiment import label_counts, post_count
from moodstream.functions.times import Duration, to_micros, slot
from moodstream.operators.scoring import Scorer
from moodstream.operators.stages import score_feed_posts
from moodstream.schemas import KEYWORD, LANGUAGE, NEGATIVE, POSITIVE
from moodstream.sources.store import Batch, Store, Table
from moodstream.streaming.replays import DeduplicatedBatch, event_table, with_digest
from moodstream.streaming.runner import RunConfig, start_with_transform
from moodstream.streaming.sinks import idempotent_sink

SESSION_PARTS = Table(
    "session_parts",
    "did STRING, first_time TIMESTAMP, last_time TIMESTAMP, open_until TIMESTAMP, "
    "posts BIGINT, positive BIGINT, negative BIGINT",
    sort_by=("did", "first_time"),
)
SESSION_EVENTS = event_table("session_events")


def start_sessions(
    events: DataFrame,
    scorer: Scorer,
    store: Store,
    run: RunConfig,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
    gap: Duration = "5 minutes",
) -> StreamingQuery:
    """Update sessions incrementally. An account's consecutive posts share a session if they are at most `gap` apart."""

    def label_posts(df: DataFrame) -> DataFrame:
        posts = score_feed_posts(
            with_digest(df.filter(F.col("did").isNotNull())), scorer, keyword, lang
        )
        return posts.select("seq", "digest", "feed_time", "did", "polarity")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        posts = DeduplicatedBatch(batch_df, store, SESSION_EVENTS).first_deliveries()
        partial_sessions = posts.groupBy("did", slot("feed_time", gap)).agg(
            F.min("feed_time").alias("first_time"),
            F.max("feed_time").alias("last_time"),
            F.timestamp_micros(
                F.unix_micros(F.max("feed_time")) + to_micros(gap)
            ).alias("open_until"),
            post_count(),
            *label_counts("polarity", POSITIVE, NEGATIVE),
        )
        store.commit(
            store.write(SESSION_PARTS, partial_sessions)
            + store.write(SESSION_EVENTS, posts),
            batch=batch,
        )

    sink = idempotent_sink(store, process_batch, SESSION_PARTS, SESSION_EVENTS)
    return start_with_transform(label_posts, scorer.row_wise, events, sink, run)


def read_sessions(store: Store) -> DataFrame:
    """Return all sessions, including those that are still open."""
    account_window = Window.partitionBy("did").orderBy("first_time")
    open_until = F.max("open_until").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = store.read(SESSION_PARTS).withColumn(
        "after_pause", F.col("first_time") > open_until
    )
    sessions = flagged.withColumn(
        "session", F.count_if("after_pause").over(account_window)
    ).groupBy("did", "session")
    return sessions.agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        *(F.sum(name).alias(name) for name in ("posts", "positive", "negative")),
    ).drop("session")
