"""Join keyword posts to the likes they receive shortly after being posted.

A stream-stream join processes each key in a single task, and one viral post can receive a third of all likes.
Each micro-batch therefore uses a batch join, where Spark can split skewed keys, and the events
needed by later batches are stored in a state table.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.times import Duration, to_micros, seconds
from moodstream.operators.scoring import Scorer
from moodstream.operators.stages import score_feed_posts_with_likes
from moodstream.schemas import KEYWORD, LANGUAGE
from moodstream.sources.store import Batch, Store, Table
from moodstream.streaming.replays import DeduplicatedBatch, event_table, with_digest
from moodstream.streaming.runner import RunConfig, start_with_transform
from moodstream.streaming.sinks import idempotent_sink

log = logging.getLogger(__name__)

EARLY_LIKES = Table(
    "early_likes", "post_seq BIGINT, like_seq BIGINT, delay_us BIGINT, polarity STRING"
)

# Posts and likes retained for joining and deduplicating later batches. Only posts have a polarity.
RECENT_EVENTS = event_table("recent_events", "address STRING", "polarity STRING")

RETENTION = "7 days"


def start_early_likes(
    events: DataFrame,
    scorer: Scorer,
    store: Store,
    run: RunConfig,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
    period: Duration = "10 minutes",
    retention: Duration = RETENTION,
) -> StreamingQuery:
    """Append likes made within `period` of their keyword post to `EARLY_LIKES`, regardless of arrival order.

    Each batch reads only the stored events within `period` of its time range. Posts and likes expire once feed
    time advances by a further `retention`, which bounds how late a file can arrive and still be joined.
    """

    def extract_posts_and_likes(df: DataFrame) -> DataFrame:
        posts_and_likes = score_feed_posts_with_likes(
            with_digest(df), scorer, keyword, lang
        )
        return posts_and_likes.select(
            "seq", "digest", "feed_time", "address", "polarity"
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated = DeduplicatedBatch(batch_df, store, RECENT_EVENTS)
        new_events = deduplicated.first_deliveries().select(
            *RECENT_EVENTS.columns, F.lit(True).alias("new")
        )
        candidates = new_events.union(
            deduplicated.remembered(period).withColumn("new", F.lit(False))
        )
        pairs = _join_new_post_likes(
            candidates.withColumn("time_us", F.unix_micros("feed_time")),
            to_micros(period),
        )
        expired = deduplicated.expired(
            timedelta(seconds=seconds(period) + seconds(retention))
        )
        store.commit(
            store.write(EARLY_LIKES, pairs) + store.write(RECENT_EVENTS, new_events),
            expired,
            batch,
        )
        if expired:
            log.info(
                "Forgot the posts and likes up to %s",
                *max(folder.partition for folder in expired),
            )

    sink = idempotent_sink(store, process_batch, EARLY_LIKES, RECENT_EVENTS)
    return start_with_transform(
        extract_posts_and_likes, scorer.row_wise, events, sink, run
    )


def _join_new_post_likes(events: DataFrame, period_us: int) -> DataFrame:
    """Join posts to likes in the same or next time bucket, keeping pairs within `period_us` that have a `new` side."""
    time_bucket = F.floor(F.col("time_us") / period_us)
    is_like = F.col("polarity").isNull()
    posts = (
        events.filter(~is_like)
        .withColumn("slot", F.explode(F.array(time_bucket, time_bucket + 1)))
        .alias("post")
    )
    likes = events.filter(is_like).withColumn("slot", time_bucket).alias("like")
    delay = F.col("like.time_us") - F.col("post.time_us")
    return (
        posts.join(likes, ["address", "slot"])
        .filter(delay.between(0, period_us) & (F.col("post.new") | F.col("like.new")))
        .select("post.seq", "like.seq", delay, "post.polarity")
        .toDF(*EARLY_LIKES.columns)
    )
