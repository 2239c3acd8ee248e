"""Archive and ingest landed feed files in a single job, deduplicating events."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions import json_values
from moodstream.functions.once import let
from moodstream.functions.text import preview
from moodstream.functions.times import hour_start
from moodstream.operators.feed import extract_keyword_posts
from moodstream.operators.stages import to_raw_messages
from moodstream.schemas import KEYWORD, LANGUAGE, RAW_POST_FIELDS
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics
from moodstream.sources.store import Batch, Store, Table
from moodstream.sources.topics import Target
from moodstream.streaming.replays import DeduplicatedBatch, event_table, with_digest
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.sinks import idempotent_sink

log = logging.getLogger(__name__)

# The raw line of every event, including malformed ones, partitioned by event date.
ARCHIVE = event_table("feed_archive", "did STRING", "value STRING")

# Per-batch increments to the hourly counters. `latest` orders published posts by time and then by preview.
COUNTERS = Table(
    "feed_counters",
    "hour_start TIMESTAMP, deliveries BIGINT, events BIGINT, sent BIGINT, "
    "latest STRUCT<time: BIGINT, preview: STRING>",
    sort_by=("hour_start",),
)

_YEAR_10000_US = 253_402_300_800 * 10**6


def start_recorder(
    events: DataFrame,
    target: Target,
    store: Store,
    run: RunConfig,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
) -> StreamingQuery:
    """Append new lines to `ARCHIVE`, publish their keyword posts and update `COUNTERS`. Empty lines are ignored."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated = DeduplicatedBatch(batch_df, store, ARCHIVE)
        new_events = deduplicated.first_deliveries()
        posts = checkpoint_df(
            extract_keyword_posts(new_events, keyword, lang).select(
                "seq", "feed_time", "time", *RAW_POST_FIELDS
            )
        )
        counters, totals = checkpoint_with_metrics(
            _build_counters(deduplicated.events, new_events, posts),
            **_counter_aggregates(),
        )
        # Publish before committing, so a batch retried after a failure here still sees the previous archive.
        target.publish(to_raw_messages(posts.drop("time")), batch)
        store.commit(
            store.write(ARCHIVE, new_events) + store.write(COUNTERS, counters),
            batch=batch,
        )
        sent = totals["sent"]
        last_preview = totals["latest"] and totals["latest"].preview
        log.info(
            "Batch %d: sent %d, skipped %d, last preview %r",
            batch.number,
            sent,
            totals["events"] - sent,
            last_preview,
        )

    lines = with_digest(events.filter(F.col("value") != "")).withColumn(
        "time", _parse_event_time()
    )
    return start(lines, idempotent_sink(store, process_batch, ARCHIVE, COUNTERS), run)


def read_counters(store: Store) -> DataFrame:
    """Return delivered, sent and skipped counts and the latest sent preview per event hour (null if unknown)."""
    hourly_totals = _aggregate_by_hour(store.read(COUNTERS))
    skipped = (F.col("events") - F.col("sent")).alias("skipped")
    last_preview = F.col("latest.preview")
    return hourly_totals.select(
        "hour_start", "deliveries", "sent", skipped, last_preview.alias("last_preview")
    )


def _parse_event_time() -> Column:
    """Parse a valid event's `time_us`, returning null unless it is an integer within the years 1970 to 9999."""
    time_us = json_values.parse_object(F.col("value"), "time_us: bigint")["time_us"]
    return let(
        time_us, lambda micros: F.when(micros.between(0, _YEAR_10000_US - 1), micros)
    )


def _build_counters(
    batch_events: DataFrame, new_events: DataFrame, posts: DataFrame
) -> DataFrame:
    hour = hour_start(F.timestamp_micros("time"))
    one = F.lit(1)
    latest = F.struct("time", preview(F.col("text")).alias("preview")).alias("latest")
    return _aggregate_by_hour(
        batch_events.select(hour, "deliveries")
        .unionByName(
            new_events.select(hour, one.alias("events")), allowMissingColumns=True
        )
        .unionByName(
            posts.select(hour, one.alias("sent"), latest), allowMissingColumns=True
        )
    )


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(expr.alias(name) for name, expr in _counter_aggregates().items())
    )


def _counter_aggregates() -> dict[str, Column]:
    return {
        name: F.zeroifnull(F.sum(name)) for name in ("deliveries", "events", "sent")
    } | {"latest": F.max("latest")}
