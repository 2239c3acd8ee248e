"""Drop duplicate messages caused by producer retries.

A message is a duplicate if the same bytes arrived shortly before it, even if that earlier
message was dropped. Spark's built-in deduplication measures from the first occurrence instead of the latest,
so recently seen values are stored in a state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.times import Duration, to_micros, slot
from moodstream.sources.store import Batch, Store, Table
from moodstream.sources.topics import Target
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.sinks import idempotent_sink

RECENT_VALUES = Table("recent_values", "value BINARY, last_seen TIMESTAMP")


def start_redelivery_filter(
    messages: DataFrame,
    target: Target,
    store: Store,
    run: RunConfig,
    lookback: Duration = "10 minutes",
) -> StreamingQuery:
    """Forward messages whose value was not seen in the preceding `lookback` interval. Null values are dropped."""
    lookback_us = to_micros(lookback)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        occurrences = _aggregate_occurrences(
            batch_df, store.read(RECENT_VALUES), lookback
        ).persist()
        try:
            gap_us = F.unix_micros("first.appended_at") - F.unix_micros("seen_before")
            deduplicated = occurrences.filter(
                F.col("first").isNotNull() & (gap_us.isNull() | (gap_us > lookback_us))
            )
            # Publish before committing, so a batch retried after a failure here still sees the previous state.
            target.publish(deduplicated.select("first.*", "value"), batch)
            latest_us = occurrences.agg(F.max(F.unix_micros("last_seen"))).scalar()
            recent_values = occurrences.filter(
                F.unix_micros("last_seen") >= latest_us - lookback_us
            )
            store.replace(RECENT_VALUES, recent_values, batch)
        finally:
            occurrences.unpersist()

    return start(
        messages.filter(F.col("value").isNotNull()),
        idempotent_sink(store, process_batch),
        run,
    )


def _aggregate_occurrences(
    messages: DataFrame, recent_values: DataFrame, lookback: Duration
) -> DataFrame:
    """Return the `first` message, `last_seen` and `seen_before` per value and time bucket of length `lookback`.

    Every message after a bucket's first is a duplicate, so even a hot value produces only one row per bucket.
    """
    buckets = messages.groupBy(
        "value", slot("appended_at", lookback).alias("slot")
    ).agg(
        F.min(F.struct("appended_at", "message_id", "msg_partition")).alias("first"),
        F.max("appended_at").alias("last_seen"),
    )
    value_window = Window.partitionBy("value").orderBy(
        F.asc_nulls_first("slot"), "last_seen"
    )
    combined = buckets.unionByName(recent_values, allowMissingColumns=True)
    return combined.withColumn("seen_before", F.lag("last_seen").over(value_window))
