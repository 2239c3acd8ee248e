"""Per-hashtag sentiment gauges, computed as an exponential moving average of polarity.

A segment of n consecutive points updates a gauge g to `g * (1 - weight) ** n + pull`, where `pull` is their
weighted sum. Adjacent segments can be merged, so a skewed hashtag is split up and aggregated in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.sentiment import finite
from moodstream.functions.sizing import MAX_BROADCAST_BYTES, broadcast_if, can_broadcast
from moodstream.operators.hashtags import explode_hashtags
from moodstream.operators.ordered import with_range_blocks
from moodstream.sources.scratch import checkpoint_df
from moodstream.sources.store import Batch, Store, Table, total_usage
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.sinks import idempotent_sink, upsert

GAUGES = Table(
    "hashtag_gauges",
    "hashtag STRING, posts BIGINT, gauge DOUBLE, last_loaded_at TIMESTAMP, version BIGINT",
    key=("hashtag",),
)


def start_gauges(
    points: DataFrame,
    store: Store,
    run: RunConfig,
    weight: float = 0.1,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> StreamingQuery:
    """Update `GAUGES` from points in arrival order, upserting only the hashtags present in each batch.

    Each gauge is initialized to its first point's polarity. `weight` is the smoothing factor for later points.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        segments = aggregate_readings(batch_df, weight)
        if total_usage(store.folders(GAUGES)).size <= max_broadcast_bytes:
            gauges = store.read(GAUGES)
        else:
            # Most hashtags are absent from any given batch, so avoid shuffling their gauges.
            segments = checkpoint_df(segments)
            batch_keys = segments.select("hashtag")
            gauges = store.look_up(
                GAUGES,
                broadcast_if(
                    can_broadcast(batch_keys, max_broadcast_bytes), batch_keys
                ),
            )
        upsert(store, GAUGES, update_gauges(gauges, segments, weight), batch)

    scored = points.filter(finite(F.col("polarity_val")).isNotNull())
    readings = explode_hashtags(scored).select(
        "hashtag", "loaded_at", "point_id", "polarity_val"
    )
    return start(readings, idempotent_sink(store, process_batch, GAUGES), run)


def aggregate_readings(readings: DataFrame, weight: float) -> DataFrame:
    """Aggregate each hashtag's readings into one segment, ordered by `loaded_at` and then `point_id`."""
    point_segments = with_range_blocks(
        readings, "hashtag", "loaded_at", "point_id"
    ).withColumns(
        {
            "posts": F.lit(1),
            "pull": F.col("polarity_val") * weight,
            "opening": F.col("polarity_val"),
            "last_loaded_at": F.col("loaded_at"),
        }
    )
    block_segments = _merge_runs(
        point_segments, ["hashtag", "block"], ["loaded_at", "point_id"], 1 - weight
    )
    return _merge_runs(block_segments, ["hashtag"], ["block"], 1 - weight)


def update_gauges(gauges: DataFrame, segments: DataFrame, weight: float) -> DataFrame:
    """Return the updated gauge for each hashtag in `segments`."""
    previous_gauges = gauges.select(
        "hashtag", "gauge", F.col("posts").alias("earlier_posts")
    )
    return segments.join(previous_gauges, "hashtag", "left").select(
        "hashtag",
        (F.col("posts") + F.zeroifnull("earlier_posts")).alias("posts"),
        (
            F.coalesce("gauge", "opening") * F.pow(F.lit(1 - weight), "posts")
            + F.col("pull")
        ).alias("gauge"),
        "last_loaded_at",
    )


def _merge_runs(
    segments: DataFrame, keys: list[str], order_by: list[str], decay: float
) -> DataFrame:
    """Merge each group's consecutive segments, scaling each `pull` by `decay` once per subsequent point."""
    newest_first = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("later", F.zeroifnull(F.sum("posts").over(newest_first)))
        .groupBy(*keys)
        .agg(
            F.sum("posts").alias("posts"),
            F.sum(F.col("pull") * F.pow(F.lit(decay), "later")).alias("pull"),
            F.max_by("opening", "later").alias("opening"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
