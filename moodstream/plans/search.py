"""Full-text search over the recorded points."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.times import as_utc
from moodstream.operators import search, upkeep, word_index
from moodstream.plans.workspace import (
    START_OF_TODAY,
    START_OF_YESTERDAY,
    YESTERDAY,
    Workspace,
)
from moodstream.schemas import NEGATIVE
from moodstream.sources.recording import Recording
from moodstream.sources.scratch import checkpoint_df
from moodstream.sources.store import Batch
from moodstream.streaming.stages import Loader

_HIT_FIELDS = ("point_id", "point_time", "polarity_val", "text")


def search_negative_posts(
    spark: SparkSession,
    folder: str,
    terms: str = "Monarch",
    polarity: str | None = NEGATIVE,
) -> DataFrame:
    """Return the posts that match the search terms and polarity (negative by default)."""
    return search.search_posts(
        Recording(spark, folder).points(), terms, polarity
    ).select(*_HIT_FIELDS)


def saved_search_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise hit counts and sentiment for each saved search over the full history."""
    recording = Recording(spark, folder)
    return search.SavedSearches(recording.read("saved_searches")).summary(
        recording.texts()
    )


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts that match a saved search as an exact phrase."""
    recording = Recording(spark, folder)
    return search.SavedSearches(recording.read("saved_searches")).phrase_matches(
        recording.texts()
    )


def ranked_search(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the most relevant posts for each saved search."""
    recording = Recording(spark, folder)
    return search.ranked_search(
        recording.texts(), recording.read("saved_searches"), limit
    )


def build_search_index(
    spark: SparkSession, folder: str, cutoff: datetime = START_OF_YESTERDAY
) -> DataFrame:
    """Build the inverted index for points loaded before `cutoff`, then add the rest incrementally."""
    points = Recording(spark, folder).points()
    store = Workspace(spark).store
    before_cutoff = F.col("loaded_at") < F.lit(as_utc(cutoff))
    word_index.extend_index(store, points.filter(before_cutoff))
    word_index.extend_index(store, points.filter(~before_cutoff))
    return word_index.read_index(store)


def indexed_search(
    spark: SparkSession, folder: str, terms: str = "Monarch defense"
) -> DataFrame:
    """Return the posts that match the search terms, using the inverted index instead of a text scan."""
    points = Recording(spark, folder).points()
    store = Workspace(spark).store
    word_index.extend_index(store, points)
    return word_index.search_index(store, terms).select(*_HIT_FIELDS)


def search_while_loading(
    spark: SparkSession,
    folder: str,
    first_pause: datetime = START_OF_YESTERDAY,
    second_pause: datetime = START_OF_TODAY,
    retention_cutoff: date = YESTERDAY,
) -> DataFrame:
    """Snapshot each saved search's index hits at two loader pauses, after the full load, and after retention."""
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    messages = recording.spread("scored_messages")
    searches = search.SavedSearches(recording.read("saved_searches"))
    topic = workspace.topic("scored")
    run = workspace.run("load")
    snapshots = []

    def take_snapshot() -> None:
        summary = word_index.summarise_searches(workspace.store, searches).withColumn(
            "moment", F.lit(len(snapshots) + 1)
        )
        snapshots.append(
            checkpoint_df(
                summary.select("moment", "search_id", "hits", "first_time", "last_time")
            )
        )

    before_first, before_second = (
        F.col("appended_at") < F.lit(ts)
        for ts in sorted(map(as_utc, (first_pause, second_pause)))
    )
    for batch_id, batch_filter in enumerate(
        [before_first, before_second & ~before_first, ~before_second]
    ):
        topic.publish(messages.filter(batch_filter), Batch("recording", batch_id))
        Loader(workspace.store, indexed=True).start(
            topic.read_stream(spark, run.checkpoint), run
        ).awaitTermination()
        take_snapshot()
    upkeep.downsample(workspace.store, retention_cutoff)
    take_snapshot()
    return reduce(DataFrame.union, snapshots)
