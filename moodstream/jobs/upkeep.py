"""Batch maintenance jobs for a store and its models. All are safe to retry and to run alongside the streams."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from moodstream import schemas
from moodstream.jobs.scorers import LEXICON, load_scorer
from moodstream.operators import stages, upkeep
from moodstream.operators.learning import split_by_time, train_label_models
from moodstream.operators.line_protocol import export_lines
from moodstream.operators.word_index import refresh_index
from moodstream.schemas import KEYWORD, LANGUAGE, MEASUREMENT
from moodstream.sources.feed import read_feed
from moodstream.sources.points import read_points
from moodstream.sources.store import Store
from moodstream.sources.tables import read_table
from moodstream.sources.topics import FolderTopic
from moodstream.streaming.series import repair_series


def backfill(
    spark: SparkSession,
    feed: str,
    store: str,
    day: date,
    keyword: str = KEYWORD,
    language: str = LANGUAGE,
    scorer: str = LEXICON,
    lexicon: str | None = None,
    measurement: str = MEASUREMENT,
    feed_format: str = "text",
) -> None:
    """Rebuild one day of the store from the archived feed, leaving all other data unchanged."""
    events = read_feed(spark, feed, file_format=feed_format)
    points = stages.feed_to_points(
        events, load_scorer(spark, scorer, lexicon), keyword, language, measurement
    )
    upkeep.replace_day(Store(spark, store), points, day, measurement)


def merge(
    spark: SparkSession, messages: str, store: str, measurement: str = MEASUREMENT
) -> None:
    """Upsert scored messages into the store, keeping the latest point per measurement, tag set and timestamp."""
    points, _ = stages.load(FolderTopic(messages).read(spark), measurement)
    upkeep.upsert_points(Store(spark, store), points)


def rescore(
    spark: SparkSession,
    store: str,
    scorer: str = LEXICON,
    lexicon: str | None = None,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Rescore the stored history and report how the polarity labels changed."""
    return upkeep.rescore(
        Store(spark, store), load_scorer(spark, scorer, lexicon), measurement
    )


def downsample(spark: SparkSession, store: str, keep_from: date) -> None:
    """Replace old points with hourly aggregates that preserve counts and means."""
    upkeep.downsample(Store(spark, store), keep_from)


def compact(spark: SparkSession, store: str) -> None:
    """Compact the small files that hold the stored points."""
    upkeep.compact(Store(spark, store))


def list_unused(spark: SparkSession, store: str, grace: str = "1 day") -> list[str]:
    """List the store's superseded and orphaned files, which are safe to delete."""
    return Store(spark, store).unused_paths(grace)


def index(spark: SparkSession, store: str) -> None:
    """Refresh the word index, for example after a backfill when no loader is running."""
    refresh_index(Store(spark, store))


def repair(spark: SparkSession, store: str) -> list[str]:
    """Merge the quarantined late and future-dated points into the repaired_series table."""
    return [f"repaired with {repair_series(Store(spark, store))} points"]


def export(
    spark: SparkSession, store: str, lines: str, since: date | None = None
) -> list[str]:
    """Export the stored points as line-protocol text files, skipping those already in the output directory."""
    counts = export_lines(read_points(Store(spark, store), first=since), lines)
    return [
        f"{name.replace('_', ' ')}: {count}" for name, count in counts._asdict().items()
    ]


def train(spark: SparkSession, ratings: str, model: str, test_from: datetime) -> None:
    """Train both label models on earlier ratings, save them and evaluate them on later ratings."""
    train_df, test_df = split_by_time(
        read_table(spark, ratings, schemas.RATED_POST), "rated_at", test_from
    )
    train_label_models(train_df, test_df, model)
