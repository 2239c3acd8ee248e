"""An inverted index over the store that lets searches skip texts that cannot match.

Postings are partitioned by the point folder they were built from. A search uses the postings of the store's current
folders and scans any folder that is not indexed yet. Results therefore always match a full scan, even right after
a load, a backfill or any other change. The index only affects performance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.sizing import (
    MAX_BROADCAST_BYTES,
    broadcast_if,
    collect_if_small,
    total_bytes,
)
from moodstream.operators.search import (
    INDEXING_TASK_BYTES,
    POSTING_FIELDS,
    SavedSearches,
    estimate_indexing_tasks,
    build_postings,
    search_posts,
    search_words,
)
from moodstream.schemas import MEASUREMENT
from moodstream.sources.points import (
    POINTS,
    list_point_folders,
    filter_new_points,
    write_points,
)
from moodstream.sources.scratch import checkpoint_with_metrics
from moodstream.sources.store import Folder, Store, Table

# Columns that identify a point folder.
_SOURCE_COLUMNS = (*POINTS.partition_by, "points_write")

# One row per word and point. Each file covers a narrow word range, so lookups can skip files using min/max statistics.
POSTINGS = Table(
    "word_postings",
    "word STRING, point_id BIGINT, uses INT, first_position INT, text_words INT, point_time TIMESTAMP, "
    "measurement STRING, point_date DATE, points_write STRING",
    partition_by=_SOURCE_COLUMNS,
    sort_by=("word", "point_id"),
)

_POINTS_WITH_WRITE = replace(POINTS, schema=f"{POINTS.schema}, write STRING")
_MAX_WORDS_IN_FILTER = 10_000

# Every indexed folder gets a sentinel posting, so folders without any words still count as indexed.
_SENTINEL_WORD = ""


def refresh_index(store: Store, task_bytes: int = INDEXING_TASK_BYTES) -> None:
    """Build postings for unindexed point folders and drop the postings of folders that no longer exist.

    Each task aggregates or sorts the postings for about `task_bytes` of text, regardless of the number of points.
    """
    snapshot = store.snapshot()
    indexed, unindexed = _get_index_coverage(snapshot, snapshot.folders(POINTS))
    new_folders = []
    if unindexed:
        points = snapshot.read(_POINTS_WITH_WRITE, unindexed).withColumnRenamed(
            "write", "points_write"
        )
        sentinels = points.select(
            *_SOURCE_COLUMNS, F.lit(_SENTINEL_WORD).alias("word")
        ).distinct()
        num_tasks = estimate_indexing_tasks(points, task_bytes)
        postings = build_postings(
            points, "point_time", *_SOURCE_COLUMNS, tasks=num_tasks
        ).unionByName(sentinels, allowMissingColumns=True)
        new_folders = store.write(
            POSTINGS,
            postings.repartitionByRange(num_tasks, *_SOURCE_COLUMNS, *POSTINGS.sort_by),
            rebalance=False,
        )
    store.commit(new_folders, set(snapshot.folders(POSTINGS)) - indexed.keys())


def extend_index(store: Store, points: DataFrame) -> None:
    """Append the points whose `point_id` is not in the store yet and update the index incrementally."""
    write_points(filter_new_points(points, store), store)
    refresh_index(store)


def read_index(store: Store) -> DataFrame:
    """Read the postings of the stored points, returning the `POSTING_FIELDS` columns."""
    snapshot = store.snapshot()
    indexed, _ = _get_index_coverage(snapshot, snapshot.folders(POINTS))
    return (
        snapshot.read(POSTINGS, list(indexed))
        .filter(F.col("word") != _SENTINEL_WORD)
        .select(*POSTING_FIELDS)
    )


def search_index(
    store: Store,
    terms: str | Sequence[str],
    polarity: str | None = None,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Run `search_posts` over all stored points, using the index to prune dates and time ranges without hits."""
    query_words = search_words(terms)
    word = F.explode(F.lit(query_words).cast("array<string>")).alias("word")
    query_terms = store.spark.range(1).select(
        F.col("id").alias("search_id"), F.lit(len(query_words)).alias("needed"), word
    )
    return search_posts(
        _candidates(store.snapshot(), query_terms, measurement), terms, polarity
    )


def summarise_searches(
    store: Store, searches: SavedSearches, measurement: str = MEASUREMENT
) -> DataFrame:
    """Compute `SavedSearches.summary` and each search's `first_time` over all stored points, using the index."""
    candidates = _candidates(store.snapshot(), searches.words(), measurement)
    return searches.summary(candidates, F.min("point_time").alias("first_time"))


def _get_index_coverage(
    snapshot: Store, folders: list[Folder]
) -> tuple[dict[Folder, Folder], list[Folder]]:
    """Split point folders into indexed ones, keyed by their postings folder, and unindexed ones."""
    by_source = {folder.partition: folder for folder in snapshot.folders(POSTINGS)}
    coverage = {
        folder: by_source.get((*folder.partition, folder.write)) for folder in folders
    }
    return {
        index_folder: folder
        for folder, index_folder in coverage.items()
        if index_folder
    }, [folder for folder in folders if not coverage[folder]]


def _candidates(snapshot: Store, query_terms: DataFrame, measurement: str) -> DataFrame:
    """Return the indexed points that contain every word of at least one search, plus all unindexed points."""
    indexed, unindexed = _get_index_coverage(
        snapshot, list_point_folders(snapshot, measurement)
    )
    postings = snapshot.read(POSTINGS, list(indexed))
    term_rows = collect_if_small(query_terms, _MAX_WORDS_IN_FILTER)
    if term_rows is not None:
        postings = postings.filter(F.col("word").isin({row.word for row in term_rows}))
    hits = (
        postings.join(broadcast_if(term_rows is not None, query_terms), "word")
        .groupBy("search_id", "needed", *_SOURCE_COLUMNS, "point_time", "point_id")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(*_SOURCE_COLUMNS, "point_time", "point_id")
    )
    time_micros = F.unix_micros("point_time")
    hits, metrics = checkpoint_with_metrics(
        hits,
        size=total_bytes(),
        first=F.zeroifnull(F.min(time_micros)),
        last=F.zeroifnull(F.max(time_micros)),
        sources=F.collect_set(
            F.array(*(F.col(name).cast("string") for name in _SOURCE_COLUMNS))
        ),
    )
    sources = set(map(tuple, metrics["sources"]))
    points = snapshot.read(
        POINTS,
        [
            folder
            for index_folder, folder in indexed.items()
            if index_folder.partition in sources
        ],
    )
    in_time_range = F.col("point_time").between(
        *(F.timestamp_micros(F.lit(metrics[bound])) for bound in ("first", "last"))
    )
    matched = points.filter(in_time_range).join(
        broadcast_if(metrics["size"] <= MAX_BROADCAST_BYTES, hits), "point_id", "semi"
    )
    return matched.unionByName(snapshot.read(POINTS, unindexed))
