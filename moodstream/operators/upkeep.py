"""Store maintenance jobs: upserts, rebuilds, rescoring, retention and compaction.

Each job rewrites only the affected partitions and ends in a single atomic commit, so readers
never see partial results. All jobs are idempotent.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.ranking import latest_per_key
from moodstream.functions.sentiment import (
    finite,
    mean_from_totals,
    post_count,
    score_totals,
)
from moodstream.functions.times import hour_start
from moodstream.operators.dashboard import filter_measurement
from moodstream.operators.points import to_points
from moodstream.operators.scoring import Scorer
from moodstream.schemas import MEASUREMENT, POINT_KEY_COLUMNS, TAGS
from moodstream.sources.dealing import repartition_by_file, estimate_partition_sizes
from moodstream.sources.points import POINTS, list_point_folders, read_points, storable
from moodstream.sources.scratch import written
from moodstream.sources.spreading import spread
from moodstream.sources.store import Folder, Store, Table, total_usage

TARGET_FILE_BYTES = 128 * 2**20

# A single task sorts each file, and highly compressible rows can be arbitrarily larger in memory than on disk.
FILE_SORT_BYTES = 512 * 2**20

# Marks writes that are already deduplicated by point key.
_MERGED_PREFIX = "merged-"

# Hourly rollups of points past their retention period. Late-arriving points add more rows for the same hour.
SUMMARIES = Table(
    "hourly_summaries",
    "measurement STRING, hour_start TIMESTAMP, polarity_cat STRING, subjectivity_cat STRING, posts BIGINT, "
    "polarity_n BIGINT, polarity_sum DOUBLE, subjectivity_n BIGINT, subjectivity_sum DOUBLE",
    sort_by=("measurement", "hour_start"),
)
_SUM_COLUMNS = (
    "posts",
    "polarity_n",
    "polarity_sum",
    "subjectivity_n",
    "subjectivity_sum",
)

# Rescored files also store the previous polarity. These columns are not visible through the `POINTS` schema.
_RESCORED_POINTS = replace(
    POINTS, schema=f"{POINTS.schema}, old_label STRING, old_polarity DOUBLE"
)


def upsert_points(store: Store, points: DataFrame) -> None:
    """Upsert points into the store, deduplicating on `POINT_KEY_COLUMNS`.

    Points from a topic take precedence over imported ones, and ties go to the highest id, so the result
    does not depend on merge order or batching. A date partition is rewritten if it has incoming
    points, or if it has had any non-merge writes since the last merge.
    """
    incoming = written(storable(points).select(*POINTS.columns))
    stored = store.folders(POINTS)
    dirty_partitions = {
        folder.partition
        for folder in stored
        if not folder.write.startswith(_MERGED_PREFIX)
    }
    if any(folder.partition not in dirty_partitions for folder in stored):
        overlapping = incoming.join(
            file_counts(store), list(POINTS.partition_by), "semi"
        )
        partitions = overlapping.select(
            *(F.col(name).cast("string") for name in POINTS.partition_by)
        ).distinct()
        dirty_partitions |= set(map(tuple, partitions.collect()))
    affected = [folder for folder in stored if folder.partition in dirty_partitions]
    combined = store.read(POINTS, affected).unionByName(incoming)
    deduplicated = latest_per_key(
        combined, POINT_KEY_COLUMNS, F.col("msg_partition").isNotNull(), "point_id"
    )
    store.commit(store.write(POINTS, deduplicated, label=_MERGED_PREFIX), affected)


def replace_day(
    store: Store, points: DataFrame, day: date, measurement: str = MEASUREMENT
) -> None:
    """Overwrite the partition for one measurement and UTC date with the matching rows of `points`."""
    old_folders = list_point_folders(store, measurement, day, day)
    day_points = filter_measurement(storable(points), measurement).filter(
        F.col("point_date") == day
    )
    store.commit(
        store.write(POINTS, day_points.select(*POINTS.columns).distinct()), old_folders
    )


def rescore(store: Store, scorer: Scorer, measurement: str = MEASUREMENT) -> DataFrame:
    """Recompute the scores and tags of a measurement's points and return a summary of polarity label transitions."""
    old_folders = list_point_folders(store, measurement)
    renames = {
        "point_time": "ts",
        "polarity_cat": "old_label",
        "polarity_val": "old_polarity",
    }
    stored = store.read(POINTS, old_folders).withColumnsRenamed(renames)
    posts = spread(stored, total_usage(old_folders))
    # Rows scored without a shuffle keep the layout of their source files, so they need no rebalancing.
    preserves_layout = scorer.row_wise and posts is stored
    new_folders = store.write(
        _RESCORED_POINTS,
        to_points(scorer(posts), measurement),
        rebalance=not preserves_layout,
    )
    store.commit(new_folders, old_folders)
    abs_change = F.abs(F.col("polarity_val") - finite(F.col("old_polarity")))
    transitions = store.read(_RESCORED_POINTS, new_folders).groupBy(
        "old_label", F.col("polarity_cat").alias("new_label")
    )
    return transitions.agg(post_count(), F.avg(abs_change).alias("avg_change"))


def downsample(store: Store, cutoff_date: date) -> None:
    """Replace all points dated before `cutoff_date` (UTC) with hourly summaries."""
    expired = list_point_folders(store, last=cutoff_date - timedelta(days=1))
    if expired:
        store.commit(
            store.write(SUMMARIES, _summarise_points(store.read(POINTS, expired))),
            expired,
        )


def read_summaries(store: Store) -> DataFrame:
    """Read the summaries of downsampled points, with one row per measurement, hour and tag combination."""
    return _merge_summaries(store.read(SUMMARIES), "measurement", "hour_start", *TAGS)


def hourly_history(store: Store, measurement: str = MEASUREMENT) -> DataFrame:
    """Return hourly counts and mean scores across summaries and live points. Downsampling does not affect them."""
    snapshot = store.snapshot()
    combined = snapshot.read(SUMMARIES).unionByName(
        _summarise_points(read_points(snapshot, measurement))
    )
    return _merge_summaries(
        filter_measurement(combined, measurement), "hour_start"
    ).select(
        "hour_start",
        "posts",
        mean_from_totals("polarity").alias("avg_polarity"),
        mean_from_totals("subjectivity").alias("avg_subjectivity"),
    )


def compact(
    store: Store,
    table: Table = POINTS,
    target_bytes: int = TARGET_FILE_BYTES,
    sort_bytes: int = FILE_SORT_BYTES,
) -> None:
    """Compact each partition's small files into files of about `target_bytes`. Safe to run concurrently with a loader.

    Each file is also limited to about `sort_bytes` of in-memory data. Folders whose files are already large
    enough are skipped. For keyed tables, compaction also drops superseded rows.
    """
    partitions: dict[str, list[Folder]] = defaultdict(list)
    for folder in store.folders(table):
        partitions["/".join(folder.partition)].append(folder)
    candidates = {}
    for name, folders in partitions.items():
        if selected := (
            _select_size_tiered_folders(folders)
            if table.key
            else _select_fragmented_folders(folders, target_bytes)
        ):
            candidates[name] = selected
    if not candidates:
        return
    stored = store.read(
        replace(table, key=()),
        [folder for folders in candidates.values() for folder in folders],
    )
    sizes = estimate_partition_sizes(stored, table)
    target_file_counts = {}
    for name, folders in candidates.items():
        usage = total_usage(folders)
        num_files = math.ceil(max(usage.size / target_bytes, sizes[name] / sort_bytes))
        if table.key or num_files < usage.files:
            target_file_counts[name] = num_files
    if old_folders := [
        folder for name in target_file_counts for folder in candidates[name]
    ]:
        repartitioned = repartition_by_file(
            store.read(table, old_folders), table, target_file_counts, sizes, sort_bytes
        )
        store.commit(store.write(table, repartitioned, rebalance=False), old_folders)


def file_counts(store: Store) -> DataFrame:
    """Return the number of data `files` per measurement and date."""
    folders = store.folders(POINTS)
    folder_stats = pa.table(
        {
            "partition": pa.array(
                [folder.partition for folder in folders], pa.list_(pa.string())
            ),
            "files": pa.array([folder.files for folder in folders], pa.int64()),
        }
    )
    partition_cols = F.col("partition")[0].alias("measurement"), F.col("partition")[
        1
    ].cast("date").alias("point_date")
    return (
        store.spark.createDataFrame(folder_stats)
        .groupBy(*partition_cols)
        .agg(F.sum("files").alias("files"))
    )


def _select_fragmented_folders(
    folders: list[Folder], target_bytes: int
) -> list[Folder]:
    """Select the folders with small files, provided that compacting them would reduce the file count."""
    fragmented = [
        folder for folder in folders if folder.size < folder.files * target_bytes / 2
    ]
    usage = total_usage(fragmented)
    return fragmented if math.ceil(usage.size / target_bytes) < usage.files else []


def _select_size_tiered_folders(folders: list[Folder]) -> list[Folder]:
    """Select the oldest folder no larger than all newer ones combined, plus those, as they may supersede its rows.

    Folders are rewritten less often as they grow, and the table stays within twice the size of its largest folder.
    """
    for index, folder in enumerate(folders):
        if folder.size <= total_usage(folders[index + 1 :]).size:
            return folders[index:]
    return []


def _summarise_points(points: DataFrame) -> DataFrame:
    grouped = points.groupBy("measurement", hour_start("point_time"), *TAGS)
    return grouped.agg(
        post_count(), *score_totals("polarity"), *score_totals("subjectivity")
    )


def _merge_summaries(summaries: DataFrame, *group_cols: str) -> DataFrame:
    return summaries.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
