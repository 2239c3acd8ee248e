"""The time series of scored posts, partitioned by measurement and UTC date and sorted by time."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodstream import schemas
from moodstream.functions.sizing import MAX_BROADCAST_BYTES, estimate_sort_bytes
from moodstream.functions.times import utc_date
from moodstream.sources.dealing import repartition_by_file, estimate_partition_sizes
from moodstream.sources.store import Batch, Folder, Store, Table

APPEND_SORT_BYTES = 128 * 2**20

# `msg_partition` is null for points that did not come through a topic, such as imports and backfills.
POINTS = Table(
    "points",
    f"{schemas.POINT}, msg_partition INT, point_date DATE",
    partition_by=("measurement", "point_date"),
    sort_by=("point_time",),
)

# Dead-letter table: messages that could not be converted to points, with their raw payloads.
REJECTS = Table(
    "rejects",
    "message_id BIGINT, msg_partition INT, appended_at TIMESTAMP, value BINARY, error STRING",
    sort_by=("appended_at",),
)


def storable(points: DataFrame) -> DataFrame:
    """Add the storage-only columns: `point_date` and, if missing, a null `msg_partition`."""
    if "msg_partition" not in points.columns:
        points = points.withColumn("msg_partition", F.lit(None).cast("int"))
    return points.withColumn("point_date", utc_date("point_time"))


def write_points(
    points: DataFrame,
    store: Store,
    batch: Batch | None = None,
    sort_bytes: int = APPEND_SORT_BYTES,
) -> None:
    """Append points to the store without deduplicating on tags and time.

    Partition sizes are estimated first so that each task sorts about `sort_bytes`, even when dates are skewed.
    """
    df = storable(points).select(*POINTS.columns)
    partition_sizes = estimate_partition_sizes(df, POINTS)
    if sum(partition_sizes.values()) <= sort_bytes:
        store.append(POINTS, df, batch)
        return
    file_counts = {
        partition: math.ceil(size / sort_bytes)
        for partition, size in partition_sizes.items()
    }
    repartitioned_df = repartition_by_file(
        df, POINTS, file_counts, partition_sizes, sort_bytes
    )
    store.commit(store.write(POINTS, repartitioned_df, rebalance=False), batch=batch)


def filter_new_points(
    points: DataFrame, store: Store, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the points whose `point_id` is not already in the store.

    The anti join shuffles only if the stored ids in the input's id range are too large to broadcast. Each task then
    sorts about `APPEND_SORT_BYTES` of points and ids, regardless of row count or compression ratio.
    """
    if not store.folders(POINTS):
        return points
    size_expr = estimate_sort_bytes(StructType.fromDDL(schemas.POINT))
    min_id, max_id, point_bytes = points.agg(
        F.min("point_id"), F.max("point_id"), size_expr
    ).first()
    stored_ids = (
        read_points(store)
        .select("point_id")
        .filter(F.col("point_id").between(min_id, max_id))
    )
    id_bytes = stored_ids.agg(estimate_sort_bytes(stored_ids.schema)).first()[0]
    if id_bytes <= max_broadcast_bytes:
        return points.join(F.broadcast(stored_ids), "point_id", "anti")
    num_tasks = max(
        math.ceil((point_bytes + id_bytes) / APPEND_SORT_BYTES),
        store.spark.sparkContext.defaultParallelism,
    )
    # Force a sort-merge join; otherwise Spark would still broadcast the ids if they are small on disk.
    stored_ids = stored_ids.repartition(num_tasks, "point_id").hint("merge")
    return points.repartition(num_tasks, "point_id").join(
        stored_ids, "point_id", "anti"
    )


def read_points(
    store: Store,
    measurement: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read stored points, pruning partitions by measurement and dates `first` to `last` before listing files."""
    return store.read(POINTS, list_point_folders(store, measurement, first, last))


def list_point_folders(
    store: Store,
    measurement: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> list[Folder]:
    """List a measurement's partition folders for the dates `first` to `last`, inclusive."""

    def matches_filters(partition_measurement: str, partition_date: str) -> bool:
        return (
            measurement in (None, partition_measurement)
            and (
                first is None
                or _date_sort_key(partition_date) >= _date_sort_key(first.isoformat())
            )
            and (
                last is None
                or _date_sort_key(partition_date) <= _date_sort_key(last.isoformat())
            )
        )

    return [
        folder for folder in store.folders(POINTS) if matches_filters(*folder.partition)
    ]


def _date_sort_key(date_str: str) -> tuple[int, ...]:
    # Client timestamps can have years outside the range of `datetime.date`, such as 0000.
    return tuple(int(part) for part in date_str.rsplit("-", 2))
