"""Live time series stored as additive partial aggregates, so arbitrarily late points count in their window.

Each batch appends totals for the windows it affects, and these are summed at read time.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream import schemas
from moodstream.functions.sentiment import label_counts, post_count, score_totals
from moodstream.functions.times import Duration, floor_time
from moodstream.schemas import ALLOWED_LATENESS, NEGATIVE
from moodstream.sources.scratch import checkpoint_with_metrics
from moodstream.sources.store import Batch, Store, Table
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.sinks import idempotent_sink
from moodstream.streaming.windows import ARRIVALS, FUTURE, LATE, LIVE, arrival

log = logging.getLogger(__name__)

# Includes every point as soon as it arrives.
LIVE_SERIES = Table(
    "live_series",
    "window_start TIMESTAMP, arrival STRING, posts BIGINT, negative BIGINT, polarity_n BIGINT, polarity_sum DOUBLE",
    sort_by=("window_start",),
)

# Includes late and future points only after a repair, so closed windows change only on demand.
REPAIRED_SERIES = replace(LIVE_SERIES, name="repaired_series")

# Points initially excluded from `REPAIRED_SERIES`. The `arrival` column records the reason.
DEFERRED_POINTS = Table(
    "set_aside",
    f"{schemas.POINT}, window_start TIMESTAMP, arrival STRING, status STRING",
    partition_by=("status",),
    sort_by=("point_time",),
)
_WAITING, _REPAIRED = "waiting", "repaired"


def minute_totals(points: DataFrame) -> DataFrame:
    """Aggregate points into per-minute totals for `LIVE_SERIES`."""
    return _totals(_with_window_and_arrival(points, "1 minute", ALLOWED_LATENESS))


def read_series(store: Store, table: Table = LIVE_SERIES) -> DataFrame:
    """Return each window's post counts by arrival type, and the mean polarity of live posts and of all posts."""

    def sum_for_arrival(column: str, kind: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("arrival") == kind, F.col(column))))

    windows = store.read(table).groupBy("window_start")
    return windows.agg(
        F.sum("posts").alias("posts"),
        F.sum("negative").alias("negative"),
        *(sum_for_arrival("posts", kind).alias(f"{kind}_posts") for kind in ARRIVALS),
        F.try_divide(
            sum_for_arrival("polarity_sum", LIVE), sum_for_arrival("polarity_n", LIVE)
        ).alias("live_polarity"),
        F.try_divide(F.sum("polarity_sum"), F.sum("polarity_n")).alias("avg_polarity"),
    )


def start_repaired_series(
    points: DataFrame,
    store: Store,
    run: RunConfig,
    every: Duration = "1 minute",
    delay: Duration = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Aggregate on-time points into `REPAIRED_SERIES` and write all others to `DEFERRED_POINTS`."""
    is_live = F.col("arrival") == LIVE

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df, counts = checkpoint_with_metrics(
            batch_df,
            **{kind: F.count_if(F.col("arrival") == kind) for kind in ARRIVALS},
        )
        deferred_folders = store.write(
            DEFERRED_POINTS,
            batch_df.filter(~is_live).withColumn("status", F.lit(_WAITING)),
        )
        store.commit(
            store.write(REPAIRED_SERIES, _totals(batch_df.filter(is_live)))
            + deferred_folders,
            batch=batch,
        )
        log.info(
            "Batch %d: set aside %d late and %d future points",
            batch.number,
            counts[LATE],
            counts[FUTURE],
        )

    return start(
        _with_window_and_arrival(points, every, delay),
        idempotent_sink(store, process_batch, REPAIRED_SERIES, DEFERRED_POINTS),
        run,
    )


def repair_series(store: Store) -> int:
    """Backfill pending `DEFERRED_POINTS` into the series and mark them repaired in one commit. Return their count."""
    folders = [
        folder
        for folder in store.folders(DEFERRED_POINTS)
        if folder.partition == (_WAITING,)
    ]
    if not folders:
        return 0
    pending_points = store.read(DEFERRED_POINTS, folders)
    repaired_folders = store.write(
        DEFERRED_POINTS, pending_points.withColumn("status", F.lit(_REPAIRED))
    )
    store.commit(
        store.write(REPAIRED_SERIES, _totals(pending_points)) + repaired_folders,
        folders,
    )
    return pending_points.count()


def _with_window_and_arrival(
    points: DataFrame, every: Duration, delay: Duration
) -> DataFrame:
    return points.withColumns(
        {
            "window_start": floor_time("point_time", every),
            "arrival": arrival(every, delay),
        }
    )


def _totals(windowed_points: DataFrame) -> DataFrame:
    groups = windowed_points.groupBy("window_start", "arrival")
    return groups.agg(
        post_count(), *label_counts("polarity_cat", NEGATIVE), *score_totals("polarity")
    )
