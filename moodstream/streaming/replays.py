"""Deduplicate feed events across batches, handling replayed events and out-of-order files.

Processed events are stored in a table partitioned by date and sorted by time. A replay keeps its original
timestamp, so a batch scans only its own dates and time range, regardless of its lateness or the table size.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.times import Duration, to_micros, utc_date
from moodstream.sources.feed import stable_feed_time
from moodstream.sources.scratch import checkpoint_df, checkpoint_with_metrics
from moodstream.sources.store import Folder, Store, Table

_NULL_DATE_PARTITION = ("",)
_DAY_US = to_micros("1 day")


def event_table(name: str, *extra_columns: str) -> Table:
    """Define a table of processed events with `extra_columns`. Events without their own timestamp have a null date."""
    schema = ", ".join(
        [
            "seq BIGINT, digest BINARY, feed_time TIMESTAMP",
            *extra_columns,
            "feed_date DATE",
        ]
    )
    return Table(name, schema, partition_by=("feed_date",), sort_by=("feed_time",))


def with_digest(events: DataFrame) -> DataFrame:
    """Add the SHA-256 `digest` of each event's raw line. Together with `seq`, it forms the deduplication key."""
    return events.withColumn("digest", F.unhex(F.sha2("value", 256)))


class DeduplicatedBatch:
    """Deduplicates a batch of events with digests against the `event_table` written by earlier batches.

    `events` holds one row per distinct event in the batch, with its occurrence count in `deliveries`.
    """

    def __init__(self, batch_df: DataFrame, store: Store, table: Table):
        self._store, self._table = store, table
        group_columns = [name for name in batch_df.columns if name != "feed_time"]
        events = batch_df.groupBy(group_columns).agg(
            F.min("feed_time").alias("feed_time"), F.count("*").alias("deliveries")
        )
        time_us = F.unix_micros(stable_feed_time())
        self.events, self._times = checkpoint_with_metrics(
            events.withColumn("feed_date", utc_date(stable_feed_time())),
            first=F.zeroifnull(F.min(time_us)),
            middle=F.zeroifnull(F.percentile_approx(time_us, 0.5, 10)),
            last=F.zeroifnull(F.max(time_us)),
            days=F.collect_set(F.unix_date("feed_date")),
        )

    def remembered(self, margin: Duration = "0 seconds") -> DataFrame:
        """Return stored events within `margin` of the batch's dates and time range, plus those with a null date."""
        start_us = self._times["first"] - to_micros(margin)
        end_us = self._times["last"] + to_micros(margin)
        margin_days = math.ceil(to_micros(margin) / _DAY_US)
        days = {
            day + offset
            for day in self._times["days"]
            for offset in range(-margin_days, margin_days + 1)
        }
        partitions = {
            _NULL_DATE_PARTITION,
            *(
                _date_partition(day)
                for day in days
                if start_us // _DAY_US <= day <= end_us // _DAY_US
            ),
        }
        folders = [
            folder
            for folder in self._store.folders(self._table)
            if folder.partition in partitions
        ]
        in_range = F.col("feed_time").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in (start_us, end_us))
        )
        return self._store.read(self._table, folders).filter(
            in_range | (F.col("seq") < 0)
        )

    def first_deliveries(self) -> DataFrame:
        """Return `events` not seen in earlier batches. The caller must commit them to the table with its results."""
        return checkpoint_df(
            self.events.join(self.remembered(), ["seq", "digest"], "anti")
        )

    def expired(self, retention: Duration) -> list[Folder]:
        """Return folders whose date ended more than `retention` before the batch's median time (robust to outliers)."""
        cutoff = _date_partition(
            (self._times["middle"] - to_micros(retention)) // _DAY_US
        )
        return [
            folder
            for folder in self._store.folders(self._table)
            if _NULL_DATE_PARTITION < folder.partition < cutoff
        ]


def _date_partition(epoch_day: int) -> tuple[str]:
    epoch = date(1970, 1, 1)
    return ((epoch + min(timedelta(days=epoch_day), date.max - epoch)).isoformat(),)
