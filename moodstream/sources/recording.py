"""Read and replay recordings: Parquet tables of data captured from the feed, the topics and the store."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream import schemas
from moodstream.session import apply_session_defaults
from moodstream.sources.files import RootedFileSystem, DiskUsage, escape_glob
from moodstream.sources.scratch import create_temp_dir
from moodstream.sources.spreading import (
    max_bytes_per_batch,
    batch_limit_options,
    spread,
)

SCHEMAS = {
    "feed_events": schemas.FEED_EVENT,
    "raw_messages": schemas.MESSAGE,
    "scored_messages": schemas.MESSAGE,
    "post_points": schemas.POINT,
    "rated_posts": schemas.RATED_POST,
    "lexicon": schemas.LEXICON,
    "watch_terms": schemas.WATCH_TERM,
    "saved_searches": schemas.SAVED_SEARCH,
}

# The arrival timestamp column of each table.
ARRIVAL_TIME_COLUMNS = {
    "feed_events": "feed_time",
    "raw_messages": "appended_at",
    "scored_messages": "appended_at",
    "post_points": "loaded_at",
}


class Recording:
    """Reader for the tables at `<folder>/<name>.parquet`, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_session_defaults(spark)
        self._files = RootedFileSystem(spark, folder)

    def read(self, name: str) -> DataFrame:
        """Read a full table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self._files.locate(f"{name}.parquet"))
        )

    def spread(self, name: str) -> DataFrame:
        """Read a full table, repartitioning small inputs to parallelize parsing and scoring."""
        return spread(self.read(name), self._usage(name))

    def points(self, measurement: str = schemas.MEASUREMENT) -> DataFrame:
        """Read the recorded points for one measurement."""
        return self.read("post_points").filter(F.col("measurement") == measurement)

    def texts(self, measurement: str = schemas.MEASUREMENT) -> DataFrame:
        """Read the same rows as `points`, repartitioning small inputs to parallelize text processing."""
        return spread(self.points(measurement), self._usage("post_points"))

    def stream(self, name: str) -> DataFrame:
        """Stream a table in place in size-limited micro-batches, with no ordering guarantee."""
        return spread(
            self._in_place(name, **batch_limit_options(self.spark)), self._usage(name)
        )

    def backlog(self, name: str) -> DataFrame:
        """Stream a full table as a single micro-batch, for jobs that do their own batching."""
        return self._in_place(name)

    def replay(
        self,
        name: str,
        min_batches: int = 1,
        unused: Sequence[str] = (),
        ordered: bool = True,
    ) -> Iterator[DataFrame]:
        """Replay a table in arrival order in size-limited batches, for order-sensitive stateful jobs.

        Each iteration moves the next time range into a landing directory and yields a stream over that directory.
        The `unused` columns are dropped from the staged copy. Staging is skipped if the table fits in one batch,
        or if `ordered` is False, unless `min_batches` is raised to force restarts.
        """
        if min_batches == 1 and not ordered:
            yield self.stream(name).drop(*unused)
            return
        usage = self._usage(name)
        num_batches = max(
            min_batches, math.ceil(usage.size / max_bytes_per_batch(self.spark))
        )
        if num_batches == 1:
            yield spread(self._in_place(name).drop(*unused), usage)
            return
        df = self.read(name).drop(*unused)
        arrival_micros = F.unix_micros(ARRIVAL_TIME_COLUMNS[name])
        fs = RootedFileSystem(self.spark, create_temp_dir(self.spark, "replay"))
        batch_col = F.size(
            F.filter(
                F.lit(self.arrival_cuts(name, num_batches)),
                lambda bound: bound < arrival_micros,
            )
        )
        df.withColumn("stretch", batch_col).write.partitionBy("stretch").parquet(
            fs.locate("waiting")
        )
        fs.make_folder("landed")
        reader = self.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        for batch_index in range(num_batches):
            if fs.exists(f"waiting/stretch={batch_index}"):
                fs.move(f"waiting/stretch={batch_index}", f"landed/{batch_index}")
                yield spread(
                    reader.parquet(fs.locate("landed")),
                    fs.usage(f"landed/{batch_index}"),
                )

    def arrival_cuts(self, name: str, num_ranges: int) -> list[int]:
        """Return the arrival times (epoch microseconds) that split a table into ranges of roughly equal row count."""
        quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
        bounds = self.read(name).agg(
            F.percentile_approx(
                F.unix_micros(ARRIVAL_TIME_COLUMNS[name]), quantiles, 20 * num_ranges
            )
        )
        return (bounds.first()[0] or [0] * num_ranges)[:-1]

    def _in_place(self, name: str, **options: int) -> DataFrame:
        # The file stream source accepts a directory or a glob, but not a plain path to a single file.
        pattern = f"{escape_glob(self._files.root)}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )

    def _usage(self, name: str) -> DiskUsage:
        return self._files.usage(f"{name}.parquet")
