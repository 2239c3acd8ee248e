"""Read the event feed from files landed by an external collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream import schemas
from moodstream.sources.spreading import batch_limit_options

FEED_FORMATS = ("text", "parquet")

_HASH_BITS = 10


def read_feed(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_format: str = "text",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read feed events (`schemas.FEED_EVENT`) from a directory, in batch or streaming mode.

    Parquet files already have that schema. Text files contain one JSON event per line: `feed_time` is the
    event's `time_us`, and `seq` is `time_us` followed by ten bits of the line's hash, so it increases with time
    and nearly always distinguishes events in the same microsecond. An event without a valid timestamp falls
    back to its file's modification time and gets a negative `seq` derived from the hash alone.
    Streaming micro-batches are bounded in size.
    """
    if file_format not in FEED_FORMATS:
        raise ValueError(
            f"the feed's format must be one of {FEED_FORMATS}, not {file_format!r}"
        )
    reader = (
        spark.readStream.options(**batch_limit_options(spark, max_files_per_batch))
        if streaming
        else spark.read
    )
    reader = reader.option("recursiveFileLookup", True)
    if file_format == "parquet":
        return reader.schema(schemas.FEED_EVENT).parquet(path)
    lines = reader.text(path).select(
        "value",
        F.unix_micros("_metadata.file_modification_time").alias("landed_us"),
        F.json_tuple("value", "time_us", "did").alias("time_us", "did"),
    )
    time_us = F.col("time_us").try_cast("bigint")
    line_hash = F.xxhash64("value")
    valid_time_us = F.when(time_us.between(0, 2 ** (63 - _HASH_BITS) - 1), time_us)
    time_ordered_seq = F.shiftleft(valid_time_us, _HASH_BITS) + F.shiftrightunsigned(
        line_hash, 64 - _HASH_BITS
    )
    seq = F.coalesce(time_ordered_seq, -1 - F.shiftrightunsigned(line_hash, 1)).alias(
        "seq"
    )
    return lines.select(
        seq,
        F.timestamp_micros(F.coalesce(valid_time_us, "landed_us")).alias("feed_time"),
        "did",
        "value",
    )


def stable_feed_time() -> Column:
    """Return `feed_time` if it is stable across redeliveries, or null if it is a fallback value."""
    return F.when(F.col("seq") >= 0, F.col("feed_time"))
