"""Size input to the available cores: repartition small inputs for parallelism and micro-batch large ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from moodstream.sources.files import DiskUsage

# Spark's defaults for the per-file open cost and the minimum and maximum split size.
_FILE_OPEN_COST_BYTES = _SMALLEST_SPLIT = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20

# Minimum amount of compressed text for which parsing or scoring justifies the overhead of a task.
_MIN_TASK_BYTES = 128 * 2**10

# Input bytes per core in one micro-batch of a file stream.
BATCH_BYTES_PER_CORE = 256 * 2**20


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch in bytes."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def batch_limit_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, int]:
    """Return the option that limits a file stream's micro-batch size. Excess files are deferred to later batches."""
    return (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes_per_batch(spark)}
    )


def spread(df: DataFrame, usage: DiskUsage) -> DataFrame:
    """Repartition a DataFrame if its input splits would leave at least half of the cores idle.

    Larger inputs are returned unchanged, so this never shuffles more than 64 MB per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = min(
        max(
            (usage.size + usage.files * _FILE_OPEN_COST_BYTES) / cores, _SMALLEST_SPLIT
        ),
        _MAX_SPLIT_BYTES,
    )
    num_tasks = min(cores, usage.size // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks >= 2 * max(math.ceil(usage.size / split_bytes), 1)
        else df
    )
