"""Balance sorted writes across tasks by in-memory size, which compressed size does not reflect."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.lookup import dictionary
from moodstream.functions.sizing import estimate_sort_bytes
from moodstream.sources.store import Table


def estimate_partition_sizes(df: DataFrame, table: Table) -> dict[str, int]:
    """Return `estimate_sort_bytes` for each table partition, keyed by its slash-separated partition values."""
    return defaultdict(
        int,
        df.groupBy(_partition_name(table))
        .agg(estimate_sort_bytes(df.schema))
        .collect(),
    )


def repartition_by_file(
    df: DataFrame,
    table: Table,
    file_counts: dict[str, int],
    partition_sizes: dict[str, int],
    max_sort_bytes: int,
) -> DataFrame:
    """Split partitions into `file_counts` files and assign those to tasks round-robin, largest in memory first.

    A task sorts all of its rows at once. Unlike hash partitioning, this never assigns a task two files
    that each exceed half of `max_sort_bytes`.
    """
    partition_names = sorted(
        file_counts,
        key=lambda name: partition_sizes[name] / file_counts[name],
        reverse=True,
    )
    offsets = dict(
        zip(
            partition_names,
            accumulate((file_counts[name] for name in partition_names), initial=0),
        )
    )
    partition = _partition_name(table)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    bucket = F.pmod(
        F.xxhash64(*df.columns), dictionary(file_counts, "int")(partition)
    ).cast("int")
    num_tasks = max(
        math.ceil(
            2 * sum(partition_sizes[name] for name in partition_names) / max_sort_bytes
        ),
        num_cores,
    )
    return df.repartitionById(
        min(num_tasks, sum(file_counts.values())),
        dictionary(offsets, "int")(partition) + bucket,
    )


def _partition_name(table: Table) -> Column:
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in table.partition_by
    )
    return F.concat_ws("/", *values)
