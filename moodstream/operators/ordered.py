"""Trailing and running aggregates over a global ordering, without moving all rows to a single partition.

Rows are split into ordered blocks that are processed in parallel. A series has one row per numbered time
`slot`, so fixed slot ranges give blocks of bounded size; other data is range-partitioned by its distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.sources.scratch import checkpoint_df

SLOTS_PER_BLOCK = 4_096


def with_trailing_sums(
    series: DataFrame,
    max_lag: int,
    min_lag: int,
    prefix: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<prefix>_<column>`: the column's sum from `max_lag` to `min_lag` slots back, defaulting to 0.

    Rows near the end of a block are replicated into the next block, whose first window frames include them.
    """
    block_size = max(SLOTS_PER_BLOCK, max_lag)
    source_block = F.floor(F.col("slot") / block_size)
    last_block = F.floor((F.col("slot") + max_lag) / block_size)
    window = (
        Window.partitionBy(*by, "block")
        .orderBy("slot")
        .rangeBetween(-max_lag, -min_lag)
    )
    sums = {
        f"{prefix}_{name}": F.coalesce(F.sum(name).over(window), F.lit(0))
        for name in columns
    }
    replicated = series.withColumn(
        "block", F.explode(F.sequence(source_block, last_block))
    )
    return (
        replicated.withColumns(sums)
        .filter(F.col("block") == source_block)
        .drop("block")
    )


def with_range_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by `order_cols` into numbered blocks of roughly equal size, even for skewed values.

    Range boundaries are resampled on each evaluation, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        "block", F.spark_partition_id()
    )


@dataclass(frozen=True)
class OrderedBlocks:
    """Checkpointed rows with a `block` number that is non-decreasing when sorted by `order`."""

    rows: DataFrame
    order: Sequence[str]

    @classmethod
    def of_series(cls, series: DataFrame) -> OrderedBlocks:
        return cls(
            checkpoint_df(
                series.withColumn("block", F.floor(F.col("slot") / SLOTS_PER_BLOCK))
            ),
            ["slot"],
        )

    @classmethod
    def of_rows(cls, df: DataFrame, *order_cols: str) -> OrderedBlocks:
        return cls(checkpoint_df(with_range_blocks(df, *order_cols)), order_cols)

    def with_max_before(self, **exprs: Column) -> DataFrame:
        """Add the running maximum of each expression over all preceding rows, or null if there are none."""
        return self._with_running(F.max, F.greatest, exprs)

    def with_sum_before(self, **exprs: Column) -> DataFrame:
        """Add the running sum of each expression over all preceding rows, or 0 if there are none."""
        return self._with_running(
            F.sum,
            lambda offset, local_sum: F.zeroifnull(offset) + F.zeroifnull(local_sum),
            exprs,
        )

    def _with_running(
        self, aggregate: Callable, combine: Callable, exprs: dict[str, Column]
    ) -> DataFrame:
        # The unpartitioned window only processes one summary row per block.
        preceding_blocks = Window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_rows = (
            Window.partitionBy("block")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_aggs = self.rows.groupBy("block").agg(
            *(aggregate(expr).alias(name) for name, expr in exprs.items())
        )
        prefix_aggs = block_aggs.select(
            "block",
            *(aggregate(name).over(preceding_blocks).alias(name) for name in exprs),
        )
        running_cols = {
            name: combine(F.col(name), aggregate(expr).over(preceding_rows))
            for name, expr in exprs.items()
        }
        return (
            self.rows.join(prefix_aggs, "block").withColumns(running_cols).drop("block")
        )
