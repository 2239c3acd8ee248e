"""Top-N rows per group, without shuffling an entire group to one task.

Spark applies a row-number limit both before and after the shuffle, so each task emits only its
local top N. This applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], *version_columns: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping one row with the highest version. Null is treated as a regular key value."""
    return top_per_group(
        df, key_columns, [F.desc(column) for column in version_columns], 1
    ).drop("place")
