"""Size checks to run before broadcasting, embedding a table in a query plan, or doing a large sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

MAX_BROADCAST_BYTES = 32 * 2**20

_FIELD_BYTES = 8
_SORT_ENTRY_BYTES = 48


def total_bytes() -> Column:
    """Return an aggregate of the rows' total size in bytes when serialized as JSON."""
    return F.coalesce(F.sum(_row_bytes()), F.lit(0))


def estimate_sort_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the memory needed to sort the rows, regardless of file compression."""
    row_size = F.lit(_SORT_ENTRY_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.octet_length(F.to_json(F.struct(field.name)))
    return F.zeroifnull(F.sum(row_size))


def can_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure the DataFrame and return whether it is small enough to broadcast."""
    return df.agg(total_bytes()).first()[0] <= max_bytes


def broadcast_if(is_small: bool, df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_small`; otherwise the join shuffles and splits skewed keys."""
    return F.broadcast(df) if is_small else df


def collect_if_small(
    df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> list[Row] | None:
    """Collect the DataFrame if it is within both `max_rows` and `max_bytes`, otherwise return None.

    The first pass fetches only rows within an equal share of `max_bytes`. If any is larger, the full table is measured.
    """
    within_row_budget = _row_bytes() <= max_bytes // (max_rows + 1)
    head = [
        row
        for (row,) in df.select(F.when(within_row_budget, F.struct("*"))).take(
            max_rows + 1
        )
    ]
    if len(head) > max_rows:
        return None
    if None not in head:
        return head
    return df.collect() if can_broadcast(df, max_bytes) else None


def _row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*")))
