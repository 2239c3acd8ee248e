"""Constant-time lookups in a small dictionary, for use inside array expressions where a join is not possible."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRIES_PER_BUCKET = 2


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts; `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def dictionary(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that maps a string column to its value, or null. The entries are embedded in the query plan.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps by the
    CRC32 of the key.
    """
    buckets: list[dict[str, object]] = [
        {} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = nested_literal(buckets, f"array<map<string, {value_type}>>")

    def look_up(key: Column) -> Column:
        bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
        return F.try_element_at(F.get(hash_table, bucket_index), key)

    return look_up
