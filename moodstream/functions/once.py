"""Helpers to evaluate an expensive expression, such as a JSON parse, only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but make downstream filters reuse the results instead of recomputing them.

    Catalyst inlines a projected expression into every filter it pushes down. It does not do so
    through a generator, so the columns are exploded from a single-element array.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(columns_struct)))
