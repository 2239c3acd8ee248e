"""Alerts for incoming points that match a saved search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.search import SavedSearches
from moodstream.sources.store import Batch, Store, Table
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.sinks import idempotent_sink

ALERTS = Table(
    "alerts",
    "search_id BIGINT, point_id BIGINT, point_time TIMESTAMP, polarity_val DOUBLE",
    sort_by=("search_id",),
)


def start_alerts(
    points: DataFrame, searches: SavedSearches, store: Store, config: RunConfig
) -> StreamingQuery:
    """Start a query that appends a row to `ALERTS` for each matching point and search, including late data."""

    def write_alerts(batch_df: DataFrame, batch: Batch) -> None:
        store.append(ALERTS, searches.matches(batch_df), batch)

    searchable_df = points.select(
        "point_id", "point_time", "polarity_cat", "polarity_val", "text"
    )
    return start(searchable_df, idempotent_sink(store, write_alerts, ALERTS), config)
