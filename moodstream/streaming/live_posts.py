"""Track the current state of keyword posts, including the updates and deletes that plain ingest ignores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.once import with_columns_once
from moodstream.functions.ranking import latest_per_key
from moodstream.functions.sizing import broadcast_if, can_broadcast
from moodstream.operators import feed
from moodstream.schemas import KEYWORD, LANGUAGE
from moodstream.sources.store import Batch, Store, Table
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.sinks import idempotent_sink

# The latest change for each post. Deleted or non-matching posts are stored as tombstones with
# null text, so an older event arriving out of order cannot restore them.
POST_STATES = Table(
    "post_states",
    "did STRING, rkey STRING, seq BIGINT, operation STRING, text STRING, created_at STRING",
    sort_by=("did", "rkey"),
    key=("did", "rkey"),
    version="seq",
)


def start_live_posts(
    events: DataFrame,
    store: Store,
    run: RunConfig,
    keyword: str = KEYWORD,
    lang: str = LANGUAGE,
) -> StreamingQuery:
    """Apply post inserts, updates and deletes. The highest `seq` takes precedence, regardless of arrival order.

    Each batch writes only its own changes, so its cost is independent of the table size.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_changes = latest_per_key(batch_df, POST_STATES.key, POST_STATES.version)
        store.commit(
            store.write(POST_STATES, latest_changes, rebalance=False), batch=batch
        )

    is_live = (F.col("operation") != "delete") & feed.is_keyword_post(keyword, lang)
    changes = with_columns_once(feed.extract_post_changes(events), exists=is_live)
    states = changes.withColumns(
        {name: F.when(F.col("exists"), F.col(name)) for name in ("text", "created_at")}
    )
    return start(
        states.select(*POST_STATES.columns),
        idempotent_sink(store, process_batch, POST_STATES),
        run,
    )


def read_live_posts(store: Store) -> DataFrame:
    """Return the latest version of each keyword post, excluding tombstones.

    Most posts never matched the keyword, so their rows are filtered out before ranking.
    """
    snapshot = store.snapshot()
    has_text = F.col("text").isNotNull()
    candidate_keys = (
        snapshot.read(replace(POST_STATES, key=()))
        .filter(has_text)
        .select(*POST_STATES.key)
    )
    return snapshot.look_up(
        POST_STATES, broadcast_if(can_broadcast(candidate_keys), candidate_keys)
    ).filter(has_text)
