"""Sinks that write each micro-batch to the store exactly once, even when it is replayed after a restart."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.upkeep import compact
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.store import Batch, ConcurrentModificationError, Store, Table
from moodstream.streaming.runner import BatchSink, RunConfig, start

COMPACT_EVERY = 50


def idempotent_sink(
    store: Store, write_batch: BatchSink, *tables_to_compact: Table
) -> BatchSink:
    """Wrap `write_batch` to skip batches that are already committed. It must pass its batch to the commit.

    Small files in `tables_to_compact` are compacted every `COMPACT_EVERY` batches.
    """

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        if store.has(batch):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(batch_df, batch)
        if (batch.number + 1) % COMPACT_EVERY == 0:
            for table in tables_to_compact:
                with suppress(ConcurrentModificationError):
                    compact(store, table)

    return sink


def start_appending(
    stream: DataFrame, store: Store, table: Table, run: RunConfig
) -> StreamingQuery:
    """Start a query that appends each batch to a `streamed` table."""
    target = store.streamed(table)
    # The file sink identifies batches by ID alone, so it would skip the first batches of a new checkpoint.
    if target.has_batches() and not RootedFileSystem(
        store.spark, run.checkpoint
    ).exists("offsets"):
        raise ValueError(
            f"{target.path} was written under another checkpoint than {run.checkpoint}"
        )
    return start(stream, target, run)


def overwrite_sink(store: Store, table: Table) -> BatchSink:
    """Return a sink for complete mode that overwrites the table with each batch."""
    return idempotent_sink(store, lambda df, batch: store.replace(table, df, batch))


def upsert_sink(store: Store, table: Table) -> BatchSink:
    """Return a sink for update mode that upserts the changed rows by key."""
    return idempotent_sink(
        store, lambda df, batch: upsert(store, table, df, batch), table
    )


def upsert(store: Store, table: Table, df: DataFrame, batch: Batch) -> None:
    """Upsert rows into a keyed table by appending them with the next version number."""
    store.append(
        table,
        df.withColumn(table.version, F.lit(store.next_version()).cast("bigint")),
        batch,
    )
