"""Process a topic's backlog in batches limited by message count.

A file stream reads whole files, and a file can hold any number of messages. Incoming messages are therefore first
staged in the store, unparsed, as numbered batches. The commit that loads a batch also removes it from the pending
table, so the remaining batches track the job's progress.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.ordered import OrderedBlocks
from moodstream.operators.points import validate_messages
from moodstream.schemas import MESSAGE
from moodstream.sources.spreading import spread
from moodstream.sources.store import Batch, Table, total_usage
from moodstream.streaming.runner import RunConfig, start
from moodstream.streaming.stages import Loader

log = logging.getLogger(__name__)

MAX_MESSAGES = 1_000_000

PENDING_MESSAGES = Table(
    "waiting_messages",
    f"{MESSAGE}, still_waiting BIGINT, batch_no BIGINT",
    partition_by=("batch_no",),
)

# Audit log: each message's batch, whether it was accepted as a point, and the backlog remaining after that batch.
LEDGER = Table(
    "load_ledger",
    "message_id BIGINT, msg_partition INT, accepted BOOLEAN, batch_no BIGINT, still_waiting BIGINT",
    sort_by=("message_id",),
)


def start_backlog_load(
    messages: DataFrame,
    loader: Loader,
    config: RunConfig,
    max_messages: int = MAX_MESSAGES,
) -> StreamingQuery:
    """Load scored messages in ascending id order, `max_messages` per batch, and record each in `LEDGER`."""
    if max_messages < 1:
        raise ValueError("a batch must take at least one message")
    store = loader.store

    def drain_backlog(batch_df: DataFrame, batch: Batch) -> None:
        if not store.has(batch):
            last_batch_no = (
                store.read(LEDGER).agg(F.zeroifnull(F.max("batch_no"))).first()[0]
            )
            store.append(
                PENDING_MESSAGES,
                _assign_batches(batch_df, max_messages, last_batch_no),
                batch,
            )
        for folder in sorted(
            store.folders(PENDING_MESSAGES), key=lambda folder: int(*folder.partition)
        ):
            pending_df = store.read(PENDING_MESSAGES, [folder])
            checked = validate_messages(
                spread(pending_df, total_usage([folder])), loader.measurement
            )
            loader.commit(checked, None, [(LEDGER, _ledger_rows)], drop=[folder])
            counts = (
                loader.processed,
                loader.failed,
                *pending_df.select("still_waiting").first(),
            )
            log.info(
                "After batch %s: processed %d, failed %d, still waiting %d",
                *folder.partition,
                *counts,
            )

    return start(messages, drain_backlog, config)


def _assign_batches(
    messages: DataFrame, max_messages: int, last_batch_no: int
) -> DataFrame:
    blocks = OrderedBlocks.of_rows(messages, "message_id", "msg_partition")
    relative_batch_no = F.expr(f"earlier DIV {max_messages}") + 1
    remaining_count = F.greatest(
        blocks.rows.count() - relative_batch_no * max_messages, F.lit(0)
    )
    numbered_df = blocks.with_sum_before(earlier=F.lit(1))
    return numbered_df.withColumns(
        {
            "batch_no": relative_batch_no + last_batch_no,
            "still_waiting": remaining_count,
        }
    )


def _ledger_rows(checked: DataFrame) -> DataFrame:
    return checked.withColumn("accepted", F.col("error").isNull())
