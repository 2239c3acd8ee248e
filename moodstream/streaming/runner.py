"""Start streaming queries with a sink, output mode, trigger and checkpoint."""

from __future__ import annotations

import logging
import signal
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.times import Duration, to_interval_string
from moodstream.schemas import ALLOWED_LATENESS
from moodstream.session import default_settings, is_local
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.store import Batch
from moodstream.sources.streamed import StreamedTable
from moodstream.sources.topics import Target

log = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, Batch], None]

AVAILABLE = "available"

# A query copies the session configuration at startup, so these only need to be set while it starts.
_STREAM_DEFAULTS = {
    # Keep state on disk instead of the heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger for a streaming job.

    `trigger` is None for back-to-back micro-batches, a duration for a fixed interval, or `AVAILABLE` to
    process all available data and stop. Restarting with the same checkpoint resumes the job.
    """

    checkpoint: str
    trigger: Duration | None = None


def with_watermark(
    stream: DataFrame, column: str = "ts", delay: Duration = ALLOWED_LATENESS
) -> DataFrame:
    """Set the event-time column and allowed lateness. Only downstream stateful operators drop late rows."""
    return stream.withWatermark(column, to_interval_string(delay))


def start(
    stream: DataFrame,
    sink: Target | StreamedTable | BatchSink,
    run: RunConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start writing a stream to a topic, the console, a table or a `foreachBatch` callback.

    `mode` is `append` to write each new row once, `update` to write the aggregate rows that changed,
    or `complete` to write the full aggregate after every batch.
    """
    if callable(sink):
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: sink(df, Batch.of(df, batch_id))
        )
    else:
        writer = sink.writer(stream)
    writer = writer.outputMode(mode).option("checkpointLocation", str(run.checkpoint))
    if run.trigger == AVAILABLE:
        writer = writer.trigger(availableNow=True)
    elif run.trigger is not None:
        writer = writer.trigger(processingTime=to_interval_string(run.trigger))
    with default_settings(
        stream.sparkSession, _default_stream_settings(stream.sparkSession, run)
    ):
        return writer.start()


def start_with_transform(
    transform: Callable[[DataFrame], DataFrame],
    row_wise: bool,
    stream: DataFrame,
    sink: Target | BatchSink,
    run: RunConfig,
) -> StreamingQuery:
    """Start writing `transform(stream)` to a sink. A transform that is not `row_wise` is applied per micro-batch."""
    if row_wise:
        return start(transform(stream), sink, run)
    write_batch = sink if callable(sink) else sink.publish
    return start(stream, lambda df, batch: write_batch(transform(df), batch), run)


def run_until_stopped(query: StreamingQuery) -> None:
    """Await termination, logging progress and raising query errors. SIGINT or SIGTERM stops the query after a batch."""
    stop_requested = threading.Event()
    last_logged_id = -1
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        while not query.awaitTermination(1):
            last_logged_id = _report_progress(query, last_logged_id)
            if stop_requested.is_set():
                _stop_after_batch(query)
        _report_progress(query, last_logged_id)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _stop_after_batch(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_batch_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == initial_batch_id:
        time.sleep(0.02)
    query.stop()


def _report_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log observed metrics and watermark drops for batches after `last_logged_id`. Return the last batch ID logged."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= last_logged_id:
        return last_logged_id
    for progress in (
        [last_progress]
        if last_progress.batchId == last_logged_id + 1
        else query.recentProgress
    ):
        # An idle stream also reports progress, using the ID of the next batch.
        if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
            last_logged_id = progress.batchId
            for name, metrics in progress.observedMetrics.items():
                log.info("Batch %d, %s: %s", last_logged_id, name, metrics.asDict())
            if dropped := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "Batch %d dropped %d row groups behind the watermark; raise the delay",
                    last_logged_id,
                    dropped,
                )
    return last_logged_id


def _default_stream_settings(spark: SparkSession, run: RunConfig) -> dict[str, str]:
    defaults = dict(_STREAM_DEFAULTS)
    if RootedFileSystem(spark, run.checkpoint).is_local():
        defaults |= _LOCAL_DISK_DEFAULTS
    if is_local(spark):
        # Spark never coalesces a stateful stream's shuffle partitions, and the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
