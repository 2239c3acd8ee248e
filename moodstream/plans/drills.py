"""Recovery drills: stop a job or inject a failure partway through a recording, restart it, and count its output."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.sentiment import post_count
from moodstream.functions.times import as_utc, hour_start, utc_date
from moodstream.operators.points import decode_scored_posts
from moodstream.plans.workspace import (
    START_OF_YESTERDAY,
    Workspace,
    create_recording_scorer,
)
from moodstream.sources.points import REJECTS, read_points
from moodstream.sources.recording import Recording
from moodstream.sources.store import Batch, Store
from moodstream.sources.topics import LATEST
from moodstream.streaming.runner import RunConfig
from moodstream.streaming.stages import Loader, start_enrich

_INJECTED_FAILURE_MESSAGE = "write failure staged by the recovery drill"


def enrich_resume_from_latest(
    spark: SparkSession,
    folder: str,
    first_start: datetime = START_OF_YESTERDAY - timedelta(days=1),
    stop: datetime = START_OF_YESTERDAY,
    restart: datetime = START_OF_YESTERDAY + timedelta(hours=12),
) -> DataFrame:
    """Count scored posts per hour and label after the enrich job starts from the latest offset, stops and resumes.

    Messages already in the topic at `first_start` are skipped. Those arriving between `stop` and `restart`
    are processed after the restart.
    """
    recording = Recording(spark, folder)
    workspace = Workspace(spark)
    raw_topic = workspace.topic("raw")
    scored_topic = workspace.topic("scored")
    run_config = RunConfig(workspace.run("enrich").checkpoint)
    messages = recording.spread("raw_messages")
    scorer = create_recording_scorer(recording)
    cutoffs = sorted(map(as_utc, (first_start, stop, restart)))
    after_start, after_stop, after_restart = (
        F.col("appended_at") >= F.lit(cutoff) for cutoff in cutoffs
    )
    run_filters = [
        (~after_start, after_start & ~after_stop),
        (after_stop & ~after_restart, after_restart),
    ]

    for run_index, (downtime_filter, uptime_filter) in enumerate(run_filters):
        raw_topic.publish(messages.filter(downtime_filter), Batch("down", run_index))
        query = start_enrich(
            raw_topic.read_stream(spark, run_config.checkpoint, LATEST),
            scorer,
            scored_topic,
            run_config,
        )
        try:
            raw_topic.publish(messages.filter(uptime_filter), Batch("up", run_index))
            query.processAllAvailable()
        finally:
            query.stop()
    return (
        decode_scored_posts(scored_topic.read(spark))
        .groupBy(hour_start("ts"), "polarity")
        .agg(post_count())
    )


def load_crash_recovery(
    spark: SparkSession, folder: str, batches: int = 3, failing_batch: int = 1
) -> DataFrame:
    """Count stored points and rejects per partition and date after a batch fails between write and commit."""
    workspace = Workspace(spark)
    loader = Loader(workspace.store)
    run_config = workspace.run("load")
    for batch_index, messages in enumerate(
        Recording(spark, folder).replay("scored_messages", min_batches=batches)
    ):
        if batch_index == failing_batch:
            try:
                Loader(_FailingStore(spark, workspace.path("store"))).start(
                    messages, run_config
                ).awaitTermination()
            except StreamingQueryException as exc:
                if _INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
        loader.start(messages, run_config).awaitTermination()
    loader.report()

    points = read_points(workspace.store).select(
        "msg_partition", F.col("loaded_at").alias("appended_at")
    )
    stored_df = workspace.store.read(REJECTS).unionByName(
        points, allowMissingColumns=True
    )
    return stored_df.groupBy(
        "msg_partition", utc_date("appended_at").alias("append_date")
    ).agg(
        F.count_if(F.col("error").isNull()).alias("points"),
        F.count("error").alias("rejects"),
    )


class _FailingStore(Store):
    """A store that writes data files normally but raises on commit."""

    def commit(self, add, drop=(), batch=None) -> None:
        raise OSError(_INJECTED_FAILURE_MESSAGE)
