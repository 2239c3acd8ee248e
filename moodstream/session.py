"""SparkSession creation and the configuration that the jobs depend on."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Returned DataFrames are evaluated lazily, so these must stay set on the session.
SESSION_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Additional defaults for sessions created for the jobs.
_APPLICATION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Prevent long-running streams from accumulating each micro-batch's DataFrame checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For compute-heavy steps on small inputs: keep a shuffle partition per core, however small the shuffle is.
MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def build_session(
    app_name: str = "moodstream", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Open a session for the jobs. The master, resources and `spark.checkpoint.dir` come from `spark-submit`.

    Without `spark-submit`, the session is a local one and has no web UI.
    """
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    settings = (
        _APPLICATION_DEFAULTS
        | ({} if is_spark_submit else {"spark.ui.enabled": "false"})
        | dict(conf or {})
    )
    return apply_session_defaults(
        SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SESSION_DEFAULTS` to an existing session without overriding values that are already set."""
    for key in _get_unset_keys(spark, SESSION_DEFAULTS):
        spark.conf.set(key, SESSION_DEFAULTS[key])
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of the block without overriding values that are already set."""
    unset_keys = _get_unset_keys(spark, defaults)
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session has a local master, with all executors on one machine."""
    return spark.sparkContext.master.startswith("local")


def _get_unset_keys(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    return [key for key in defaults if spark.conf.get(key, None) is None]
