"""Temporary topics, checkpoints and a store for running a report's jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from moodstream.operators.scoring import LexiconScorer
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.points import write_points
from moodstream.sources.recording import Recording
from moodstream.sources.scratch import create_temp_dir
from moodstream.sources.store import Store
from moodstream.sources.topics import FolderTopic
from moodstream.streaming.runner import AVAILABLE, RunConfig

# Default as-of time for reports over a recording.
NOW = datetime(2025, 5, 1, 3, tzinfo=timezone.utc)
START_OF_TODAY = datetime(2025, 5, 1, tzinfo=timezone.utc)
START_OF_YESTERDAY = datetime(2025, 4, 30, tzinfo=timezone.utc)
YESTERDAY = date(2025, 4, 30)


class Workspace:
    """Temporary storage under the shared checkpoint directory, kept until the application ends."""

    def __init__(self, spark: SparkSession):
        self._files = RootedFileSystem(spark, create_temp_dir(spark, "workspace"))
        self.store = Store(spark, self.path("store"))

    def path(self, name: str) -> str:
        return self._files.locate(name)

    def topic(self, name: str) -> FolderTopic:
        self._files.make_folder(f"topics/{name}")
        return FolderTopic(self.path(f"topics/{name}"))

    def run(self, job_name: str) -> RunConfig:
        """Return a config that processes available data and stops. Reruns resume from the job's checkpoint."""
        return RunConfig(self.path(f"checkpoints/{job_name}"), AVAILABLE)


def create_recording_scorer(recording: Recording) -> LexiconScorer:
    """Create a scorer from the recording's lexicon."""
    return LexiconScorer(recording.read("lexicon"))


def create_recording_store(recording: Recording) -> Store:
    """Create a store populated with all recorded points."""
    store = Workspace(recording.spark).store
    write_points(recording.read("post_points"), store)
    return store
