import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from moodstream.operators.scoring import LexiconScorer
from moodstream.schemas import LEXICON
from moodstream.session import build_session
from moodstream.sources.store import Store
from moodstream.streaming.runner import AVAILABLE, RunConfig
from tests.awkward import write_edge_case_recording
from tests.building import LEXICON_ROWS, make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recordings():
    """Return the folder containing one recording per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small recording with edge-case rows, ties and hot keys, and return its folder."""
    return write_edge_case_recording(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def lexicon(spark):
    return make_df(spark, LEXICON, LEXICON_ROWS)


@pytest.fixture(scope="session")
def scorer(lexicon):
    return LexiconScorer(lexicon)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def run(tmp_path):
    return RunConfig(str(tmp_path / "checkpoint"), AVAILABLE)


@pytest.fixture
def crash_after_commit(store, monkeypatch):
    """Return a function that runs a job and crashes it after the store commit but before the checkpoint commit."""
    original_commit = store.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("crashed")

    def run_until_crash(start_job):
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patcher.setattr(store, "commit", commit_and_fail)
            start_job().awaitTermination()

    return run_until_crash


@pytest.fixture
def executor_losses(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks after every checkpoint.

    Returns a list that accumulates the checkpointed DataFrames.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpoints = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    return checkpoints


@pytest.fixture
def printed(spark, capsys):
    """Yield a function that returns captured stdout from Python and Spark's console sink, which runs in the JVM."""
    io = spark._jvm.java.io
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    buffer = io.ByteArrayOutputStream()
    original_stdout = console.out()
    console.setOutDirect(io.PrintStream(buffer, True))
    yield lambda: capsys.readouterr().out + buffer.toString()
    console.setOutDirect(original_stdout)
