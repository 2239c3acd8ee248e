"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from moodstream.session import is_local
from moodstream.sources.files import RootedFileSystem


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder below `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or RootedFileSystem(spark, tempfile.gettempdir()).make_temporary_folder(
                "moodstream"
            )
        )
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted on application exit."""
    return RootedFileSystem(spark, get_shared_dir(spark)).make_temporary_folder(prefix)


def written(rows: DataFrame, **options: str | int) -> DataFrame:
    """Materialize a DataFrame to Parquet so that downstream joins are planned with accurate size statistics."""
    return _materialize_to_parquet(
        f"{create_temp_dir(rows.sparkSession, 'table')}/rows", rows, options
    )


@contextmanager
def staged(rows: DataFrame, **options: str | int) -> Iterator[DataFrame]:
    """Materialize a large DataFrame like `written`, but delete the files when the context exits."""
    fs = RootedFileSystem(rows.sparkSession, get_shared_dir(rows.sparkSession))
    with fs.draft() as staging_path:
        yield _materialize_to_parquet(fs.locate(f"{staging_path}/rows"), rows, options)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Cheaper than `written` for narrow or aggregated data."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Apply `checkpoint_df` and return the result along with the values of the given global aggregates."""
    rows = checkpoint_df(rows)
    return (
        rows,
        rows.agg(*(column.alias(name) for name, column in aggregates.items()))
        .first()
        .asDict(),
    )


def _materialize_to_parquet(path: str, rows: DataFrame, options: dict) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
