"""Append-only tables written by a single stream. Spark's file sink commits them, so they need no store version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from moodstream.sources.files import RootedFileSystem, escape_glob


@dataclass(frozen=True)
class StreamedTable:
    """A Parquet directory whose committed files are tracked in the file sink's metadata log."""

    spark: SparkSession
    path: str
    schema: str

    def has_batches(self) -> bool:
        return bool(
            RootedFileSystem(self.spark, self.path).glob("_spark_metadata/[0-9]*")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(escape_glob(self.path))

    def writer(self, df: DataFrame) -> DataStreamWriter:
        columns = StructType.fromDDL(self.schema).names
        return (
            df.select(*columns).writeStream.format("parquet").option("path", self.path)
        )
