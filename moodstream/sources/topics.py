"""Message topics that connect pipeline stages, backed by Kafka or a directory.

All topics read and write `schemas.MESSAGE` rows, so jobs are independent of the backend.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

import pyspark
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from moodstream import schemas
from moodstream.sources.files import RootedFileSystem
from moodstream.sources.spreading import batch_limit_options, spread
from moodstream.sources.store import Batch

EARLIEST, LATEST = STARTING_OFFSETS = ("earliest", "latest")

# Kafka offsets are only unique within a partition, so message ids encode the partition in their low bits.
_PARTITION_BITS = 16

KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
MAX_KAFKA_MESSAGES = 1_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the `KAFKA_PACKAGE` Spark connector.

    `client` holds additional Kafka client settings, such as `security.protocol`.
    """

    servers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict)

    def read_stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: str = EARLIEST,
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream messages, at most `max_per_batch` per batch. Spark stores the starting offsets in `checkpoint`."""
        options = self.read_options(starting_offsets, max_per_batch)
        return self.to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self._connection)
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self._connection
        ).save()

    def publish_routed(self, messages: DataFrame, route_col: str, batch: Batch) -> None:
        """Publish each message to the topic `<name>-<route_col value>`."""
        self.to_records(messages, route_col).write.format("kafka").options(
            **self._connection
        ).save()

    def read_options(
        self, starting_offsets: str, max_per_batch: int | None
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        limit = {"maxOffsetsPerTrigger": str(max_per_batch or MAX_KAFKA_MESSAGES)}
        return {
            **self._connection,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **limit,
        }

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""
        return records.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("appended_at"),
            F.col("key").alias("msg_key"),
            "value",
        )

    def to_records(
        self, messages: DataFrame, route_col: str | None = None
    ) -> DataFrame:
        """Convert messages to unkeyed records for Spark's Kafka sink."""
        suffix = [F.col(route_col).cast("string")] if route_col else []
        return messages.select(
            F.concat_ws("-", F.lit(self.name), *suffix).alias("topic"), "value"
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {
            f"kafka.{key}": value
            for key, value in {"bootstrap.servers": self.servers, **self.client}.items()
        }


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic stored as Parquet files, with exactly-once publishing.

    Messages retain their upstream id and arrival time.
    """

    path: str

    def read(self, spark: SparkSession, route_col: str | None = None) -> DataFrame:
        """Read all published messages across all routes. `route_col` is the integer column they were routed by."""
        schema = (
            f"{schemas.MESSAGE}, {route_col} BIGINT" if route_col else schemas.MESSAGE
        )
        return spread(
            self._load(spark.read.schema(schema)),
            RootedFileSystem(spark, self.path).usage(),
        )

    def read_stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: str = EARLIEST,
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream messages in micro-batches limited by size or, if given, to `max_per_batch` files.

        `latest` skips the files that existed when the job first started, without reading them.
        The starting position is stored in `checkpoint`, so it is stable across restarts.
        """
        if starting_offsets not in STARTING_OFFSETS:
            raise ValueError(
                f"a folder starts at one of {STARTING_OFFSETS}, not {starting_offsets!r}"
            )
        reader = spark.readStream.schema(schemas.MESSAGE).options(
            **batch_limit_options(spark, max_per_batch)
        )
        # The consumer may start before the producer has created the directory.
        RootedFileSystem(spark, self.path).make_folder()
        messages = self._load(reader)
        start_micros = self._starting_position(spark, checkpoint, starting_offsets)
        return (
            messages.filter(_file_modification_micros() > start_micros)
            if start_micros
            else messages
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that delegates to `publish`, so a job can switch between the two on restart."""
        return messages.writeStream.foreachBatch(
            lambda df, batch_id: self.publish(df, Batch.of(df, batch_id))
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish a batch of messages atomically. Republishing the same batch is a no-op."""
        fs = RootedFileSystem(messages.sparkSession, self.path)
        if fs.exists("_spark_metadata"):
            raise ValueError(
                f"readers of {self.path} follow the log of a file sink and would miss these messages"
            )
        with fs.draft() as staging_path:
            messages.write.parquet(fs.locate(staging_path))
            fs.move(staging_path, _batch_name(batch))

    def publish_routed(self, messages: DataFrame, route_col: str, batch: Batch) -> None:
        """Publish each message to the topic `<path>/<route_col value>`.

        Range partitioning by route and id writes one file per low-volume route and splits hot routes across tasks.
        """
        fs = RootedFileSystem(messages.sparkSession, self.path)
        repartitioned_df = messages.withColumn(
            "route", F.col(route_col)
        ).repartitionByRange("route", "message_id")
        with fs.draft() as staging_path:
            repartitioned_df.write.partitionBy("route").parquet(fs.locate(staging_path))
            for route_dir in fs.glob(f"{staging_path}/route=*"):
                topic = route_dir.path.partition("=")[2]
                fs.make_folder(topic)
                fs.move(route_dir.path, f"{topic}/{_batch_name(batch)}")

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def _starting_position(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str
    ) -> int:
        fs = RootedFileSystem(spark, checkpoint)
        filename = "starting-position"
        if not fs.exists(filename):
            backlog = self._load(spark.read.schema(schemas.MESSAGE))
            max_mtime = (
                backlog.agg(F.max(_file_modification_micros())).first()[0]
                if starting_offsets == LATEST
                else 0
            )
            fs.create_text(filename, str(max_mtime or 0))
        return int(fs.read_text(filename))


@dataclass(frozen=True)
class Console:
    """Prints the first `rows` messages of each batch instead of publishing them."""

    rows: int = 20

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _decode_values(messages)
            .writeStream.format("console")
            .options(numRows=self.rows, truncate=False)
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        _decode_values(messages).show(self.rows, truncate=False)

    def publish_routed(self, messages: DataFrame, route_col: str, batch: Batch) -> None:
        _decode_values(messages, route_col).show(self.rows, truncate=False)


Topic = KafkaTopic | FolderTopic
Target = Topic | Console


def open_topic(address: str) -> Topic:
    """Parse `kafka://host:port[,host:port]/name[?setting=value&...]` as a Kafka topic, or a path as a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    location, _, query_string = address.partition("?")
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"{location!r} is not of the form kafka://host:port/topic")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def _batch_name(batch: Batch) -> str:
    return f"batch-{batch.stream}-{batch.number:010d}"


def _file_modification_micros() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _decode_values(messages: DataFrame, *extra_cols: str) -> DataFrame:
    return messages.select(*extra_cols, F.col("value").cast("string"))
