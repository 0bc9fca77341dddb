"""A log of unkeyed messages addressed by partition and offset, backed by Parquet or Kafka."""

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from headcount.sources import files
from headcount.sources.tables import SCHEMAS, ensure_parallelism, stream_files

LOG_COLUMNS = ["offset", "partition", "timestamp", "value"]
_POSITION_COLUMNS = ["partition", "offset"]
_BATCH_MESSAGES_PER_CORE = 100_000


class MessageLog(Protocol):
    """The log interface used by jobs. Messages have the columns in ``LOG_COLUMNS``."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all messages, starting at the earliest offset."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting at the earliest offset."""

    def end_offset(self) -> int:
        """Return a starting offset for new messages that is valid in any partition."""

    def append(self, messages: DataFrame) -> None:
        """Publish a batch of messages. Raises if the write fails."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""


@dataclass(frozen=True)
class FileLog:
    """A log backed by Parquet files. Relayed messages keep the ``line_id`` of their feed line."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return ensure_parallelism(self.scan(), _POSITION_COLUMNS)

    def stream(self) -> DataFrame:
        schema = SCHEMAS["rsvp_log"]
        return stream_files(
            self.spark, self.path, schema, self.files_per_batch, _POSITION_COLUMNS
        )

    def end_offset(self) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        max_offset = self.scan().agg(F.max("offset")).first()[0]
        return 0 if max_offset is None else max_offset + 1

    def append(self, messages: DataFrame) -> None:
        if self._is_streamed_to():
            raise ValueError(
                f"{self.path} is written by a stream; its readers would miss a batch"
            )
        messages.write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        if (
            files.find_last_match(self.spark, f"{self.path}/*.parquet")
            and not self._is_streamed_to()
        ):
            raise ValueError(
                f"{self.path} is written in batches; a stream would hide its messages"
            )
        return messages.writeStream.format("parquet").option("path", self.path)

    def scan(self) -> DataFrame:
        """Read messages without repartitioning, for queries that do little or no decoding."""
        return self.spark.read.schema(f"{SCHEMAS['rsvp_log']}, line_id bigint").parquet(
            self.path
        )

    def _is_streamed_to(self) -> bool:
        """Check for a file sink's metadata log, which limits readers to the files it lists."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the cluster.

    Kafka assigns partitions and offsets, and Spark's Kafka sink provides at-least-once delivery.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream the topic. Micro-batch size scales with core count unless set in ``options``."""
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self._subscribe(
            self.spark.readStream, maxOffsetsPerTrigger=str(max_offsets)
        )

    def end_offset(self) -> int:
        return 0

    def append(self, messages: DataFrame) -> None:
        self._connect(messages.select("value").write, topic=self.topic).mode(
            "append"
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._connect(messages.select("value").writeStream, topic=self.topic)

    def _subscribe(self, reader, **defaults: str) -> DataFrame:
        reader = self._connect(
            reader, subscribe=self.topic, startingOffsets="earliest", **defaults
        )
        return reader.load().select(*LOG_COLUMNS)

    def _connect(self, builder, **defaults: str):
        options = {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
        return builder.format(self.connector).options(**options)


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open the log at a Hadoop path or at ``kafka://host:port/topic?option=value``."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FileLog(spark, location)
    return KafkaLog(spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
