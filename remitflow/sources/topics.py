"""File-backed and Kafka-backed topics of CSV lines. Both produce messages with ``schemas.MESSAGE_SCHEMA``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.schemas import MESSAGE_SCHEMA, MESSAGE_ID
from remitflow.sources.few_files import repartition_if_few_files
from remitflow.sources.filesystem import FileSystem, NumberedEntries, unique_name

DEFAULT_TOPIC = "payments"
CORRECTIONS_TOPIC = "corrections"
INGESTED_TOPICS = f"{DEFAULT_TOPIC},{CORRECTIONS_TOPIC}"
# Approximate on-disk bytes per cluster core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 << 20
OFFSETS_PER_PUBLICATION = 1 << 40


def parse_topic_names(text: str) -> list[str]:
    """Parse a comma-separated list of topics into sorted, distinct names."""
    topic_names = sorted({name.strip() for name in text.split(",")} - {""})
    if not topic_names:
        raise ValueError("name at least one topic")
    return topic_names


class Topics(Protocol):
    spark: SparkSession

    def address(self) -> str:
        """Return the canonical address of the topics."""

    def publish(self, lines: DataFrame, topic: str) -> None:
        """Publish each line (file_id, line_no, line_text) as one message with a null key."""

    def subscribe(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics (all by default) from the earliest offset."""


@dataclass
class FolderTopics:
    """Topics backed by Parquet files. ``files_per_batch`` rate-limits streaming reads."""

    spark: SparkSession
    location: str
    files_per_batch: int | None = None

    def create(self) -> "FolderTopics":
        """Create the folder so streams can subscribe before the first message is published."""
        FileSystem(self.spark, self.location).make_folder(self.location)
        return self

    def address(self) -> str:
        return FileSystem(self.spark, self.location).qualified(self.location)

    def publish(self, lines: DataFrame, topic: str) -> None:
        """Publish lines, mapping files to partitions and line numbers to offsets to keep order without a shuffle."""
        sequence_number = self._publications().last() + 1
        messages = lines.select(
            F.lit(topic).alias("topic"),
            F.col("file_id").alias("partition_id"),
            (F.col("line_no") + sequence_number * OFFSETS_PER_PUBLICATION).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("published_at"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("line_text").alias("msg_value"),
        )
        self._store(messages, sequence_number)

    def restore(self, messages: DataFrame) -> None:
        """Append archived messages, preserving their partitions, offsets and timestamps."""
        self._store(
            messages.select(*MESSAGE_SCHEMA.names), self._publications().last() + 1
        )

    def read(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        """Batch-read every message published so far to the given topics (all by default)."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return self._only(reader.parquet(self.location), topic_names)

    def subscribe(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader.option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism,
            )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        return self._only(
            reader.option("maxFileAge", "36500d").parquet(self.location), topic_names
        )

    def _only(
        self, messages: DataFrame, topic_names: Sequence[str] | None
    ) -> DataFrame:
        filtered = (
            messages.filter(F.col("topic").isin(*topic_names))
            if topic_names
            else messages
        )
        return repartition_if_few_files(filtered, self.location, *MESSAGE_ID)

    def _publications(self) -> NumberedEntries:
        return NumberedEntries(FileSystem(self.spark, self.location), self.location)

    def _store(self, messages: DataFrame, sequence_number: int) -> None:
        # Readers ignore underscore-prefixed paths, so staging the files there makes publishing atomic.
        staging_path = f"{self.location}/{unique_name('_draft')}"
        messages.write.parquet(staging_path)
        if not FileSystem(self.spark, self.location).claim(
            staging_path, self._publications().path(sequence_number)
        ):
            raise RuntimeError(
                f"another publisher wrote to {self.location} meanwhile; publish again"
            )


@dataclass
class KafkaTopics:
    """Topics backed by Kafka. Requires Spark's Kafka connector; ``options`` are passed to its reader and writer."""

    spark: SparkSession
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def address(self) -> str:
        return ",".join(sorted(broker.strip() for broker in self.brokers.split(",")))

    def publish(self, lines: DataFrame, topic: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": topic,
            **self.options,
        }
        lines.select(F.col("line_text").alias("value")).write.format("kafka").options(
            **options
        ).save()

    def subscribe(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        return self.as_messages(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(topic_names))
            .load()
        )

    def read_options(self, topic_names: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topic_names)}
            if topic_names
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            "startingOffsets": "earliest",
            "kafkaConsumer.pollTimeoutMs": "5000",
            **subscription,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Rename and cast the Kafka connector's columns to match ``schemas.MESSAGE_SCHEMA``."""
        return records.select(
            "topic",
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("published_at"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )
