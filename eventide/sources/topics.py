"""Topic sources and sinks: Kafka, or folders of envelope files offline.

A topic is either a Kafka topic (`KafkaTopic`) or a folder of Parquet files
holding the message envelope (`FileTopic`), so the same jobs run against a
broker in production and against files in tests and backfills.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.schemas import ENVELOPE


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; `options` pass through as `kafka.*` settings."""

    servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def kafka_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, **{f"kafka.{k}": v for k, v in self.options.items()}}


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet envelope files under `path`.

    `path` may be one file or a folder of files. Written messages land in
    `batch_id=<n>` sub-folders, one per micro-batch.
    """

    path: str


Topic = KafkaTopic | FileTopic


def _stream_path(path: str) -> str:
    """A glob that matches `path` itself, whether a file or a folder.

    The file stream source only lists folders or globs; a glob also lets a
    table that is a single file be streamed.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_topic(spark: SparkSession, topic: Topic, min_partitions: int | None = None) -> DataFrame:
    """All messages of a topic as a batch DataFrame (envelope columns).

    `min_partitions` (Kafka) splits large topic partitions into several
    read tasks, so a hot partition does not become one long task.
    """
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.read.format("kafka")
            .options(**topic.kafka_options())
            .option("subscribe", topic.topic)
            .option("startingOffsets", "earliest")
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    return spark.read.schema(ENVELOPE).parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting: str = "latest",
    fail_on_loss: bool = False,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream.

    Kafka starts at `starting` (the pipeline's default is the latest offsets)
    and tolerates lost offsets unless `fail_on_loss`. A file topic is read
    from its first file; `max_per_trigger` caps offsets (Kafka) or files
    (folders) per micro-batch, which bounds the size of every batch.

    Messages are keyed by session, so one busy session (a crawler) fills one
    topic partition; `min_partitions` (Kafka) splits the offset range of
    large partitions across several tasks, so that partition does not
    become one long task in every micro-batch.
    """
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .options(**topic.kafka_options())
            .option("subscribe", topic.topic)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", str(fail_on_loss).lower())
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(_stream_path(topic.path))


def as_messages(df: DataFrame) -> DataFrame:
    """(key, value) text columns → the binary key/value a topic carries."""
    return df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def write_topic_stream(messages: DataFrame, topic: Topic, checkpoint: str):
    """Start a streaming append of (key, value) messages to a topic."""
    out = as_messages(messages)
    if isinstance(topic, KafkaTopic):
        writer = out.writeStream.format("kafka").options(**topic.kafka_options()).option("topic", topic.topic)
        return writer.option("checkpointLocation", checkpoint).outputMode("append")
    return (
        out.writeStream.format("parquet")
        .option("path", topic.path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def write_topic_batch(messages: DataFrame, topic: Topic, batch_id: int) -> None:
    """Publish one micro-batch of (key, value) messages, at least once.

    A file topic appends the batch under its own `batch_id=<n>` folder, so a
    replayed batch may publish its messages again, as Kafka would; nothing
    already published is removed.
    """
    out = as_messages(messages)
    if isinstance(topic, KafkaTopic):
        out.write.format("kafka").options(**topic.kafka_options()).option("topic", topic.topic).save()
        return
    out.write.mode("append").parquet(f"{topic.path.rstrip('/')}/batch_id={batch_id}")


def read_published(spark: SparkSession, topic: FileTopic) -> DataFrame:
    """Every (key, value) message published to a file topic, as text."""
    df = spark.read.option("recursiveFileLookup", "true").schema("key binary, value binary").parquet(topic.path)
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
