"""The cleaning job: raw topic → silver table, cleaned topic, dead-letter topic.

Three streaming queries, one per output, each with its own checkpoint: an
output that fails or falls behind leaves the others running and resumes from
its own offsets. The time stamps come from the micro-batch and are stored
with its offsets, so a batch replayed after a stop carries the same
`cleaned_at` and consumers can recognise the copies. The silver table
receives every batch once, a Kafka topic at least once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.operators import cleaning
from eventide.sources.sinks import TableTarget
from eventide.sources.topics import KafkaTopic, Topic, write_topic_stream


@dataclass(frozen=True)
class CleanOutputs:
    silver: TableTarget
    cleaned: Topic
    dlq: Topic


@dataclass(frozen=True)
class CleanSettings:
    """Where the job reads and writes; `from_env` reads the usual variables."""

    checkpoint_root: str
    outputs: CleanOutputs

    @staticmethod
    def from_env(environ=os.environ) -> CleanSettings:
        servers = environ.get("KAFKA_BOOTSTRAP", "localhost:9092")
        tables = environ.get("TABLE_ROOT", "tables").rstrip("/")
        return CleanSettings(
            checkpoint_root=environ.get("CHECKPOINT_ROOT", "checkpoints").rstrip("/"),
            outputs=CleanOutputs(
                silver=TableTarget(f"{tables}/silver/events_cleaned", environ.get("TABLE_FORMAT", "parquet")),
                cleaned=KafkaTopic(servers, environ.get("CLEANED_TOPIC", "clickstream.cleaned")),
                dlq=KafkaTopic(servers, environ.get("DLQ_TOPIC", "clickstream.dlq")),
            ),
        )


def start_clean_job(
    raw_stream: DataFrame, outputs: CleanOutputs, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the silver, cleaned-topic and dead-letter queries, in this order."""
    root = checkpoint_root.rstrip("/")
    return [
        silver_query(raw_stream, outputs.silver, f"{root}/silver", trigger),
        cleaned_topic_query(raw_stream, outputs.cleaned, f"{root}/cleaned_topic", trigger),
        dlq_query(raw_stream, outputs.dlq, f"{root}/dlq", trigger),
    ]


def silver_query(
    raw_stream: DataFrame, table: TableTarget, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Valid events appended to the silver table (exactly once)."""
    silver = cleaning.clean(cleaning.decode_raw(raw_stream))
    writer = (
        silver.writeStream.format(table.fmt)
        .option("path", table.path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _with_trigger(writer, trigger).start()


def cleaned_topic_query(
    raw_stream: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    messages = cleaning.encode_cleaned(cleaning.clean(cleaning.decode_raw(raw_stream)))
    return _with_trigger(write_topic_stream(messages, topic, checkpoint), trigger).start()


def dlq_query(raw_stream: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rejects published to the dead-letter topic; only the fields validation reads are parsed."""
    messages = cleaning.encode_rejects(cleaning.reject(cleaning.decode_raw(raw_stream, [])))
    return _with_trigger(write_topic_stream(messages, topic, checkpoint), trigger).start()


def _with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**trigger) if trigger else writer
