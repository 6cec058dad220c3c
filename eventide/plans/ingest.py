"""Batch jobs over the raw event topic.

Each function takes a session and the folder holding the pipeline's tables
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import cleaning, curation, diagnostics, metrics
from eventide.sources.tables import read_messages, read_table, spread

RAW = "raw_messages"


def _parsed(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    session.configure(spark)
    return cleaning.decode_raw(spread(read_messages(spark, tables_dir, RAW)), fields)


def decode_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message as envelope text, typed event fields and event time."""
    return _parsed(spark, tables_dir)


def clean_events(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Valid raw events, normalised into silver records."""
    return cleaning.clean(_parsed(spark, tables_dir), now)


def reject_events(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw messages that fail validation, for the dead-letter output."""
    return cleaning.reject(_parsed(spark, tables_dir), now)


def encode_cleaned_messages(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleaned-topic messages for every valid raw event."""
    return cleaning.encode_cleaned(clean_events(spark, tables_dir, now))


def encode_dlq_messages(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Dead-letter messages for every rejected raw message."""
    return cleaning.encode_rejects(reject_events(spark, tables_dir, now))


def funnel_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute funnel counts and revenue straight from the raw topic.

    The payload is parsed only for the fields validation and the funnel
    read; the validity filter runs on the parsed row before the window
    aggregation. Normalisation is skipped: it changes no funnel measure
    (a null amount counts as nothing either way).
    """
    return metrics.funnel_metrics(cleaning.valid(_parsed(spark, tables_dir, ["amount"])))


def reject_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of broker time: messages, rejects and the reject share."""
    return diagnostics.reject_rate_per_minute(_parsed(spark, tables_dir, []))


def reject_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages counted per validation condition they fail (seven rows)."""
    session.configure(spark)
    return diagnostics.reject_breakdown(cleaning.decode_envelope(spread(read_messages(spark, tables_dir, RAW))))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids sent more than once, with their distinct payloads and time span."""
    return diagnostics.duplicate_event_ids(_parsed(spark, tables_dir, []))


def future_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events dated more than two minutes after their broker time."""
    return diagnostics.future_events(_parsed(spark, tables_dir, []))


def raw_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets and time span."""
    session.configure(spark)
    return diagnostics.partition_offsets(read_messages(spark, tables_dir, RAW))


def top_message_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k message keys carrying the most messages, with their partition spread
    and share.
    """
    session.configure(spark)
    return diagnostics.top_message_keys(read_messages(spark, tables_dir, RAW), k)


def raw_backfill_rows(
    spark: SparkSession, tables_dir: str, now: datetime | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw topic → (new serving rows, set-aside rows, rejects).

    Valid events are normalised as the cleaning job does, then conformed to
    the serving table; rows whose amount cannot be stored are set aside and
    event ids already served are skipped.
    """
    parsed = _parsed(spark, tables_dir)
    silver = cleaning.clean(parsed, now)
    conformed = curation.conform(silver, now)
    fits = conformed.filter(F.col("violation").isNull()).drop("violation")
    aside = conformed.filter(F.col("violation").isNotNull())
    served = read_table(spark, tables_dir, "served_events")
    return curation.unique_events(fits, served), aside, cleaning.reject(parsed, now)


def raw_backfill_serving(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Rows a raw-topic backfill adds to the serving table, one per event id."""
    return raw_backfill_rows(spark, tables_dir, now)[0]


# --- DuckDB statements over a view `raw_messages` ---------------------------

RAW_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition",
       count(*)::BIGINT AS messages,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ts,
       max("timestamp") AT TIME ZONE 'UTC' AS last_ts
FROM raw_messages
GROUP BY topic, "partition"
"""

TOP_MESSAGE_KEYS_SQL = """
SELECT decode(key) AS message_key,
       count(*)::BIGINT AS messages,
       count(DISTINCT "partition")::BIGINT AS partitions,
       count(*)::DOUBLE / (SELECT count(*) FROM raw_messages) AS share
FROM raw_messages
GROUP BY key
ORDER BY messages DESC, message_key ASC NULLS FIRST
LIMIT 10
"""
