"""Raw topic → validated, normalised events and dead-letter records.

Every function is a pure DataFrame → DataFrame transform with no I/O and no
clock of its own (`now` is a parameter), so the same code runs on a batch
read of the topic and on a streaming one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import json_codec
from eventide.functions.schemas import (
    CLEANED_MESSAGE_FIELDS,
    RAW_EVENT,
    REJECT_MESSAGE_FIELDS,
    SILVER_COLUMNS,
)
from eventide.functions.time import now_or, parse_instant
from eventide.functions.validation import (
    DEFAULT_AMOUNT,
    DEFAULT_COUNTRY,
    DEFAULT_DEVICE,
    DEFAULT_LATENCY_MS,
    EVENT_TYPES,
    REJECT_REASON,
    REQUIRED_FIELDS,
    is_valid,
)

RAW_FIELDS = [f.name for f in RAW_EVENT.fields]


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Message envelope → key and value as text, plus position and broker time."""
    return messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_json"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
    )


def parse_events(decoded: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Parse `raw_json` into the raw fields and the event time.

    The parse is permissive: a field of the wrong JSON type is null (a number
    in a text field keeps its text), and a payload that is null, empty,
    truncated or not an object leaves every field null. The parsed struct is
    expanded through a one-row `inline`, so later filters on its fields are
    evaluated on the parsed row and never re-parse the payload.

    `fields` limits the parse to the named fields plus the ones validation
    reads; the parser then skips the others (long referrers, for example)
    instead of building them.
    """
    schema = RAW_EVENT
    if fields is not None:
        keep = set(fields) | {"event_id", "event_type", "ts", "user_id", "session_id", "page"}
        schema = T.StructType([f for f in RAW_EVENT.fields if f.name in keep])
    parsed = decoded.select(
        *decoded.columns,
        F.inline(F.array(json_codec.parse_object(F.col("raw_json"), schema))),
    )
    return parsed.withColumn("event_ts", parse_instant(F.col("ts")))


def decode_raw(messages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Envelope text, the typed event fields and the parsed time."""
    return parse_events(decode_envelope(messages), fields)


def valid(parsed: DataFrame) -> DataFrame:
    """The parsed events that pass validation, not normalised."""
    return parsed.filter(is_valid())


def require_fields(parsed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Events whose required fields (by default the validation set) are present."""
    cond = F.lit(True)
    for name in fields or REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return parsed.filter(cond)


def allow_event_types(parsed: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """Events whose type is exactly one of the known types (case and spaces count)."""
    return parsed.filter(F.col("event_type").isin(event_types or EVENT_TYPES))


def fill_defaults(events: DataFrame) -> DataFrame:
    """Null amount → 0.0, latency → 0, device → `unknown`, country → `ZZ`."""
    return events.withColumns(
        {
            "amount": F.coalesce(F.col("amount"), F.lit(DEFAULT_AMOUNT)),
            "latency_ms": F.coalesce(F.col("latency_ms"), F.lit(DEFAULT_LATENCY_MS)),
            "device": F.coalesce(F.col("device"), F.lit(DEFAULT_DEVICE)),
            "country": F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY)),
        }
    )


def normalize_case(events: DataFrame) -> DataFrame:
    """Lower-case device and upper-case country by Unicode rules; no trimming."""
    return events.withColumns({"device": F.lower(F.col("device")), "country": F.upper(F.col("country"))})


def normalise(valid: DataFrame, now: datetime | None = None) -> DataFrame:
    """Fill defaults, fix case and stamp `cleaned_at`: the silver record."""
    stamped = normalize_case(fill_defaults(valid)).withColumn("cleaned_at", now_or(now))
    return stamped.select(*SILVER_COLUMNS)


def clean(parsed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Valid parsed events, normalised into silver records."""
    return normalise(parsed.filter(is_valid()), now)


def reject(parsed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Exact complement of `clean`, unnormalised, with the reject reason."""
    return parsed.filter(~is_valid()).select(
        "raw_json",
        "event_id",
        "event_type",
        "user_id",
        F.lit(REJECT_REASON).alias("reject_reason"),
        now_or(now).alias("rejected_at"),
    )


def encode_cleaned(silver: DataFrame) -> DataFrame:
    """Silver records → cleaned-topic messages keyed by session id."""
    return silver.select(
        F.col("session_id").alias("key"),
        json_codec.encode_object(CLEANED_MESSAGE_FIELDS).alias("value"),
    )


def encode_rejects(rejects: DataFrame) -> DataFrame:
    """Reject records → dead-letter messages under the constant key `dlq`."""
    return rejects.select(
        F.lit("dlq").alias("key"),
        json_codec.encode_object(REJECT_MESSAGE_FIELDS).alias("value"),
    )


def split(parsed: DataFrame, now: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Both branches of validation from one parsed input."""
    return clean(parsed, now), reject(parsed, now)
