"""Record shapes of the click-event pipeline.

Every shape is declared, never inferred: JSON payloads are parsed against
these schemas and tables are read with them, so a malformed file cannot
change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money as it is served: two places per event, wider for aggregates.
EVENT_MONEY = T.DecimalType(12, 2)
AGGREGATE_MONEY = T.DecimalType(14, 2)

# The message envelope a topic source delivers (Kafka's column layout).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The JSON event a producer sends to the raw topic.
RAW_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# The JSON event the cleaning step publishes to the cleaned topic; both
# times travel as ISO-8601 text.
CLEANED_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("cleaned_at", T.StringType()),
    ]
)

# Field order of the cleaned-topic JSON value.
CLEANED_MESSAGE_FIELDS = [f.name for f in CLEANED_EVENT.fields]

# Field order of the dead-letter JSON value.
REJECT_MESSAGE_FIELDS = [
    "raw_json",
    "event_id",
    "event_type",
    "user_id",
    "reject_reason",
    "rejected_at",
]

# Silver record: envelope text, parsed fields without `ts`, parsed time, stamp.
SILVER_COLUMNS = [
    "kafka_key",
    "raw_json",
    "kafka_ts",
    "event_id",
    "event_type",
    "user_id",
    "session_id",
    "page",
    "referrer",
    "device",
    "country",
    "utm_source",
    "latency_ms",
    "amount",
    "event_ts",
    "cleaned_at",
]

# The serving table of individual events (event_id is its key).
SERVING_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("amount", EVENT_MONEY),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SERVING_COLUMNS = [f.name for f in SERVING_EVENT.fields]

# Columns the serving table declares NOT NULL.
SERVING_REQUIRED = [
    "event_id",
    "event_type",
    "event_ts",
    "user_id",
    "session_id",
    "page",
]

# Snapshot logs of the 1-minute metrics, as an update-mode stream appends them.
FUNNEL_SNAPSHOT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("page_views", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("add_to_carts", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", AGGREGATE_MONEY),
        T.StructField("batch_id", T.LongType()),
    ]
)

DEVICE_COUNTRY_SNAPSHOT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", AGGREGATE_MONEY),
        T.StructField("batch_id", T.LongType()),
    ]
)

PAGE_METRIC_SNAPSHOT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("page", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("unique_sessions", T.LongType()),
        T.StructField("avg_latency_ms", T.DoubleType()),
        T.StructField("total_amount", AGGREGATE_MONEY),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Dimensions that, with window_start, key each snapshot log.
SNAPSHOT_DIMENSIONS = {
    "funnel": [],
    "device_country": ["device", "country"],
    "page_metrics": ["page", "event_type"],
}

# Table shapes by table name, used when a table is read from files.
TABLES = {
    "raw_messages": ENVELOPE,
    "cleaned_messages": ENVELOPE,
    "served_events": SERVING_EVENT,
    "funnel_snapshots": FUNNEL_SNAPSHOT,
    "device_country_snapshots": DEVICE_COUNTRY_SNAPSHOT,
    "page_metric_snapshots": PAGE_METRIC_SNAPSHOT,
}
