"""Cleaned topic → typed events → serving-table rows, one per event id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import json_codec
from eventide.functions.money import fits_money, to_money
from eventide.functions.schemas import AGGREGATE_MONEY, CLEANED_EVENT, SERVING_COLUMNS, SERVING_REQUIRED
from eventide.functions.time import now_or, parse_instant

EVENT_FIELDS = [c for c in SERVING_COLUMNS if c != "ingested_at"]


# Where a decoded event came from, as far as its columns tell.
MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "raw_json"]


def decode_cleaned(messages: DataFrame, fields: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Cleaned-topic messages → typed event rows, without re-validation.

    `event_ts` is read back as an instant (null if unreadable); `cleaned_at`
    stays text. No default, trim or case change is applied. `fields` limits
    the parse to the named fields (and `event_ts`); the parser skips the
    rest. `with_text` keeps the message's text as `raw_json`.
    """
    schema = CLEANED_EVENT
    if fields is not None:
        keep = set(fields) | {"event_ts"}
        schema = T.StructType([f for f in CLEANED_EVENT.fields if f.name in keep])
    decoded = messages.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        *([F.col("value").cast("string").alias("raw_json")] if with_text else []),
        F.inline(F.array(json_codec.parse_object(F.col("value").cast("string"), schema))),
    )
    return decoded.withColumn("event_ts", parse_instant(F.col("event_ts")))


def serving_violation() -> Column:
    """Why a decoded event cannot be a serving row, or null when it can.

    The serving table requires its first six columns, and its money column
    holds at most ten integer digits: NaN, infinities and |amount| >= 10^10
    cannot be stored.
    """
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in SERVING_REQUIRED]
    bad_amount = F.when(~fits_money(F.col("amount")), F.lit("amount_out_of_range"))
    return F.coalesce(*missing, bad_amount)


def conform(decoded: DataFrame, now: datetime | None = None, with_message: bool = False) -> DataFrame:
    """Decoded events → serving rows, with a `violation` column (null = fits).

    A value that cannot be served is null in its column. `with_message` adds
    `message`, the source of each row that does not fit: its text, as far as
    `decoded` holds it, and its place in the topic.
    """
    source = F.struct(*[c for c in MESSAGE_COLUMNS if c in decoded.columns])
    message = [F.when(serving_violation().isNotNull(), source).alias("message")] if with_message else []
    return decoded.select(
        *[c for c in EVENT_FIELDS if c != "amount"],
        to_money(F.col("amount")).alias("amount"),
        now_or(now).alias("ingested_at"),
        serving_violation().alias("violation"),
        *message,
    ).select(*SERVING_COLUMNS, "violation", *(["message"] if with_message else []))


def conform_rows(decoded: DataFrame, now: datetime | None = None) -> DataFrame:
    """Only the rows that fit the serving table, in its column order."""
    return conform(decoded, now).filter(F.col("violation").isNull()).select(*SERVING_COLUMNS)


def set_aside(decoded: DataFrame, now: datetime | None = None) -> DataFrame:
    """The rows that do not fit the serving table, with the reason and their message."""
    return conform(decoded, now, with_message=True).filter(F.col("violation").isNotNull())


def metric_violation(columns: list[str], money: tuple[str, ...]) -> Column:
    """Why a 1-minute metric row cannot be served, or null when it can.

    All columns but the mean latency and money are required; missing money is
    zero, and money beyond twelve integer digits cannot be stored.
    """
    missing = [F.when(F.col(c).isNull(), f"missing_{c}") for c in columns if c not in (*money, "avg_latency_ms")]
    return F.coalesce(*missing, *(F.when(~fits_money(F.col(c), AGGREGATE_MONEY), f"{c}_out_of_range") for c in money))


def served_metrics(rows: DataFrame, money: tuple[str, ...]) -> DataFrame:
    """Metric rows without a violation in the serving tables' types: money as two-place decimals, zero by default."""
    fits = rows.where(metric_violation(rows.columns, money).isNull())
    return fits.withColumns({c: F.coalesce(to_money(F.col(c), AGGREGATE_MONEY), F.lit(0).cast(AGGREGATE_MONEY)) for c in money})


def unique_events(rows: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Rows whose event id is not served yet, one per event id.

    De-duplicating first collapses a hot, often-repeated id in the map-side
    partial aggregate, before any shuffle; the anti-join then reuses the
    hash partitioning on `event_id` that the de-duplication produced.
    """
    return rows.dropDuplicates(["event_id"]).join(
        existing_ids.select("event_id"), on="event_id", how="left_anti"
    ).select(*SERVING_COLUMNS)


def merge(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The serving table after appending new rows; existing rows untouched."""
    return existing.select(*SERVING_COLUMNS).unionByName(new_rows.select(*SERVING_COLUMNS))
