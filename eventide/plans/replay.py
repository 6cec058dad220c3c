"""Rejected events sent through cleaning again after mending badly written types and times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.schemas import CLEANED_MESSAGE_FIELDS
from eventide.functions.time import now_or
from eventide.functions.validation import REJECT_REASON, is_valid
from eventide.operators import cleaning
from eventide.sources.sinks import TableTarget, ensure_table, unsent
from eventide.sources.tables import table_path
from eventide.sources.topics import FileTopic, Topic, read_published, read_topic, write_topic_batch

EVENT_FIELDS = [c for c in CLEANED_MESSAGE_FIELDS if c != "cleaned_at"]
MESSAGE = "key binary, value binary"


def mend(parsed: DataFrame) -> DataFrame:
    """Trim and lower-case event types, and read times of exactly ten digits as seconds since 1970."""
    seconds = F.when(F.col("ts").rlike(r"^[0-9]{10}\z"), F.timestamp_seconds(F.col("ts").try_cast("bigint")))
    return parsed.withColumns(
        {"event_type": F.lower(F.regexp_replace("event_type", r"^\s+|\s+\z", "")), "event_ts": F.coalesce("event_ts", seconds)}
    )


def mended_events(parsed: DataFrame) -> DataFrame:
    """One normalised row for each event id that is valid only after mending.

    Of an id's mended copies the least row is kept. Valid copies travel as a
    flag alone, and all copies are combined before the shuffle.
    """
    checked = mend(parsed.withColumn("was_valid", is_valid()))
    row = F.when(~F.col("was_valid"), F.struct(*(c for c in EVENT_FIELDS if c != "event_id")))
    by_id = checked.where(is_valid()).groupBy("event_id").agg(F.max("was_valid").alias("was_valid"), F.min(row).alias("row"))
    return cleaning.normalize_case(cleaning.fill_defaults(by_id.where("NOT was_valid").select("event_id", "row.*"))).select(*EVENT_FIELDS)


def _published_ids(spark: SparkSession, topic: Topic) -> DataFrame:
    if isinstance(topic, FileTopic):
        ensure_table(spark, TableTarget(topic.path), spark.createDataFrame([], MESSAGE).schema)
        messages = read_published(spark, topic)
    else:
        messages = read_topic(spark, topic)
    return messages.select(F.get_json_object(F.col("value").cast("string"), "$.event_id").alias("event_id"))


def _add_new(spark: SparkSession, rows: DataFrame, path: str, key: tuple[str, ...]) -> DataFrame:
    """Append the rows whose key the table at `path` lacks; returns the whole table."""
    ensure_table(spark, TableTarget(path), rows.schema)
    table = lambda: spark.read.schema(rows.schema).parquet(path)
    unsent(rows, table(), key).write.mode("append").parquet(path)
    return table()


def replay_dead_letters(spark: SparkSession, raw: Topic, cleaned: Topic, root: str, now: datetime | None = None) -> DataFrame:
    """Mend the raw topic's rejected messages and publish the events that are valid now.

    Under `root`, `mended` records each mended event once, and `invalid` keeps
    the messages that can't be mended, with their payload and the reason.
    Events are recorded first; then those that the cleaned topic lacks are
    published, keyed by session. So a run that broke off is completed by the
    next one, and running it again over the same messages publishes nothing.
    Returns the recorded events.
    """
    session.configure(spark)
    parsed = cleaning.decode_raw(read_topic(spark, raw))
    invalid = mend(parsed).where(~is_valid()).select("kafka_partition", "kafka_offset", "raw_json", F.lit(REJECT_REASON).alias("reject_reason"))
    _add_new(spark, invalid, f"{root}/invalid", ("kafka_partition", "kafka_offset"))
    mended = _add_new(spark, mended_events(parsed), f"{root}/mended", ("event_id",))
    waiting = unsent(mended, _published_ids(spark, cleaned), ("event_id",)).withColumn("cleaned_at", now_or(now))
    write_topic_batch(cleaning.encode_cleaned(waiting), cleaned, 0)
    return mended


def dead_letter_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw topic's rejected messages into a new cleaned topic; returns the mended events."""
    root = session.run_dir(spark, "dead-letter-replay")
    return replay_dead_letters(spark, FileTopic(table_path(tables_dir, "raw_messages")), FileTopic(f"{root}/cleaned"), root)
