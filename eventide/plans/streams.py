"""Streaming jobs run over a folder of topic tables until the input is drained.

Each function starts its job on a new folder under the session's shared
folder (`spark.checkpoint.dir`), reads the topic table as a file stream
from its first message, processes everything available (`availableNow`),
waits for the queries to finish and returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import session
from eventide.functions.schemas import (
    FUNNEL_SNAPSHOT,
    PAGE_METRIC_SNAPSHOT,
    DEVICE_COUNTRY_SNAPSHOT,
    SERVING_COLUMNS,
    SERVING_EVENT,
    SILVER_COLUMNS,
)
from eventide.operators import metrics, snapshots
from eventide.sources.sinks import TableTarget, read_batches
from eventide.sources.tables import read_table, table_path
from eventide.sources.topics import FileTopic, read_published, read_topic_stream
from eventide.streaming import cart_reminders, clean_job, curate_job

DRAIN = {"availableNow": True}


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a run on a new checkpoint: one per core."""
    return spark.sparkContext.defaultParallelism


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _topic(tables_dir: str, name: str) -> FileTopic:
    return FileTopic(table_path(tables_dir, name))


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, _topic(tables_dir, "raw_messages"), starting="earliest")


def _cleaned_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, _topic(tables_dir, "cleaned_messages"), starting="earliest")


# --- cleaning job -----------------------------------------------------------


def clean_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job; returns its silver table."""
    session.configure(spark)
    root = session.run_dir(spark, "clean-job")
    outputs = clean_job.CleanOutputs(
        silver=TableTarget(f"{root}/silver"),
        cleaned=FileTopic(f"{root}/cleaned_topic"),
        dlq=FileTopic(f"{root}/dlq_topic"),
    )
    _await(clean_job.start_clean_job(_raw_stream(spark, tables_dir), outputs, f"{root}/checkpoints", DRAIN))
    return spark.read.parquet(outputs.silver.path).select(*SILVER_COLUMNS)


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream valid raw events into a silver table; returns the table."""
    session.configure(spark)
    root = session.run_dir(spark, "silver")
    query = clean_job.silver_query(_raw_stream(spark, tables_dir), TableTarget(f"{root}/silver"), f"{root}/checkpoint", DRAIN)
    _await([query])
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


def cleaned_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream cleaned messages onto a topic; returns the distinct messages."""
    session.configure(spark)
    root = session.run_dir(spark, "cleaned-topic")
    topic = FileTopic(f"{root}/topic")
    query = clean_job.cleaned_topic_query(_raw_stream(spark, tables_dir), topic, f"{root}/checkpoint", DRAIN)
    _await([query])
    return read_published(spark, topic).distinct()


def dlq_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream rejects onto the dead-letter topic; returns the distinct messages."""
    session.configure(spark)
    root = session.run_dir(spark, "dlq")
    topic = FileTopic(f"{root}/topic")
    query = clean_job.dlq_query(_raw_stream(spark, tables_dir), topic, f"{root}/checkpoint", DRAIN)
    _await([query])
    return read_published(spark, topic).distinct()


# --- curating job -----------------------------------------------------------


def _event_rows_sink(spark: SparkSession, tables_dir: str, root: str) -> curate_job.EventRowsSink:
    return curate_job.EventRowsSink(
        spark=spark,
        appended=TableTarget(f"{root}/served_events_appended"),
        aside=TableTarget(f"{root}/served_events_set_aside"),
        existing=lambda: read_table(spark, tables_dir, "served_events"),
    )


def _appended_rows(spark: SparkSession, sink: curate_job.EventRowsSink) -> DataFrame:
    return read_batches(spark, sink.appended, SERVING_EVENT).select(*SERVING_COLUMNS)


def event_rows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream cleaned events into the serving table; returns the rows added."""
    session.configure(spark)
    root = session.run_dir(spark, "event-rows")
    sink = _event_rows_sink(spark, tables_dir, root)
    query = curate_job.start_event_rows(_cleaned_stream(spark, tables_dir), sink, f"{root}/checkpoint", DRAIN)
    _await([query])
    return _appended_rows(spark, sink)


def _metric_sinks(root: str) -> dict[str, curate_job.SnapshotSink]:
    return {
        "page_metrics": curate_job.SnapshotSink(
            gold=TableTarget(f"{root}/gold/page_metrics_1m"),
            serving=TableTarget(f"{root}/serving/page_metrics_1m"),
            aside=TableTarget(f"{root}/serving/page_metrics_1m_set_aside"),
            money=("total_amount",),
        ),
        "funnel": curate_job.SnapshotSink(
            gold=TableTarget(f"{root}/gold/funnel_1m"),
            serving=TableTarget(f"{root}/serving/funnel_1m"),
            aside=TableTarget(f"{root}/serving/funnel_1m_set_aside"),
            topic=FileTopic(f"{root}/curated_topic"),
            money=("revenue",),
            topic_fields=curate_job.FUNNEL_MESSAGE_FIELDS,
            topic_key="funnel",
        ),
        "device_country": curate_job.SnapshotSink(
            gold=TableTarget(f"{root}/gold/device_country_1m"),
            serving=TableTarget(f"{root}/serving/device_country_1m"),
            aside=TableTarget(f"{root}/serving/device_country_1m_set_aside"),
            money=("revenue",),
        ),
    }


_AGGREGATES = {
    "page_metrics": metrics.page_metrics,
    "funnel": metrics.funnel_metrics,
    "device_country": metrics.device_country_metrics,
}

_FIELDS = {
    "page_metrics": metrics.PAGE_METRIC_FIELDS,
    "funnel": metrics.FUNNEL_FIELDS,
    "device_country": metrics.DEVICE_COUNTRY_FIELDS,
}

_GOLD_SHAPES = {
    "page_metrics": PAGE_METRIC_SNAPSHOT,
    "funnel": FUNNEL_SNAPSHOT,
    "device_country": DEVICE_COUNTRY_SNAPSHOT,
}


def _latest_gold(spark: SparkSession, sink: curate_job.SnapshotSink, log_name: str) -> DataFrame:
    """Latest snapshot per key from a gold log written by a metric stream."""
    shape = _GOLD_SHAPES[log_name]
    double_money = [f.name for f in shape.fields if str(f.dataType).startswith("Decimal")]
    fields = [f for f in shape.fields if f.name != "batch_id"]
    gold = read_batches(spark, sink.gold, _with_double(fields, double_money))
    return snapshots.latest(gold, snapshots.log_keys(log_name))


def _with_double(fields, names):
    return T.StructType([T.StructField(f.name, T.DoubleType()) if f.name in names else f for f in fields])


def _metric_stream(spark: SparkSession, tables_dir: str, log_name: str) -> DataFrame:
    session.configure(spark)
    root = session.run_dir(spark, f"{log_name}-stream")
    sink = _metric_sinks(root)[log_name]
    query = curate_job.start_metric(
        _cleaned_stream(spark, tables_dir), _AGGREGATES[log_name], sink, f"{root}/checkpoint", DRAIN,
        fields=_FIELDS[log_name], state_partitions=_state_partitions(spark),
    )
    _await([query])
    return _latest_gold(spark, sink, log_name)


def page_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked 1-minute page metrics; returns the latest snapshot per key."""
    return _metric_stream(spark, tables_dir, "page_metrics")


def funnel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked 1-minute funnel; returns the latest snapshot per window."""
    return _metric_stream(spark, tables_dir, "funnel")


def device_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked 1-minute device × country; latest snapshot per key."""
    return _metric_stream(spark, tables_dir, "device_country")


def sessions_per_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked per-minute events and estimated sessions; latest per window."""
    session.configure(spark)
    root = session.run_dir(spark, "sessions-per-minute")
    sink = curate_job.SnapshotSink(gold=TableTarget(f"{root}/gold/sessions_per_minute"))
    query = curate_job.start_metric(
        _cleaned_stream(spark, tables_dir), metrics.session_activity, sink, f"{root}/checkpoint", DRAIN,
        fields=metrics.SESSION_ACTIVITY_FIELDS, state_partitions=_state_partitions(spark),
    )
    _await([query])
    shape = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("events", T.LongType()),
            T.StructField("sessions", T.LongType()),
        ]
    )
    latest = snapshots.latest(read_batches(spark, sink.gold, shape), ["window_start"])
    return latest.select("window_start", "window_end", "events", "sessions")


def curate_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole curating job; returns the event rows it served."""
    session.configure(spark)
    root = session.run_dir(spark, "curate-job")
    sinks = _metric_sinks(root)
    outputs = curate_job.CurateOutputs(
        events=_event_rows_sink(spark, tables_dir, root),
        page_metrics=sinks["page_metrics"],
        funnel=sinks["funnel"],
        device_country=sinks["device_country"],
    )
    queries = curate_job.start_curate_job(
        lambda: _cleaned_stream(spark, tables_dir), outputs, f"{root}/checkpoints", DRAIN,
        state_partitions=_state_partitions(spark),
    )
    _await(queries)
    return _appended_rows(spark, outputs.events)


def cart_reminder_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reminder per session that filled a cart and bought nothing within half an hour."""
    session.configure(spark)
    root = session.run_dir(spark, "cart-reminders")
    target = TableTarget(f"{root}/reminders")
    _await([cart_reminders.start_cart_reminders(_cleaned_stream(spark, tables_dir), target, f"{root}/checkpoint", DRAIN)])
    return spark.read.schema(cart_reminders.REMINDER).parquet(target.path).drop("batch_id")
