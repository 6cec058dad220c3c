"""Streaming jobs on scripted micro-batches: watermark, restart and replay."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from eventide.operators import snapshots
from eventide.sources.sinks import TableTarget, read_batches
from eventide.sources.topics import FileTopic, read_published, read_topic_stream
from eventide.streaming import clean_job

DRAIN = {"availableNow": True}
DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _at(hh: int, mm: int, ss: int) -> datetime:
    return DAY.replace(hour=hh, minute=mm, second=ss)


def _cleaned_value(event_id: str, ts: datetime, event_type: str = "page_view", amount: float = 0.0) -> bytes:
    # A made-up cleaned-topic event.
    return json.dumps(
        {
            "event_id": event_id,
            "event_type": event_type,
            "event_ts": ts.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z",
            "user_id": "u1",
            "session_id": "s1",
            "page": "/",
            "device": "mobile",
            "country": "GB",
            "latency_ms": 100,
            "amount": amount,
        }
    ).encode()


def _write_batch(folder: str, index: int, values: list[bytes], start_offset: int) -> None:
    """One topic file per micro-batch, with increasing modification times."""
    n = len(values)
    table = pa.table(
        {
            "key": pa.array([b"s1"] * n, pa.binary()),
            "value": pa.array(values, pa.binary()),
            "topic": pa.array(["cleaned"] * n),
            "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array(range(start_offset, start_offset + n), pa.int64()),
            "timestamp": pa.array([DAY] * n, pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * n, pa.int32()),
        }
    )
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


# Event times per micro-batch: a 2-minute watermark closes 10:00 after batch 2.
TRACE = [
    [_at(10, 0, 10), _at(10, 0, 20)],
    [_at(10, 0, 30), _at(10, 5, 30)],
    [_at(10, 0, 40)],
    [_at(10, 0, 50), _at(10, 2, 59), _at(10, 3, 10)],
]


def _latest_counts(spark, sink):
    from pyspark.sql import types as T

    shape = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("events", T.LongType()),
        ]
    )
    log = read_batches(spark, sink.gold, shape)
    latest = snapshots.latest(log, ["window_start"]).collect()
    return {r.window_start.strftime("%H:%M"): r.events for r in latest}, log


def test_clean_job_outputs(spark, sf001):
    from eventide.plans import ingest
    from eventide.sources.tables import table_path

    root = tempfile.mkdtemp(prefix="run-")
    outputs = clean_job.CleanOutputs(
        silver=TableTarget(f"{root}/silver"), cleaned=FileTopic(f"{root}/cleaned"), dlq=FileTopic(f"{root}/dlq")
    )
    stream = read_topic_stream(spark, FileTopic(table_path(sf001, "raw_messages")))
    for query in clean_job.start_clean_job(stream, outputs, f"{root}/checkpoints", DRAIN):
        query.awaitTermination()
    silver = spark.read.parquet(f"{root}/silver").drop("cleaned_at")
    batch = ingest.clean_events(spark, sf001).drop("cleaned_at")
    assert silver.count() == batch.count()
    assert silver.exceptAll(batch).count() == 0
    assert read_published(spark, outputs.cleaned).count() == batch.count()
    assert read_published(spark, outputs.dlq).count() == ingest.reject_events(spark, sf001).count()


def _raw_topic_files(spark, folder: str, parts: int, per_part: int) -> None:
    """Generated raw messages, one envelope file per part, in broker order."""
    from eventide.operators import synthetic

    messages = synthetic.generate_raw_messages(spark, parts * per_part, seed=11).toPandas()
    for i in range(parts):
        chunk = messages.iloc[i * per_part : (i + 1) * per_part]
        n = len(chunk)
        table = pa.table(
            {
                "key": pa.array([k.encode() for k in chunk["key"]], pa.binary()),
                "value": pa.array([v.encode() for v in chunk["value"]], pa.binary()),
                "topic": pa.array(["raw"] * n),
                "partition": pa.array([0] * n, pa.int32()),
                "offset": pa.array(range(i * per_part, i * per_part + n), pa.int64()),
                "timestamp": pa.array([DAY + timedelta(seconds=i)] * n, pa.timestamp("us", tz="UTC")),
                "timestampType": pa.array([0] * n, pa.int32()),
            }
        )
        path = os.path.join(folder, f"raw-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10,) * 2)


def test_clean_job_restart_neither_loses_nor_duplicates(spark):
    from eventide.operators import cleaning

    source, root = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="run-")
    staged = tempfile.mkdtemp(prefix="staged-")
    _raw_topic_files(spark, staged, parts=4, per_part=500)
    outputs = clean_job.CleanOutputs(
        silver=TableTarget(f"{root}/silver"), cleaned=FileTopic(f"{root}/cleaned"), dlq=FileTopic(f"{root}/dlq")
    )

    def run():
        stream = read_topic_stream(spark, FileTopic(source), max_per_trigger=1)
        for query in clean_job.start_clean_job(stream, outputs, f"{root}/checkpoints", DRAIN):
            query.awaitTermination()

    names = sorted(os.listdir(staged))
    for name in names[:2]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()
    for name in names[2:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()
    silver = spark.read.parquet(outputs.silver.path)
    batch = cleaning.clean(cleaning.decode_raw(spark.read.parquet(staged)))
    cols = ["kafka_key", "raw_json", "event_id", "event_type", "device", "country", "amount", "event_ts"]
    assert silver.count() == batch.count()
    assert silver.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    # a batch that was written but not recorded as done is replayed, and lands once
    os.remove(f"{root}/checkpoints/silver/commits/3")
    os.remove(f"{root}/checkpoints/silver/commits/.3.crc")
    run()
    assert spark.read.parquet(outputs.silver.path).count() == batch.count()


def test_a_stopped_output_leaves_the_others_running(spark):
    source, root, staged = (tempfile.mkdtemp(prefix=p) for p in ("raw-", "run-", "staged-"))
    _raw_topic_files(spark, staged, parts=2, per_part=50)
    first, second = sorted(os.listdir(staged))
    os.link(os.path.join(staged, first), os.path.join(source, first))
    outputs = clean_job.CleanOutputs(
        silver=TableTarget(f"{root}/silver"), cleaned=FileTopic(f"{root}/cleaned"), dlq=FileTopic(f"{root}/dlq")
    )
    stream = read_topic_stream(spark, FileTopic(source))
    silver, cleaned, dlq = clean_job.start_clean_job(stream, outputs, f"{root}/checkpoints")
    try:
        silver.processAllAvailable()
        before = spark.read.parquet(outputs.silver.path).count()
        dlq.stop()
        os.link(os.path.join(staged, second), os.path.join(source, second))
        silver.processAllAvailable()
        assert silver.isActive and cleaned.isActive
        assert spark.read.parquet(outputs.silver.path).count() > before > 0
    finally:
        silver.stop()
        cleaned.stop()


def test_jobs_on_topics_without_usable_messages(spark):
    """Empty topics, and topics of nothing but made-up broken messages, give empty tables."""
    from eventide.plans import streams

    for values in ([], [b"not json", b'{"event_id":"e1","event_ts":"never"}']):
        tables = tempfile.mkdtemp(prefix="tables-")
        for name in ("raw_messages", "cleaned_messages"):
            os.mkdir(f"{tables}/{name}.parquet")
            _write_batch(f"{tables}/{name}.parquet", 0, values, 0)
        for job in (
            streams.clean_stream_job,
            streams.page_metrics_stream,
            streams.funnel_stream,
            streams.device_country_stream,
            streams.sessions_per_minute_stream,
        ):
            assert job(spark, tables).count() == 0
