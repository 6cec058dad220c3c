"""Cart reminders over scripted micro-batches of made-up events, and over the whole topic."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from eventide import session
from eventide.plans import streams
from eventide.sources.sinks import TableTarget
from eventide.sources.topics import FileTopic, read_topic_stream
from eventide.streaming import cart_reminders

START = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


def write_batch(folder: str, number: int, events: list[tuple]) -> None:
    """One file of (session, event type, event minute, broker minute)."""
    rows = []
    for offset, (name, kind, minute, sent) in enumerate(events):
        at = (START + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        value = json.dumps({"event_id": f"{number}-{offset}", "event_type": kind, "event_ts": at, "user_id": f"user of {name}", "session_id": name, "page": "/"})
        rows.append({"key": name.encode(), "value": value.encode(), "topic": "cleaned", "partition": 0, "offset": 1000 * number + offset, "timestamp": START + timedelta(minutes=sent), "timestampType": 0})
    types = [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
    path = os.path.join(folder, f"{number:03}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), path)
    os.utime(path, (1_700_000_000 + 10 * number,) * 2)


BATCHES = [
    [("left", "add_to_cart", 0, 0), ("left", "add_to_cart", 5, 5), ("bought", "add_to_cart", 1, 1), ("late buyer", "add_to_cart", 2, 2), ("looked", "page_view", 3, 3)],
    [("bought", "purchase", 20, 20), ("future", "add_to_cart", 10**6, 21), ("before", "purchase", 21, 21), ("before", "add_to_cart", 22, 22)],
    [("left", "add_to_cart", 34, 34), ("tick", "click", 34, 34)],
    [("late buyer", "purchase", 36, 36), ("left", "purchase", 37, 37), ("tick", "search", 40, 40)],
    [("left", "add_to_cart", 50, 50), ("tick", "purchase", 58, 58)],
    [("tick", "purchase", 90, 90)],
]


def test_one_reminder_each_also_after_restarts(spark, tmp_path):
    session.configure(spark)
    folder, target = tmp_path / "topic", TableTarget(str(tmp_path / "reminders"))
    folder.mkdir()
    known = []
    for number, events in enumerate(BATCHES):
        write_batch(str(folder), number, events)
        # Each batch is read by a new run, as after a stop.
        stream = read_topic_stream(spark, FileTopic(str(folder)), starting="earliest")
        cart_reminders.start_cart_reminders(stream, target, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
        found = spark.read.schema(cart_reminders.REMINDER).parquet(target.path).collect()
        known.append({r.session_id for r in found})
        assert len(found) == len(known[-1])
    assert known == [set(), set(), {"left"}, {"left", "late buyer"}, {"left", "late buyer", "future"}, {"left", "late buyer", "future"}]
    left = next(r for r in found if r.session_id == "left")
    assert (left.user_id, left.carted_at.timestamp(), left.due_at.timestamp()) == ("user of left", START.timestamp(), (START + timedelta(minutes=30)).timestamp())
