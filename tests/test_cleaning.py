"""Validation and normalisation of raw events, on hand-built messages."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.functions.schemas import ENVELOPE
from eventide.operators import cleaning

NOW = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)

# A made-up event used as the base of every case below.
BASE = {
    "event_id": "e1",
    "event_type": "page_view",
    "ts": "2026-03-02T10:00:10.123456+00:00",
    "user_id": "user_1000",
    "session_id": "sess_aaaaaaaaaa",
    "page": "/",
    "referrer": "",
    "device": "Mobile",
    "country": "gb",
    "utm_source": "direct",
    "latency_ms": 120,
    "amount": 0.0,
}


def _messages(spark, payloads: list[bytes | None]):
    rows = [
        (b"sess_aaaaaaaaaa", p, "raw", 0, i, datetime(2026, 3, 2, 10, 0, 11, tzinfo=timezone.utc), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def _event(**changes) -> bytes:
    body = dict(BASE)
    body.update(changes)
    return json.dumps(body).encode()


VALID_CASES = [
    ({}, {"device": "mobile", "country": "GB", "event_ts": datetime(2026, 3, 2, 10, 0, 10, 123456)}),
    (
        {"device": None, "country": None, "latency_ms": None, "amount": None},
        {"device": "unknown", "country": "ZZ", "latency_ms": 0, "amount": 0.0},
    ),
    ({"user_id": "", "device": " TV "}, {"user_id": "", "device": " tv "}),
    ({"user_id": 12}, {"user_id": "12"}),
    ({"latency_ms": "5", "amount": "2.5"}, {"latency_ms": 0, "amount": 0.0}),
    ({"latency_ms": 1.5}, {"latency_ms": 0}),
    ({"latency_ms": -1, "amount": -5.0}, {"latency_ms": -1, "amount": -5.0}),
    ({"ts": "2026-03-02T10:00:00+02:00"}, {"event_ts": datetime(2026, 3, 2, 8, 0, 0)}),
    ({"ts": "2026-03-02T10:00:00Z"}, {"event_ts": datetime(2026, 3, 2, 10, 0, 0)}),
    ({"ts": "2026-03-02T10:00:00+02"}, {"event_ts": datetime(2026, 3, 2, 8, 0, 0)}),
    ({"ts": "2026-03-02T10:00:00-0130"}, {"event_ts": datetime(2026, 3, 2, 11, 30, 0)}),
    ({"ts": "2031-01-01T00:00:00+00:00"}, {"event_ts": datetime(2031, 1, 1)}),
    ({"country": "ｕｓ"}, {"country": "ＵＳ"}),
    ({"extra": 1}, {"event_id": "e1"}),
]

REJECT_CASES = [
    {"event_id": None},
    {"event_type": None},
    {"event_type": "PAGE_VIEW"},
    {"event_type": " click"},
    {"event_type": "scroll"},
    {"user_id": None},
    {"session_id": None},
    {"page": None},
    {"ts": "not-a-timestamp"},
    {"ts": "2024-02-30T00:00:00Z"},
    {"ts": "1704067200"},
    {"ts": "2024"},
    {"ts": "10:00:00"},
    {"ts": "2026-03-02t10:00:00z"},
    {"ts": "2026-03-02T23:59:60Z"},
]


@pytest.mark.parametrize("changes,expected", VALID_CASES)
def test_valid_event(spark, changes, expected):
    parsed = cleaning.decode_raw(_messages(spark, [_event(**changes)]))
    rows = cleaning.clean(parsed, NOW).collect()
    assert len(rows) == 1
    assert cleaning.reject(parsed, NOW).count() == 0
    for name, value in expected.items():
        assert rows[0][name] == value, name


@pytest.mark.parametrize("changes", REJECT_CASES)
def test_rejected_event(spark, changes):
    parsed = cleaning.decode_raw(_messages(spark, [_event(**changes)]))
    assert cleaning.clean(parsed, NOW).count() == 0
    rejects = cleaning.reject(parsed, NOW).collect()
    assert len(rejects) == 1
    assert rejects[0]["reject_reason"] == "schema_or_null_violation"


# Broken payloads, made up for the test: truncated, array, empty, JSON null,
# SQL null, and bytes that are not UTF-8.
BROKEN = [_event()[:40], b"[" + _event() + b"]", b"", b"null", None, b'{"event_id":"\xff\xfe"}']


def test_broken_payloads_are_rejected(spark):
    parsed = cleaning.decode_raw(_messages(spark, BROKEN))
    assert parsed.count() == len(BROKEN)
    assert cleaning.clean(parsed, NOW).count() == 0
    rejects = cleaning.reject(parsed, NOW)
    assert rejects.count() == len(BROKEN)
    null_value = rejects.filter(F.col("raw_json").isNull()).collect()
    assert len(null_value) == 1


def test_dlq_message_of_null_payload_has_only_reason_and_time(spark):
    parsed = cleaning.decode_raw(_messages(spark, [None]))
    value = cleaning.encode_rejects(cleaning.reject(parsed, NOW)).collect()[0]
    assert value["key"] == "dlq"
    assert json.loads(value["value"]) == {
        "reject_reason": "schema_or_null_violation",
        "rejected_at": "2026-03-02T12:00:00.000Z",
    }


def test_cleaned_message_round_trip(spark):
    parsed = cleaning.decode_raw(_messages(spark, [_event(referrer=None)]))
    message = cleaning.encode_cleaned(cleaning.clean(parsed, NOW)).collect()[0]
    assert message["key"] == "sess_aaaaaaaaaa"
    body = json.loads(message["value"])
    assert list(body) == [
        "event_id", "event_type", "event_ts", "user_id", "session_id", "page",
        "device", "country", "utm_source", "latency_ms", "amount", "cleaned_at",
    ]
    assert body["event_ts"] == "2026-03-02T10:00:10.123Z"
    assert body["cleaned_at"] == "2026-03-02T12:00:00.000Z"


def test_valid_and_rejected_partition_the_topic(spark, sf001, odd):
    from eventide.sources.tables import read_table

    for folder in (sf001, odd):
        raw = read_table(spark, folder, "raw_messages")
        parsed = cleaning.decode_raw(raw)
        total = raw.count()
        assert parsed.count() == total
        assert cleaning.clean(parsed, NOW).count() + cleaning.reject(parsed, NOW).count() == total


def test_steps_compose_to_clean(spark, sf001):
    from eventide.sources.tables import read_table

    parsed = cleaning.decode_raw(read_table(spark, sf001, "raw_messages"))
    stepwise = cleaning.normalise(cleaning.allow_event_types(cleaning.require_fields(parsed)), NOW)
    assert stepwise.exceptAll(cleaning.clean(parsed, NOW)).count() == 0
    assert stepwise.count() == cleaning.clean(parsed, NOW).count()
