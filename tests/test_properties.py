"""Property tests: validation partitions any input, normalising is idempotent."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.schemas import ENVELOPE
from eventide.functions.validation import EVENT_TYPES
from eventide.operators import cleaning

NOW = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)

# Made-up field values, including the kinds of dirt a producer sends.
TEXT = st.one_of(st.none(), st.text(max_size=8), st.integers(-5, 5), st.floats(allow_nan=False, allow_infinity=False))
TYPES = st.one_of(st.sampled_from(EVENT_TYPES), st.sampled_from(["PAGE_VIEW", " click", "scroll", ""]), st.none())
TIMES = st.sampled_from(
    [
        "2026-03-02T10:00:10.123456+00:00",
        "2026-03-02T10:00:10Z",
        "2026-03-02T10:00:10+02:00",
        "2026-02-30T00:00:00Z",
        "not-a-timestamp",
        "1772409600",
        "2024",
        "",
        None,
    ]
)
EVENT = st.fixed_dictionaries(
    {
        "event_id": TEXT,
        "event_type": TYPES,
        "ts": TIMES,
        "user_id": TEXT,
        "session_id": TEXT,
        "page": TEXT,
        "device": st.one_of(st.none(), st.sampled_from(["Mobile", " TV ", "ＵＳ", "tablet"])),
        "country": st.one_of(st.none(), st.sampled_from(["gb", "ＵＳ", "Zz", " de"])),
        "latency_ms": st.one_of(st.none(), st.integers(-10, 10_000), st.just("5"), st.just(1.5)),
        "amount": st.one_of(st.none(), st.floats(-1e3, 1e11, allow_nan=False), st.just("12.50")),
    }
)
PAYLOAD = st.one_of(EVENT.map(lambda e: json.dumps(e).encode()), st.sampled_from([b"", b"null", b"[1]", b'{"event_id":']), st.none())


def _envelope(spark, payloads):
    rows = [(b"k", p, "raw", 0, i, NOW, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PAYLOAD, min_size=1, max_size=40))
def test_validation_partitions_and_normalising_is_stable(spark, payloads):
    parsed = cleaning.decode_raw(_envelope(spark, payloads))
    valid = cleaning.clean(parsed, NOW)
    rejected = cleaning.reject(parsed, NOW)
    rows = valid.collect()
    assert len(rows) + rejected.count() == len(payloads)
    for r in rows:
        assert r.event_type in EVENT_TYPES
        assert None not in (r.event_id, r.user_id, r.session_id, r.page, r.event_ts)
        assert r.device is not None and r.country is not None and r.amount is not None and r.latency_ms is not None
    again = cleaning.normalise(valid.drop("cleaned_at"), NOW)
    assert again.exceptAll(valid).count() == 0


def test_shared_dir_follows_the_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert session.shared_dir(spark) == configured.rstrip("/")
    assert session.run_dir(spark, "x").startswith(configured.rstrip("/") + "/eventide-runs/x-")


def test_entry_points_pin_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        session.configure(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        minute = spark.range(1).select(F.date_trunc("hour", F.lit(NOW)).alias("h")).first().h
        assert minute == datetime(2026, 3, 2, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
