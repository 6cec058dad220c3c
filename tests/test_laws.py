"""Laws and brute-force checks for queries that SQL cannot state exactly."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from eventide.operators import curation, sessions, snapshots as snap
from eventide.plans import ingest, serving, snapshots
from eventide.sources.tables import read_table

NOW = datetime(2026, 3, 3, tzinfo=timezone.utc)
FOLDERS = ["sf001", "odd"]


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.1 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_sessions_per_minute_within_bound(spark, request, folder):
    tables = request.getfixturevalue(folder)
    events = read_table(spark, tables, "served_events")
    exact = events.groupBy(F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("session_id").alias("s"),
        F.count_distinct("user_id").alias("u"),
    )
    rows = serving.approx_sessions_per_minute(spark, tables).join(exact, "minute").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.events == r.n and _within(r.sessions, r.s) and _within(r.users, r.u)


def _rank_ok(values: list, estimate, q: float) -> bool:
    """The estimate occurs and its rank is within 1% (at least 1) of ceil(q*n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_percentiles_by_page(spark, request, folder):
    tables = request.getfixturevalue(folder)
    by_page = defaultdict(list)
    for r in read_table(spark, tables, "served_events").select("page", "latency_ms").collect():
        if r.latency_ms is not None:
            by_page[r.page].append(r.latency_ms)
    got = serving.latency_percentiles_by_page(spark, tables).collect()
    assert len(got) == len(by_page)
    for r in got:
        values = by_page[r.page]
        assert r.rows == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_delay_percentiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    events = read_table(spark, tables, "served_events")
    delays = events.select(
        F.date_trunc("hour", "event_ts").alias("hour"),
        ((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / 1e6).alias("d"),
    ).collect()
    by_hour = defaultdict(list)
    for r in delays:
        by_hour[r.hour].append(r.d)
    got = serving.ingest_delay_percentiles(spark, tables).collect()
    assert len(got) == len(by_hour)
    for r in got:
        values = by_hour[r.hour]
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, est, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_backfill_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    served = read_table(spark, tables, "served_events")
    added = ingest.raw_backfill_serving(spark, tables, NOW)
    ids = [r.event_id for r in added.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    assert added.join(served, "event_id", "left_semi").count() == 0
    merged = curation.merge(served, added)
    # a second backfill over the merged table adds nothing
    rerun = curation.unique_events(
        curation.conform(ingest.clean_events(spark, tables, NOW), NOW).filter("violation IS NULL").drop("violation"),
        merged,
    )
    assert rerun.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_raw_matches_python_json(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = ingest.decode_raw_messages(spark, tables).collect()
    raw = {(r.partition, r.offset): r.value for r in read_table(spark, tables, "raw_messages").collect()}
    text_fields = ["event_id", "event_type", "ts", "user_id", "session_id", "page", "referrer", "device", "country", "utm_source"]
    checked = 0
    for r in rows:
        value = raw[(r.kafka_partition, r.kafka_offset)]
        try:
            text = value.decode("utf-8") if value is not None else None
        except UnicodeDecodeError:
            continue  # invalid UTF-8: text columns are open
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert all(r[f] is None for f in text_fields + ["latency_ms", "amount"])
            continue
        checked += 1
        for f in text_fields:
            v = obj.get(f)
            if isinstance(v, str):
                assert r[f] == v
            elif isinstance(v, int) and not isinstance(v, bool):
                assert r[f] == str(v)
            elif v is None:
                assert r[f] is None
        lat = obj.get("latency_ms")
        expected_lat = lat if isinstance(lat, int) and not isinstance(lat, bool) and -(2**31) <= lat < 2**31 else None
        assert r.latency_ms == expected_lat
        amt = obj.get("amount")
        expected_amt = float(amt) if isinstance(amt, (int, float)) and not isinstance(amt, bool) else None
        assert r.amount == expected_amt
    assert checked > 0.9 * len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaned_messages_decode_back(spark, request, folder):
    tables = request.getfixturevalue(folder)
    silver = ingest.clean_events(spark, tables, NOW)
    encoded = ingest.encode_cleaned_messages(spark, tables, NOW)
    decoded = curation.decode_cleaned(
        encoded.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(0).alias("partition"),
            F.lit(0).cast("bigint").alias("offset"),
            F.lit(None).cast("timestamp").alias("timestamp"),
        )
    )
    fields = ["event_id", "event_type", "user_id", "session_id", "page", "referrer", "device", "country", "utm_source", "latency_ms", "amount"]
    expected = silver.select(*fields, F.date_trunc("millisecond", "event_ts").alias("event_ts"))
    got = decoded.select(*fields, "event_ts")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_funnel_messages(spark, request, folder):
    tables = request.getfixturevalue(folder)
    log = read_table(spark, tables, "funnel_snapshots").collect()
    messages = snapshots.encode_funnel_messages(spark, tables).collect()
    assert len(messages) == len(log)
    want = sorted((r.window_start.strftime("%Y-%m-%dT%H:%M:%S.000Z"), r.page_views, r.purchases, float(r.revenue)) for r in log)
    got = []
    for m in messages:
        assert m.key == "funnel"
        body = json.loads(m.value)
        assert list(body) == ["window_start", "window_end", "page_views", "clicks", "add_to_carts", "purchases", "revenue"]
        got.append((body["window_start"], body["page_views"], body["purchases"], body["revenue"]))
    assert sorted(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_rollup_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    latest = snapshots.latest_funnel(spark, tables)
    assert snap.latest(latest, ["window_start"]).exceptAll(latest).count() == 0
    totals = latest.agg(F.sum("page_views"), F.sum("revenue")).first()
    hourly = snapshots.funnel_hourly(spark, tables).agg(F.sum("page_views"), F.sum("revenue")).first()
    assert tuple(totals) == tuple(hourly)
    top = {(r.device, r.country): r for r in snapshots.top_device_country(spark, tables, k=1000).collect()}
    logged = {(r.device, r.country): r for r in snapshots.device_country_log_totals(spark, tables, k=1000).collect()}
    for pair, r in top.items():
        assert logged[pair].events >= r.events and logged[pair].purchases >= r.purchases
    hours = snapshots.device_country_hourly(spark, tables).groupBy("device", "country").agg(F.sum("event_count").alias("e"))
    for r in hours.collect():
        assert top[(r.device, r.country)].events == r.e


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_diagnostics_totals(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw_count = read_table(spark, tables, "raw_messages").count()
    rate = ingest.reject_rate_per_minute(spark, tables).agg(F.sum("messages"), F.sum("rejected")).first()
    assert rate[0] == raw_count
    assert rate[1] == ingest.reject_events(spark, tables).count()
    breakdown = {r.condition: r.messages for r in ingest.reject_breakdown(spark, tables).collect()}
    assert len(breakdown) == 7
    dups = ingest.duplicate_event_ids(spark, tables).collect()
    parsed = ingest.decode_raw_messages(spark, tables).filter("event_id IS NOT NULL").collect()
    counts = defaultdict(int)
    for r in parsed:
        counts[r.event_id] += 1
    assert {r.event_id: r.messages for r in dups} == {k: v for k, v in counts.items() if v > 1}


def test_compacted_log_equals_latest(spark, sf001):
    import tempfile

    target = tempfile.mkdtemp(prefix="compact-") + "/funnel_latest"
    first = snapshots.compact_log(spark, sf001, "funnel_snapshots", target)
    assert first.exceptAll(snapshots.latest_funnel(spark, sf001)).count() == 0
    rows = first.count()
    assert first.select("window_start").distinct().count() == rows
    # a second run replaces the table with the same rows (read it afresh)
    again = snapshots.compact_log(spark, sf001, "funnel_snapshots", target)
    assert again.count() == rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_event_gaps_match_a_sorted_replay(spark, request, folder):
    from eventide.operators import sessions as sess

    tables = request.getfixturevalue(folder)
    events = read_table(spark, tables, "served_events")
    got = {r.event_id: r.gap_seconds for r in sess._next_event_gaps(events).collect()}
    rows = sorted(
        ((r.session_id, r.event_ts, r.event_id) for r in events.select("session_id", "event_ts", "event_id").collect()),
    )
    expected = {}
    for i, (s, t, e) in enumerate(rows):
        nxt = rows[i + 1] if i + 1 < len(rows) and rows[i + 1][0] == s else None
        expected[e] = None if nxt is None else (nxt[1] - t).total_seconds()
    assert got.keys() == expected.keys()
    for e, gap in expected.items():
        assert (got[e] is None and gap is None) or got[e] == pytest.approx(gap, abs=1e-6)
    dwell = serving.page_dwell_times(spark, tables).collect()
    by_page = defaultdict(list)
    pages = {r.event_id: r.page for r in events.select("event_id", "page").collect()}
    for e, gap in expected.items():
        if gap is not None:
            by_page[pages[e]].append(gap)
    assert {r.page: r.views for r in dwell} == {p: len(v) for p, v in by_page.items()}
    for r in dwell:
        assert _rank_ok(by_page[r.page], r.p50_seconds, 0.5) and _rank_ok(by_page[r.page], r.p95_seconds, 0.95)


def test_a_session_with_two_sources_counts_once(spark):
    # Made-up events: the second source buys what the first one carted.
    rows = [("s", "2026-03-02 10:00:00", "/a", "add_to_cart", "mail"), ("s", "2026-03-02 10:01:00", "/b", "purchase", None), ("t", "2026-03-02 11:00:00", "/a", "add_to_cart", "mail")]
    events = spark.createDataFrame(rows, "session_id string, ts string, page string, event_type string, utm_source string").selectExpr("*", "CAST(ts AS timestamp) AS event_ts")
    landed = sessions.landing_pages(events).collect()
    assert [(r.utm_source, r.page, r.sessions, r.bounces) for r in landed] == [("mail", "/a", 2, 1)]
    carted = sessions.cart_abandonment(events).collect()
    assert [(r.utm_source, r.carted_sessions, r.abandoned_sessions) for r in carted] == [("mail", 2, 1)]
