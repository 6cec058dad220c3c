"""Window metrics and reports on a small, hand-built set of cleaned events."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.functions.schemas import SERVING_EVENT
from eventide.operators import reports, sessions

T0 = datetime(2024, 1, 1, 10, 0, tzinfo=timezone.utc)

# Made-up events for the test: event_id, seconds after 10:00, type, user,
# session, page, device, country, latency, amount.
ROWS = [
    ("a", 0.0, "page_view", "u1", "s1", "/", "mobile", "GB", 100, "0.00"),
    ("b", 20.0, "page_view", "u2", "s2", "/", "desktop", "US", 0, "0.00"),
    ("c", 25.0, "page_view", "u2", "s2", "/", "desktop", "US", 50, "0.00"),
    ("d", 30.0, "click", "u1", "s1", "/", "mobile", "GB", 80, "5.00"),
    ("e", 40.0, "add_to_cart", "u1", "s1", "/products/laptop", "mobile", "GB", 90, "0.00"),
    ("f", 59.999, "purchase", "u1", "s1", "/checkout", "mobile", "GB", 150, "19.99"),
    ("g", 60.0, "purchase", "u2", "s3", "/checkout", "desktop", "US", 110, "100.01"),
    ("h", 130.0, "search", "u3", "s4", "/search", "unknown", "ZZ", 60, "0.00"),
]


@pytest.fixture(scope="module")
def served(spark):
    rows = [
        (i, t, T0 + timedelta(seconds=s), u, se, p, "", d, c, "direct", lat, Decimal(a), T0)
        for i, s, t, u, se, p, d, c, lat, a in ROWS
    ]
    return spark.createDataFrame(rows, SERVING_EVENT)


@pytest.fixture(scope="module")
def events(served):
    return served.withColumn("amount", F.col("amount").cast("double"))


def _at(minute: int) -> datetime:
    return datetime(2024, 1, 1, 10, minute)


def test_headline_figures(served):
    stats = reports.dashboard_stats(served).collect()[0]
    assert stats.revenue == Decimal("120.00")
    assert (stats.purchases, stats.sessions) == (2, 4)
    assert stats.cvr == pytest.approx(2 / 3)
    later = reports.conversion_rate(served, start=T0 + timedelta(minutes=1)).collect()[0]
    assert later.cvr == 0.0


def test_empty_range_gives_one_zero_row(served):
    start = end = datetime(2030, 1, 1, tzinfo=timezone.utc)
    assert reports.revenue_total(served, start, end).collect()[0].revenue == Decimal("0.00")
    assert reports.purchase_count(served, start, end).collect()[0].purchases == 0
    assert reports.session_count(served, start, end).collect()[0].sessions == 0
    assert reports.conversion_rate(served, start, end).collect()[0].cvr == 0.0


def test_top_pages_breaks_ties_by_page(served):
    rows = [tuple(r) for r in reports.top_pages(served, k=3).collect()]
    assert rows == [("/", 4, 2), ("/checkout", 2, 2), ("/products/laptop", 1, 1)]


def test_time_range_is_inclusive(served):
    end = T0 + timedelta(seconds=30)
    got = sorted(r.event_id for r in reports.events_in_range(served, T0, end).collect())
    assert got == ["a", "b", "c", "d"]


def test_session_reports(served):
    summary = {r.session_id: r for r in sessions.session_summary(served).collect()}
    s1 = summary["s1"]
    assert (s1.events, s1.users, s1.page_views, s1.purchases, s1.revenue) == (4, 1, 1, 1, Decimal("19.99"))
    stages = sessions.session_funnel_stages(served).collect()[0]
    assert (stages.sessions, stages.viewed, stages.clicked, stages.carted, stages.purchased) == (4, 2, 1, 1, 2)
    top = sessions.top_sessions(served, k=1).collect()[0]
    assert (top.session_id, top.events, top.share) == ("s1", 4, 0.5)
