"""Physical plans: no Python in the hot path, filters and projections pushed down."""

from __future__ import annotations

import contextlib
import inspect
import io
from datetime import datetime, timezone

import pytest

from eventide.plans import ingest, serving, snapshots


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_range_reaches_the_scan(spark, sf0001):
    start = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)
    end = datetime(2026, 3, 2, 11, tzinfo=timezone.utc)
    text = plan_text(serving.event_volume(spark, sf0001, start, end))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "event_ts" in pushed[0] and "GreaterThanOrEqual" in pushed[0]
    text = plan_text(snapshots.funnel_series(spark, sf0001, start, end))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "window_start" in pushed[0]


def test_raw_funnel_reads_only_the_payload(spark, sf0001):
    text = plan_text(ingest.funnel_from_raw(spark, sf0001))
    schemas = [line.strip() for line in text.splitlines() if "ReadSchema" in line]
    assert schemas == ["ReadSchema: struct<value:binary>"]


def test_reports_read_only_their_columns(spark, sf0001):
    text = plan_text(serving.top_pages(spark, sf0001))
    schemas = [line.strip() for line in text.splitlines() if "ReadSchema" in line]
    assert schemas == ["ReadSchema: struct<user_id:string,page:string>"]


def test_latest_snapshot_is_a_grouped_aggregate(spark, sf0001):
    text = plan_text(snapshots.latest_page_metrics(spark, sf0001))
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert "Window" not in text


def test_payload_is_parsed_once(spark, sf0001):
    text = plan_text(ingest.clean_events(spark, sf0001))
    assert text.count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [serving.session_summary, serving.top_sessions, serving.crawler_sessions, serving.revenue_by_utm_source, ingest.top_message_keys],
    ids=lambda j: j.__name__,
)
def test_hot_keys_are_combined_before_the_shuffle(spark, sf0001, job):
    """A session or key holding a large share of rows is reduced map-side first."""
    text = plan_text(job(spark, sf0001))
    first_exchange = text.index("Exchange")
    assert "HashAggregate" in text[:first_exchange] or "partial_" in text
