"""Each query with a SQL statement agrees with it, row for row, in DuckDB."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from eventide.plans import  serving, snapshots
from tests.helpers import assert_same_rows, duckdb_rows_in_range


RANGED = [
    (serving.event_volume, serving.EVENT_VOLUME_SQL, True),
    (serving.event_volume_wide, serving.EVENT_VOLUME_WIDE_SQL, True),
    (serving.revenue_total, serving.REVENUE_TOTAL_SQL, True),
    (serving.purchase_count, serving.PURCHASE_COUNT_SQL, True),
    (serving.session_count, serving.SESSION_COUNT_SQL, True),
    (serving.conversion_rate, serving.CONVERSION_RATE_SQL, True),
    (serving.dashboard_stats, serving.DASHBOARD_STATS_SQL, True),
    (serving.top_pages, serving.TOP_PAGES_SQL, True),
    (serving.events_in_range, serving.EVENTS_IN_RANGE_SQL, False),
    (snapshots.funnel_series, snapshots.FUNNEL_SERIES_SQL, True),
    (snapshots.top_device_country, snapshots.TOP_DEVICE_COUNTRY_SQL, True),
    (snapshots.device_country_log_totals, snapshots.DEVICE_COUNTRY_LOG_TOTALS_SQL, True),
    (snapshots.page_latency_series, snapshots.PAGE_LATENCY_SERIES_SQL, False),
]

# The dashboard's 15-minute window, an hour, and one instant at a window start.
RANGES = [
    ("15min", datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc), datetime(2026, 3, 2, 12, 15, tzinfo=timezone.utc)),
    ("hour", datetime(2026, 3, 2, 6, 30, 15, tzinfo=timezone.utc), datetime(2026, 3, 2, 7, 30, 15, tzinfo=timezone.utc)),
    ("instant", datetime(2026, 3, 2, 9, 5, tzinfo=timezone.utc), datetime(2026, 3, 2, 9, 5, tzinfo=timezone.utc)),
]


@pytest.mark.parametrize("label,start,end", RANGES, ids=[r[0] for r in RANGES])
@pytest.mark.parametrize("query,sql,ordered", RANGED, ids=[c[0].__name__ for c in RANGED])
def test_ranged_query_matches_sql(spark, sf001, label, start, end, query, sql, ordered):
    df = query(spark, sf001, start, end)
    cols, expected = duckdb_rows_in_range(sf001, sql, start, end)
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    if ordered and query.__name__ == "event_volume":
        assert [r[0] for r in actual] == [r[0] for r in expected]
        ordered = False
    assert_same_rows(actual, expected, ordered=ordered)
