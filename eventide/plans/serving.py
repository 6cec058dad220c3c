"""Reports over the serving table of individual events.

Time-ranged reports take `start` and `end` (inclusive; None leaves a side
open, so the default covers the whole table). The dashboard's own default,
the last 15 minutes, is `eventide.functions.time.last_minutes(15)`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.operators import diagnostics, reports, sessions
from eventide.sources.tables import serving_scan

Bound = datetime | None

EVENTS_PER_MINUTE_VIEW = "events_per_minute"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return serving_scan(spark, tables_dir, "served_events")


def event_volume(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Events per minute and type in the range, oldest first, in long form (time,
    metric, value) for the volume chart.
    """
    return reports.event_volume(_events(spark, tables_dir), start, end)


def event_volume_wide(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Events per minute in the range with one column per known event type; other
    types still make their minute appear.
    """
    return reports.event_volume_wide(_events(spark, tables_dir), start, end)


def minute_activity(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Per minute and event type in the range: events, distinct sessions and the sum of
    amounts.
    """
    return reports.minute_activity(_events(spark, tables_dir), start, end)


def revenue_total(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Exact decimal sum of purchase amounts in the range; 0.00 when there are
    none.
    """
    return reports.revenue_total(_events(spark, tables_dir), start, end)


def purchase_count(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Number of purchase events in the range."""
    return reports.purchase_count(_events(spark, tables_dir), start, end)


def session_count(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Exact number of distinct session ids with an event in the range."""
    return reports.session_count(_events(spark, tables_dir), start, end)


def conversion_rate(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Purchase events divided by page-view events in the range; 0.0 without page
    views.
    """
    return reports.conversion_rate(_events(spark, tables_dir), start, end)


def dashboard_stats(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """The dashboard's four headline figures (revenue, purchases, sessions, cvr) in
    one row and one pass.
    """
    return reports.dashboard_stats(_events(spark, tables_dir), start, end)


def top_pages(
    spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None, k: int = 10
) -> DataFrame:
    """The k pages with the most events in the range, with exact distinct users;
    ties by page.
    """
    return reports.top_pages(_events(spark, tables_dir), start, end, k)


def events_in_range(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Drill-down: every served event whose event time falls in the range."""
    return reports.events_in_range(_events(spark, tables_dir), start, end)


def events_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting view, also registered as the temp view `events_per_minute`."""
    view = reports.events_per_minute(_events(spark, tables_dir))
    view.createOrReplaceTempView(EVENTS_PER_MINUTE_VIEW)
    return spark.table(EVENTS_PER_MINUTE_VIEW)


def daily_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and exact revenue per UTC day and stored country."""
    return reports.daily_revenue_by_country(_events(spark, tables_dir))


def funnel_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1-minute funnel rebuilt from the serving table (exact revenue)."""
    return reports.funnel_from_events(_events(spark, tables_dir))


def revenue_by_utm_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions, purchases and exact revenue per traffic source."""
    return sessions.revenue_by_utm_source(_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session id: span, events, users, page views, purchases and
    revenue.
    """
    return sessions.session_summary(_events(spark, tables_dir))


def session_funnel_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, sessions that reached each funnel stage, in any order."""
    return sessions.session_funnel_stages(_events(spark, tables_dir))


def top_sessions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest sessions and their share of all events, to spot crawlers and
    skew.
    """
    return sessions.top_sessions(_events(spark, tables_dir), k)


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how often each referrer led to each page."""
    return sessions.page_transitions(_events(spark, tables_dir))


def crawler_sessions(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01, max_per_minute: int = 30
) -> DataFrame:
    """Sessions with a large share of all events or a burst no person produces."""
    return sessions.crawler_sessions(_events(spark, tables_dir), min_share, max_per_minute)


def utm_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and traffic source, sessions reaching each funnel stage."""
    return sessions.utm_funnel_daily(_events(spark, tables_dir))


def exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, how many sessions ended on each page."""
    return sessions.exit_pages(_events(spark, tables_dir))


def landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, traffic source and first page: sessions and one-event bounces."""
    return sessions.landing_pages(_events(spark, tables_dir))


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, sessions per path of their first three pages."""
    return sessions.session_paths(_events(spark, tables_dir))


def page_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: events followed by another of the same session, and the
    approximate median and 95th percentile of the time until it."""
    return sessions.page_dwell_times(_events(spark, tables_dir))


def hourly_conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and device: page views, purchases and purchases per page view."""
    return reports.hourly_conversion_by_device(_events(spark, tables_dir))


def referrer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, purchases and revenue per referrer channel of each session's first event."""
    return sessions.referrer_revenue(_events(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and traffic source, sessions that carted and did not buy."""
    return sessions.cart_abandonment(_events(spark, tables_dir))


def ingest_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of event time: rows and approximate p50/p95/p99 of the load delay
    in seconds.
    """
    return diagnostics.ingest_delay_percentiles(_events(spark, tables_dir))


def latency_percentiles_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: rows with a latency and its approximate median and 95th
    percentile.
    """
    return diagnostics.latency_percentiles_by_page(_events(spark, tables_dir))


def approx_sessions_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: exact events and estimated distinct sessions and users."""
    return diagnostics.approx_sessions_per_minute(_events(spark, tables_dir))


def device_country_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored (device, country) pair with its events, flagged when not in
    normalised form.
    """
    return diagnostics.device_country_values(_events(spark, tables_dir))


def empty_minutes(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Minutes without a served event; open bounds take the table's span."""
    return diagnostics.empty_minutes(spark, _events(spark, tables_dir), start, end)


# --- DuckDB statements of the same reports, over a view `served_events` -----
# Times are returned as naive UTC timestamps.

EVENT_VOLUME_SQL = """
SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS time,
       event_type AS metric,
       count(*)::BIGINT AS value
FROM served_events
GROUP BY 1, 2
ORDER BY 1, 2
"""

EVENT_VOLUME_WIDE_SQL = """
SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS time,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_view,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS click,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_cart,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase,
       count(*) FILTER (WHERE event_type = 'search')::BIGINT AS search
FROM served_events
GROUP BY 1
ORDER BY 1
"""

REVENUE_TOTAL_SQL = """
SELECT coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(22,2) AS revenue
FROM served_events
"""

PURCHASE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM served_events
"""

SESSION_COUNT_SQL = """
SELECT count(DISTINCT session_id)::BIGINT AS sessions
FROM served_events
"""

CONVERSION_RATE_SQL = """
SELECT coalesce(count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE
                / nullif(count(*) FILTER (WHERE event_type = 'page_view'), 0), 0.0) AS cvr
FROM served_events
"""

DASHBOARD_STATS_SQL = """
SELECT coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(22,2) AS revenue,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(DISTINCT session_id)::BIGINT AS sessions,
       coalesce(count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE
                / nullif(count(*) FILTER (WHERE event_type = 'page_view'), 0), 0.0) AS cvr
FROM served_events
"""

TOP_PAGES_SQL = """
SELECT page, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM served_events
GROUP BY page
ORDER BY events DESC, page ASC
LIMIT 10
"""

EVENTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute,
       event_type,
       count(*)::BIGINT AS events
FROM served_events
GROUP BY 1, 2
ORDER BY 1 DESC, 2
"""

EVENTS_IN_RANGE_SQL = """
SELECT event_id, event_type, event_ts AT TIME ZONE 'UTC' AS event_ts, user_id, session_id, page,
       referrer, device, country, utm_source, latency_ms, amount,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM served_events
"""

DAILY_REVENUE_BY_COUNTRY_SQL = """
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       country,
       count(*)::BIGINT AS purchases,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
FROM served_events
WHERE event_type = 'purchase'
GROUP BY 1, 2
"""

FUNNEL_BACKFILL_SQL = """
SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS window_start,
       date_trunc('minute', event_ts AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(22,2) AS revenue
FROM served_events
GROUP BY 1, 2
"""

REVENUE_BY_UTM_SOURCE_SQL = """
SELECT utm_source,
       count(DISTINCT session_id)::BIGINT AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(22,2) AS revenue
FROM served_events
GROUP BY utm_source
"""

SESSION_SUMMARY_SQL = """
SELECT session_id,
       count(*)::BIGINT AS events,
       min(event_ts) AT TIME ZONE 'UTC' AS first_event_ts,
       max(event_ts) AT TIME ZONE 'UTC' AS last_event_ts,
       count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(22,2) AS revenue
FROM served_events
GROUP BY session_id
"""

SESSION_FUNNEL_STAGES_SQL = """
WITH per_session AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           session_id,
           max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS viewed,
           max(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) AS clicked,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS carted,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
    FROM served_events
    GROUP BY 1, 2
)
SELECT day,
       count(*)::BIGINT AS sessions,
       sum(viewed)::BIGINT AS viewed,
       sum(clicked)::BIGINT AS clicked,
       sum(carted)::BIGINT AS carted,
       sum(purchased)::BIGINT AS purchased
FROM per_session
GROUP BY day
"""

TOP_SESSIONS_SQL = """
SELECT session_id,
       count(*)::BIGINT AS events,
       count(*)::DOUBLE / (SELECT count(*) FROM served_events) AS share
FROM served_events
GROUP BY session_id
ORDER BY events DESC, session_id ASC
LIMIT 20
"""

DEVICE_COUNTRY_VALUES_SQL = """
SELECT device, country, count(*)::BIGINT AS events,
       coalesce(device IS NOT NULL AND country IS NOT NULL
                AND device = lower(device) AND country = upper(country)
                AND NOT regexp_matches(device, '^[\\s\\p{Z}]|[\\s\\p{Z}]$')
                AND NOT regexp_matches(country, '^[\\s\\p{Z}]|[\\s\\p{Z}]$'), false) AS normalised
FROM served_events
GROUP BY device, country
"""

EMPTY_MINUTES_SQL = """
WITH bounds AS (
    SELECT min(event_ts AT TIME ZONE 'UTC') AS lo, max(event_ts AT TIME ZONE 'UTC') AS hi
    FROM served_events
),
grid AS (
    SELECT unnest(generate_series(
        CASE WHEN date_trunc('minute', lo) = lo THEN lo ELSE date_trunc('minute', lo) + INTERVAL 1 MINUTE END,
        hi, INTERVAL 1 MINUTE)) AS minute
    FROM bounds
),
busy AS (
    SELECT DISTINCT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute FROM served_events
)
SELECT grid.minute FROM grid ANTI JOIN busy ON grid.minute = busy.minute
"""

PAGE_TRANSITIONS_SQL = """
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS hour, referrer, page,
       count(*)::BIGINT AS transitions
FROM served_events
WHERE referrer IS NOT NULL
GROUP BY 1, 2, 3
"""

CRAWLER_SESSIONS_SQL = """
WITH per_minute AS (
    SELECT session_id, date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute, count(*) AS n
    FROM served_events
    GROUP BY 1, 2
),
per_session AS (
    SELECT session_id, sum(n)::BIGINT AS events, max(n)::BIGINT AS peak_per_minute,
           count(*)::BIGINT AS active_minutes
    FROM per_minute
    GROUP BY session_id
)
SELECT session_id, events, events::DOUBLE / (SELECT count(*) FROM served_events) AS share,
       peak_per_minute, active_minutes
FROM per_session
WHERE events::DOUBLE / (SELECT count(*) FROM served_events) >= 0.01 OR peak_per_minute > 30
"""

UTM_FUNNEL_DAILY_SQL = """
WITH per_session AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, utm_source, session_id,
           max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS viewed,
           max(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) AS clicked,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS carted,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
    FROM served_events
    GROUP BY 1, 2, 3
)
SELECT day, utm_source, count(*)::BIGINT AS sessions,
       sum(viewed)::BIGINT AS viewed, sum(clicked)::BIGINT AS clicked,
       sum(carted)::BIGINT AS carted, sum(purchased)::BIGINT AS purchased
FROM per_session
GROUP BY day, utm_source
"""

EXIT_PAGES_SQL = """
WITH last AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, session_id,
           max({'t': event_ts, 'p': page}) AS last_event
    FROM served_events
    GROUP BY 1, 2
)
SELECT day, last_event.p AS page, count(*)::BIGINT AS exits
FROM last
GROUP BY 1, 2
"""

CART_ABANDONMENT_SQL = """
WITH per_session AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, session_id,
           min({'t': event_ts, 'p': page, 'n': utm_source IS NULL, 's': utm_source}) AS first_event,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS carted,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
    FROM served_events
    GROUP BY 1, 2
)
SELECT day, first_event.s AS utm_source,
       count(*)::BIGINT AS carted_sessions,
       count(*) FILTER (WHERE purchased = 0)::BIGINT AS abandoned_sessions,
       (count(*) FILTER (WHERE purchased = 0))::DOUBLE / count(*) AS abandonment_rate
FROM per_session
WHERE carted = 1
GROUP BY 1, 2
"""

LANDING_PAGES_SQL = """
WITH first AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, session_id,
           min({'t': event_ts, 'p': page, 'n': utm_source IS NULL, 's': utm_source}) AS first_event, count(*) AS events
    FROM served_events
    GROUP BY 1, 2
)
SELECT day, first_event.s AS utm_source, first_event.p AS page,
       count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE events = 1)::BIGINT AS bounces
FROM first
GROUP BY 1, 2, 3
"""

SESSION_PATHS_SQL = """
WITH steps AS (
    SELECT DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, session_id, event_ts, page
    FROM served_events
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, session_id ORDER BY event_ts, page) AS step
    FROM steps
),
paths AS (
    SELECT day, session_id, string_agg(page, ' > ' ORDER BY step) AS path
    FROM ranked
    WHERE step <= 3
    GROUP BY day, session_id
)
SELECT day, path, count(*)::BIGINT AS sessions
FROM paths
GROUP BY day, path
"""

HOURLY_CONVERSION_BY_DEVICE_SQL = """
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS hour, device,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE
                / nullif(count(*) FILTER (WHERE event_type = 'page_view'), 0), 0.0) AS cvr
FROM served_events
GROUP BY 1, 2
"""

REFERRER_REVENUE_SQL = """
WITH first AS (
    SELECT session_id, min({'t': event_ts, 'i': event_id, 'r': referrer}) AS f
    FROM served_events
    GROUP BY session_id
),
channel AS (
    SELECT session_id,
           CASE WHEN f.r IS NULL OR f.r = '' THEN '(direct)'
                WHEN regexp_extract(f.r, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1) <> ''
                     THEN lower(regexp_extract(f.r, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1))
                ELSE '(internal)' END AS channel
    FROM first
),
per_session AS (
    SELECT session_id,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           sum(amount) FILTER (WHERE event_type = 'purchase') AS revenue
    FROM served_events
    GROUP BY session_id
)
SELECT channel, count(*)::BIGINT AS sessions, sum(purchases)::BIGINT AS purchases,
       coalesce(sum(revenue), 0)::DECIMAL(32,2) AS revenue
FROM channel JOIN per_session USING (session_id)
GROUP BY channel
"""
