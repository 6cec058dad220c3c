"""Reports over the snapshot logs of the 1-minute metrics.

The logs hold every running total a stream emitted; these reports reduce
them to the latest snapshot per key first (except the log-totals report,
which reproduces a dashboard that sums the raw log).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import reports
from eventide.operators import snapshots as snap
from eventide.functions.json_codec import encode_object
from eventide.sources.sinks import has_rows
from eventide.sources.tables import read_table, serving_scan

Bound = datetime | None

FUNNEL = "funnel_snapshots"
DEVICE_COUNTRY = "device_country_snapshots"
PAGE_METRICS = "page_metric_snapshots"

FUNNEL_MESSAGE_FIELDS = [
    "window_start",
    "window_end",
    "page_views",
    "clicks",
    "add_to_carts",
    "purchases",
    "revenue",
]


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, name)


def latest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel log reduced to its latest snapshot per minute window."""
    return snap.latest(_log(spark, tables_dir, FUNNEL), snap.log_keys("funnel"))


def latest_device_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device × country log reduced to its latest snapshot per window, device
    and country.
    """
    return snap.latest(_log(spark, tables_dir, DEVICE_COUNTRY), snap.log_keys("device_country"))


def latest_page_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-metric log reduced to its latest snapshot per window, page and
    event type.
    """
    return snap.latest(_log(spark, tables_dir, PAGE_METRICS), snap.log_keys("page_metrics"))


def replayed_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches written more than once, across the three logs."""
    parts = [
        snap.replayed_batches(_log(spark, tables_dir, FUNNEL), "funnel"),
        snap.replayed_batches(_log(spark, tables_dir, DEVICE_COUNTRY), "device_country"),
        snap.replayed_batches(_log(spark, tables_dir, PAGE_METRICS), "page_metrics"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def encode_funnel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated-topic messages for every funnel snapshot row (no batch id)."""
    log = _log(spark, tables_dir, FUNNEL)
    return log.select(F.lit("funnel").alias("key"), encode_object(FUNNEL_MESSAGE_FIELDS).alias("value"))


def funnel_series(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Latest funnel snapshot per window in the range, oldest first, for the funnel
    chart.
    """
    return reports.funnel_series(_log(spark, tables_dir, FUNNEL), start, end)


def top_device_country(
    spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None, k: int = 20
) -> DataFrame:
    """The k device × country pairs with the most events in the range, from the
    latest snapshots.
    """
    return reports.top_device_country(_log(spark, tables_dir, DEVICE_COUNTRY), start, end, k)


def device_country_log_totals(
    spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None, k: int = 20
) -> DataFrame:
    """The same ranking summed over every logged snapshot, repeats included, as a
    dashboard reading the raw log shows it.
    """
    return reports.device_country_log_totals(_log(spark, tables_dir, DEVICE_COUNTRY), start, end, k)


def page_latency_series(spark: SparkSession, tables_dir: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Latest mean page-view latency per window and page in the range, for the
    latency chart.
    """
    return reports.page_latency_series(_log(spark, tables_dir, PAGE_METRICS), start, end)


def cvr_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases divided by page views per window, from the latest funnel
    snapshots.
    """
    return reports.cvr_per_minute(_log(spark, tables_dir, FUNNEL))


def funnel_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest funnel snapshots rolled up to UTC hours."""
    return reports.funnel_hourly(_log(spark, tables_dir, FUNNEL))


def device_country_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest device × country snapshots rolled up to UTC hours."""
    return reports.device_country_hourly(_log(spark, tables_dir, DEVICE_COUNTRY))


def page_metrics_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest page metrics rolled up to UTC hours, mean latency weighted by events."""
    return reports.page_metrics_hourly(_log(spark, tables_dir, PAGE_METRICS))


def funnel_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes where the streamed funnel and the serving table disagree."""
    log = _log(spark, tables_dir, FUNNEL)
    return reports.funnel_reconciliation(log, serving_scan(spark, tables_dir, "served_events"))


# --- DuckDB statements of the same reports, over views named like the logs --
# The latest snapshot per key is the row with the highest batch id; rows tied
# on it are ordered by their remaining columns (largest first, nulls last),
# the same tie-break the Spark reduction applies. Times are naive UTC.

_LATEST_FUNNEL = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY window_start
        ORDER BY batch_id DESC, window_end DESC NULLS LAST, page_views DESC NULLS LAST,
                 clicks DESC NULLS LAST, add_to_carts DESC NULLS LAST, purchases DESC NULLS LAST,
                 revenue DESC NULLS LAST) AS _rn
    FROM funnel_snapshots)
WHERE _rn = 1
"""

_LATEST_DEVICE_COUNTRY = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY window_start, device, country
        ORDER BY batch_id DESC, window_end DESC NULLS LAST, event_count DESC NULLS LAST,
                 purchases DESC NULLS LAST, revenue DESC NULLS LAST) AS _rn
    FROM device_country_snapshots)
WHERE _rn = 1
"""

_LATEST_PAGE_METRICS = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY window_start, page, event_type
        ORDER BY batch_id DESC, window_end DESC NULLS LAST, event_count DESC NULLS LAST,
                 unique_users DESC NULLS LAST, unique_sessions DESC NULLS LAST,
                 avg_latency_ms DESC NULLS LAST, total_amount DESC NULLS LAST) AS _rn
    FROM page_metric_snapshots)
WHERE _rn = 1
"""

LATEST_FUNNEL_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       page_views, clicks, add_to_carts, purchases, revenue, batch_id
FROM ({_LATEST_FUNNEL})
"""

LATEST_DEVICE_COUNTRY_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       device, country, event_count, purchases, revenue, batch_id
FROM ({_LATEST_DEVICE_COUNTRY})
"""

LATEST_PAGE_METRICS_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       page, event_type, event_count, unique_users, unique_sessions, avg_latency_ms, total_amount, batch_id
FROM ({_LATEST_PAGE_METRICS})
"""

REPLAYED_SNAPSHOT_ROWS_SQL = """
WITH per_key AS (
    SELECT 'funnel' AS log, batch_id, count(*) AS n FROM funnel_snapshots
    GROUP BY batch_id, window_start
    UNION ALL
    SELECT 'device_country', batch_id, count(*) FROM device_country_snapshots
    GROUP BY batch_id, window_start, device, country
    UNION ALL
    SELECT 'page_metrics', batch_id, count(*) FROM page_metric_snapshots
    GROUP BY batch_id, window_start, page, event_type
)
SELECT log, batch_id, count(*)::BIGINT AS repeated_keys, sum(n - 1)::BIGINT AS extra_rows
FROM per_key
WHERE n > 1
GROUP BY log, batch_id
"""

FUNNEL_SERIES_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS time, page_views, clicks, add_to_carts, purchases, revenue
FROM ({_LATEST_FUNNEL})
ORDER BY time
"""

TOP_DEVICE_COUNTRY_SQL = f"""
SELECT device, country, sum(event_count)::BIGINT AS events, sum(purchases)::BIGINT AS purchases,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM ({_LATEST_DEVICE_COUNTRY})
GROUP BY device, country
ORDER BY events DESC, device ASC, country ASC
LIMIT 20
"""

DEVICE_COUNTRY_LOG_TOTALS_SQL = """
SELECT device, country, sum(event_count)::BIGINT AS events, sum(purchases)::BIGINT AS purchases,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM device_country_snapshots
GROUP BY device, country
ORDER BY events DESC, device ASC, country ASC
LIMIT 20
"""

PAGE_LATENCY_SERIES_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS time, page AS metric, avg_latency_ms AS value
FROM ({_LATEST_PAGE_METRICS})
WHERE event_type = 'page_view'
"""

CVR_PER_MINUTE_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS time,
       coalesce(purchases::DOUBLE / nullif(page_views, 0), 0.0) AS cvr
FROM ({_LATEST_FUNNEL})
"""

FUNNEL_HOURLY_SQL = f"""
SELECT date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour,
       count(*)::BIGINT AS windows,
       sum(page_views)::BIGINT AS page_views, sum(clicks)::BIGINT AS clicks,
       sum(add_to_carts)::BIGINT AS add_to_carts, sum(purchases)::BIGINT AS purchases,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM ({_LATEST_FUNNEL})
GROUP BY 1
"""

DEVICE_COUNTRY_HOURLY_SQL = f"""
SELECT date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour, device, country,
       sum(event_count)::BIGINT AS event_count, sum(purchases)::BIGINT AS purchases,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM ({_LATEST_DEVICE_COUNTRY})
GROUP BY 1, 2, 3
"""

PAGE_METRICS_HOURLY_SQL = f"""
SELECT date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour, page, event_type,
       sum(event_count)::BIGINT AS event_count,
       sum(avg_latency_ms * event_count) FILTER (WHERE avg_latency_ms IS NOT NULL)
         / nullif(sum(event_count) FILTER (WHERE avg_latency_ms IS NOT NULL), 0)::DOUBLE AS avg_latency_ms,
       sum(total_amount)::DECIMAL(24,2) AS total_amount
FROM ({_LATEST_PAGE_METRICS})
GROUP BY 1, 2, 3
"""

FUNNEL_RECONCILIATION_SQL = f"""
WITH stream AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, page_views, clicks, add_to_carts, purchases, revenue
    FROM ({_LATEST_FUNNEL})
),
tbl AS (
    SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS window_start,
           count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views,
           count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
           count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_carts,
           count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
           coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(22,2) AS revenue
    FROM served_events
    GROUP BY 1
)
SELECT coalesce(s.window_start, t.window_start) AS window_start,
       s.page_views AS stream_page_views, t.page_views AS table_page_views,
       s.clicks AS stream_clicks, t.clicks AS table_clicks,
       s.add_to_carts AS stream_add_to_carts, t.add_to_carts AS table_add_to_carts,
       s.purchases AS stream_purchases, t.purchases AS table_purchases,
       s.revenue AS stream_revenue, t.revenue AS table_revenue
FROM stream s FULL OUTER JOIN tbl t ON s.window_start = t.window_start
WHERE s.page_views IS DISTINCT FROM t.page_views
   OR s.clicks IS DISTINCT FROM t.clicks
   OR s.add_to_carts IS DISTINCT FROM t.add_to_carts
   OR s.purchases IS DISTINCT FROM t.purchases
   OR s.revenue IS DISTINCT FROM t.revenue
"""


def compact_log(
    spark: SparkSession, tables_dir: str, log_table: str, target_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Write a snapshot log's latest rows as a table keyed like the log.

    Reports can then read one row per key instead of reducing the whole
    append-only log each time. Each compaction goes to its own folder,
    `through_batch=<n>` for the highest batch id it covers; when that folder
    already holds rows the log has not grown and nothing is written. Older
    compactions are left in place. Returns the compaction covering the log.
    """
    names = {FUNNEL: "funnel", DEVICE_COUNTRY: "device_country", PAGE_METRICS: "page_metrics"}
    keys = snap.log_keys(names[log_table])
    log = _log(spark, tables_dir, log_table)
    through = log.agg(F.max("batch_id")).first()[0]
    folder = f"{target_path.rstrip('/')}/through_batch={through}"
    if not has_rows(spark, folder, fmt):
        snap.latest(log, keys).repartition("window_start").write.format(fmt).mode("append").save(folder)
    return spark.read.format(fmt).load(folder)
