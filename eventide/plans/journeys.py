"""Reports on visitors' journeys and on traffic as a whole, over the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.operators import alerts, journeys
from eventide.sources.tables import read_table, serving_scan


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return serving_scan(spark, tables_dir)


def ordered_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that went through the funnel stages in order, and the median seconds of each step."""
    session.shared_dir(spark)
    return journeys.ordered_funnel(_events(spark, tables_dir))


def revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue per traffic source by first touch, last touch and evenly over all touches."""
    return journeys.revenue_attribution(_events(spark, tables_dir))


def carted_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of pages that the same sessions put into the cart, with their lift."""
    return journeys.carted_together(_events(spark, tables_dir))


def utm_referrer_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose traffic source disagrees with the host they first came from."""
    return journeys.utm_referrer_mismatch(_events(spark, tables_dir), read_table(spark, tables_dir, "referrer_sources"))


def traffic_alerts(spark: SparkSession, tables_dir: str, window_minutes: int = alerts.WINDOW_MINUTES, factor: float = alerts.FACTOR) -> DataFrame:
    """Minutes with far more or far fewer events than the hour before."""
    return alerts.traffic_alerts(_events(spark, tables_dir), window_minutes, factor)


# --- DuckDB statements of the same reports, over views named like the tables

ORDERED_FUNNEL_SQL = """
WITH a AS (SELECT session_id, min(event_ts) AS reached FROM served_events WHERE event_type = 'page_view' GROUP BY 1),
b AS (SELECT a.session_id, a.reached AS since, min(e.event_ts) AS reached FROM a JOIN served_events e
      ON e.session_id = a.session_id AND e.event_type = 'click' AND e.event_ts > a.reached GROUP BY 1, 2),
c AS (SELECT b.session_id, b.reached AS since, min(e.event_ts) AS reached FROM b JOIN served_events e
      ON e.session_id = b.session_id AND e.event_type = 'add_to_cart' AND e.event_ts > b.reached GROUP BY 1, 2),
d AS (SELECT c.session_id, c.reached AS since, min(e.event_ts) AS reached FROM c JOIN served_events e
      ON e.session_id = c.session_id AND e.event_type = 'purchase' AND e.event_ts > c.reached GROUP BY 1, 2),
s AS (SELECT 1 AS stage, 'page_view' AS event_type, count(*) AS sessions, NULL AS median FROM a
      UNION ALL SELECT 2, 'click', count(*), median((epoch_us(reached) - epoch_us(since)) / 1e6) FROM b
      UNION ALL SELECT 3, 'add_to_cart', count(*), median((epoch_us(reached) - epoch_us(since)) / 1e6) FROM c
      UNION ALL SELECT 4, 'purchase', count(*), median((epoch_us(reached) - epoch_us(since)) / 1e6) FROM d)
SELECT stage::INTEGER AS stage, event_type, sessions::BIGINT AS sessions,
       CASE WHEN stage = 1 THEN 1.0 ELSE coalesce(sessions / nullif(lag(sessions) OVER (ORDER BY stage), 0), 0) END::DOUBLE AS share,
       median::DOUBLE AS median_seconds
FROM s
"""

REVENUE_ATTRIBUTION_SQL = """
WITH touches AS (
    SELECT user_id, session_id, min(event_ts) AS start, arg_min(event_id, (event_ts, event_id)) AS event_id,
           first(utm_source ORDER BY event_ts, event_id) AS utm_source
    FROM served_events GROUP BY 1, 2),
pairs AS (
    SELECT p.event_id, p.amount, t.utm_source, count(*) OVER (PARTITION BY p.event_id) AS touches,
           row_number() OVER (PARTITION BY p.event_id ORDER BY t.start, t.event_id) AS nth
    FROM served_events p JOIN touches t
      ON t.user_id = p.user_id AND t.start <= p.event_ts AND (p.user_id <> '' OR t.session_id = p.session_id)
    WHERE p.event_type = 'purchase' AND p.amount IS NOT NULL)
SELECT utm_source, coalesce(sum(amount) FILTER (WHERE nth = 1), 0)::DECIMAL(22, 2) AS first_touch,
       coalesce(sum(amount) FILTER (WHERE nth = touches), 0)::DECIMAL(22, 2) AS last_touch,
       sum(amount::DOUBLE / touches) AS linear
FROM pairs GROUP BY 1
"""

CARTED_TOGETHER_SQL = """
WITH carts AS (SELECT DISTINCT session_id, page FROM served_events WHERE event_type = 'add_to_cart'),
pages AS (SELECT page, count(*) AS n FROM carts GROUP BY 1)
SELECT a.page AS page_a, b.page AS page_b, count(*)::BIGINT AS sessions,
       count(*) * (SELECT count(DISTINCT session_id) FROM carts)::DOUBLE / (any_value(pa.n)::DOUBLE * any_value(pb.n)) AS lift
FROM carts a JOIN carts b ON a.session_id = b.session_id AND a.page < b.page
JOIN pages pa ON pa.page = a.page JOIN pages pb ON pb.page = b.page
GROUP BY 1, 2
"""

UTM_REFERRER_MISMATCH_SQL = r"""
WITH firsts AS (
    SELECT session_id, unnest(first({'ts': event_ts, 'referrer': referrer, 'utm_source': utm_source} ORDER BY event_ts, event_id))
    FROM served_events GROUP BY 1),
hosts AS (
    SELECT session_id, ts, utm_source, CASE WHEN coalesce(referrer, '') = '' THEN ''
           WHEN regexp_matches(referrer, '^https?://', 'i')
           THEN lower(regexp_replace(regexp_replace(regexp_extract(referrer, '^https?://([^/?#]*)', 1, 'i'), '^.*@', ''), ':[0-9]*$', '')) END AS host
    FROM firsts)
SELECT session_id, ts AT TIME ZONE 'UTC' AS first_event_ts, host AS referrer_host, utm_source
FROM hosts
WHERE host IN (SELECT lower(host) FROM referrer_sources) AND utm_source IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM referrer_sources r WHERE lower(r.host) = hosts.host AND r.utm_source = hosts.utm_source)
"""

TRAFFIC_ALERTS_SQL = """
WITH counts AS (SELECT floor(epoch(event_ts) / 60)::BIGINT AS m, count(*) AS n FROM served_events GROUP BY 1),
minutes AS (SELECT DISTINCT m + i AS m FROM counts, range(61) AS r(i)),
series AS (SELECT m, coalesce(n, 0) AS events FROM minutes LEFT JOIN counts USING (m)),
judged AS (SELECT m, events, coalesce(sum(events) OVER (ORDER BY m RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / 60 AS baseline FROM series)
SELECT make_timestamp(m * 60000000) AS minute, events::BIGINT AS events, baseline::DOUBLE AS baseline,
       CASE WHEN events > 2 * baseline THEN 'spike' ELSE 'drop' END AS kind
FROM judged
WHERE m BETWEEN (SELECT min(m) + 60 FROM counts) AND (SELECT max(m) FROM counts) AND (events > 2 * baseline OR events < baseline / 2)
"""
