"""Session and traffic-source reports over the serving table.

A session is the producer's `session_id` as stored, never derived from time
gaps. One session (a crawler) can hold a large share of all events; every
report here is a grouped aggregate, so Spark combines a hot session's rows
map-side, and distinct counts are planned by Spark on (group, value) pairs
first, which spreads even a hot session across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.reports import top_k, total_type


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _revenue() -> Column:
    total = F.sum(F.when(_is("purchase"), F.col("amount")))
    return F.coalesce(total, F.lit(0).cast(total_type()))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session id: events, time span, distinct users, page views, purchases, revenue."""
    return events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(_is("page_view")).alias("page_views"),
        F.count_if(_is("purchase")).alias("purchases"),
        _revenue().alias("revenue"),
    )


def session_funnel_stages(events: DataFrame) -> DataFrame:
    """Per UTC day: sessions, and sessions reaching each stage in any order.

    Rows are first reduced to one per (day, session) with a flag per stage,
    so the per-day counts are plain sums over sessions.
    """
    per_session = events.groupBy(F.to_date("event_ts").alias("day"), "session_id").agg(
        *[
            F.max(_is(t).cast("int")).alias(name)
            for t, name in [
                ("page_view", "viewed"),
                ("click", "clicked"),
                ("add_to_cart", "carted"),
                ("purchase", "purchased"),
            ]
        ]
    )
    return per_session.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["viewed", "clicked", "carted", "purchased"]],
    )


def top_sessions(events: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest sessions and their share of all events."""
    per_session = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))
    total = events.select(F.count(F.lit(1))).scalar()
    ranked = top_k(per_session, k, F.col("events"), ["session_id"])
    return ranked.select("session_id", "events", (F.col("events") / total).alias("share"))


def revenue_by_utm_source(events: DataFrame) -> DataFrame:
    """Per traffic source: exact distinct sessions, purchases and exact revenue."""
    return events.groupBy("utm_source").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(_is("purchase")).alias("purchases"),
        _revenue().alias("revenue"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Per UTC hour, how often each referrer led to each page.

    The referrer is taken as stored (a page path, an external address, or
    the empty string for direct visits); events without one are left out.
    """
    return (
        events.filter(F.col("referrer").isNotNull())
        .groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "referrer", "page")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def crawler_sessions(events: DataFrame, min_share: float = 0.01, max_per_minute: int = 30) -> DataFrame:
    """Sessions that look automated: a large share of all events, or a
    minute with more events than a person produces.

    Counts are reduced per (session, minute) first, so a hot session is
    spread over its minutes before the per-session step.
    """
    per_minute = events.groupBy("session_id", F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_session = per_minute.groupBy("session_id").agg(
        F.sum("n").alias("events"),
        F.max("n").alias("peak_per_minute"),
        F.count(F.lit(1)).alias("active_minutes"),
    )
    total = events.select(F.count(F.lit(1))).scalar()
    return per_session.withColumn("share", F.col("events") / total).filter(
        (F.col("share") >= min_share) | (F.col("peak_per_minute") > max_per_minute)
    ).select("session_id", "events", "share", "peak_per_minute", "active_minutes")


def utm_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and traffic source, sessions reaching each funnel stage."""
    stages = [("page_view", "viewed"), ("click", "clicked"), ("add_to_cart", "carted"), ("purchase", "purchased")]
    per_session = events.groupBy(F.to_date("event_ts").alias("day"), "utm_source", "session_id").agg(
        *[F.max(_is(t).cast("int")).alias(name) for t, name in stages]
    )
    return per_session.groupBy("day", "utm_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(name).cast("bigint").alias(name) for _, name in stages],
    )


def exit_pages(events: DataFrame) -> DataFrame:
    """Per UTC day, how many sessions ended on each page.

    A session's last page that day is the page of its latest event; events
    at the same instant are ordered by page, so the choice is stable. The
    latest event is a grouped `max` over (time, page), combined map-side.
    """
    last = events.groupBy(F.to_date("event_ts").alias("day"), "session_id").agg(
        F.max(F.struct("event_ts", "page")).alias("_last")
    )
    return last.groupBy("day", F.col("_last.page").alias("page")).agg(F.count(F.lit(1)).alias("exits"))


def _first_event() -> Column:
    """Time, page and source of a group's earliest event; a known source goes before none."""
    return F.min(F.struct("event_ts", "page", F.col("utm_source").isNull().alias("unknown"), "utm_source"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per UTC day and traffic source: sessions that added to the cart, those
    of them with no purchase that day, and the abandoned share.

    A session counts once a day, under the source of its first event."""
    per_session = events.groupBy(F.to_date("event_ts").alias("day"), "session_id").agg(
        _first_event().alias("_first"),
        F.max(_is("add_to_cart").cast("int")).alias("_carted"),
        F.max(_is("purchase").cast("int")).alias("_purchased"),
    )
    carted = per_session.filter(F.col("_carted") == 1)
    return carted.groupBy("day", F.col("_first.utm_source").alias("utm_source")).agg(
        F.count(F.lit(1)).alias("carted_sessions"),
        F.count_if(F.col("_purchased") == 0).alias("abandoned_sessions"),
    ).withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("carted_sessions"))


def landing_pages(events: DataFrame) -> DataFrame:
    """Per UTC day, traffic source and first page: sessions and bounces.

    A session's landing page that day is the page of its earliest event
    (ties by page), and its source is that event's; a bounce is a session
    with one event that day.
    """
    first = events.groupBy(F.to_date("event_ts").alias("day"), "session_id").agg(
        _first_event().alias("_first"),
        F.count(F.lit(1)).alias("_events"),
    )
    return first.groupBy("day", F.col("_first.utm_source").alias("utm_source"), F.col("_first.page").alias("page")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_events") == 1).alias("bounces"),
    )


def session_paths(events: DataFrame, depth: int = 3) -> DataFrame:
    """Per UTC day, how many sessions followed each path of first pages.

    A session's path is the pages of its first `depth` distinct (time, page)
    steps that day, in time order (ties by page), joined with " > "; shorter
    sessions have shorter paths. The limit on the rank is applied before the
    shuffle, so only the first steps of a crawler's session ever move.
    """
    keys = ["day", "session_id"]
    in_order = Window.partitionBy(*keys).orderBy("event_ts", "page")
    steps = events.select(F.to_date("event_ts").alias("day"), "session_id", "event_ts", "page")
    steps = steps.withColumn("_nth", F.dense_rank().over(in_order)).filter(F.col("_nth") <= depth)
    path = steps.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("_nth", "page"))).alias("_steps"))
    return path.groupBy("day", F.concat_ws(" > ", "_steps.page").alias("path")).agg(F.count(F.lit(1)).alias("sessions"))


def _next_event_gaps(events: DataFrame) -> DataFrame:
    """Each event with the seconds until its session's next event (null for the last).

    Events are ordered by time, then id. The successor is found within the
    event's (session, minute) bucket by a window; the last event of a bucket
    takes the first event of the session's next active minute, found by a
    window over one row per bucket. No task ever sorts a whole session, so a
    crawler's session is spread over its minutes.
    """
    rows = events.select(
        "session_id", "page", "event_ts", "event_id", F.date_trunc("minute", "event_ts").alias("_bucket")
    )
    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy("event_ts", "event_id")
    rows = rows.withColumn("_next_ts", F.lead("event_ts").over(in_bucket))
    buckets = rows.groupBy("session_id", "_bucket").agg(F.min("event_ts").alias("_first_ts"))
    following = Window.partitionBy("session_id").orderBy("_bucket")
    buckets = buckets.withColumn("_next_bucket_ts", F.lead("_first_ts").over(following)).drop("_first_ts")
    joined = rows.join(buckets, ["session_id", "_bucket"])
    next_ts = F.coalesce(F.col("_next_ts"), F.col("_next_bucket_ts"))
    gap = (F.unix_micros(next_ts) - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return joined.select("session_id", "page", "event_ts", "event_id", gap.alias("gap_seconds"))


def page_dwell_times(events: DataFrame) -> DataFrame:
    """Per page: how long sessions stayed before their next event.

    An event's dwell is the time until the same session's next event; the
    session's last event has none and is left out. `views` counts events
    with a dwell; p50 and p95 are approximate percentiles in seconds.
    """
    gaps = _next_event_gaps(events).filter(F.col("gap_seconds").isNotNull())
    return gaps.groupBy("page").agg(
        F.count(F.lit(1)).alias("views"),
        F.percentile_approx("gap_seconds", [0.5, 0.95]).alias("_p"),
    ).select("page", "views", F.col("_p")[0].alias("p50_seconds"), F.col("_p")[1].alias("p95_seconds"))


# Host of an absolute referrer URL: the part after "scheme://" up to the first
# "/", ":", "?" or "#".
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def referrer_channel(referrer: Column) -> Column:
    """`(direct)` for no referrer, the lower-cased host for an absolute URL,
    `(internal)` for anything else (a page of the shop)."""
    host = F.regexp_extract(referrer, REFERRER_HOST_PATTERN, 1)
    return (
        F.when(referrer.isNull() | (referrer == ""), F.lit("(direct)"))
        .when(host != "", F.lower(host))
        .otherwise(F.lit("(internal)"))
    )


def referrer_revenue(events: DataFrame) -> DataFrame:
    """Per channel of a session's first event: sessions, purchases and revenue.

    The channel is the referrer of the session's earliest event (ties by
    event id).
    """
    per_session = events.groupBy("session_id").agg(
        F.min(F.struct("event_ts", "event_id", "referrer")).alias("_first"),
        F.count_if(_is("purchase")).alias("_purchases"),
        F.sum(F.when(_is("purchase"), F.col("amount"))).alias("_revenue"),
    )
    return per_session.groupBy(referrer_channel(F.col("_first.referrer")).alias("channel")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_purchases").alias("purchases"),
        F.coalesce(F.sum("_revenue"), F.lit(0).cast(total_type())).alias("revenue"),
    )
