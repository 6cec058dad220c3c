"""Dashboard and reporting queries over the serving tables.

Time-ranged reports take `start` and `end` (inclusive instants; None leaves
a side open) and filter before anything else, with plain comparisons that
reach the Parquet scan. Reports on the event table test `event_ts`; reports
on the 1-minute tables test `window_start`, so a window is wholly in or out.
Top-k reports break ties by their group keys ascending, so they are stable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import in_range
from eventide.functions.validation import EVENT_TYPES
from eventide.operators import snapshots

Bound = datetime | None


def time_range(df: DataFrame, column: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Rows whose `column` lies in [start, end]; open bounds do not filter."""
    if start is None and end is None:
        return df
    return df.filter(in_range(F.col(column), start, end))


def order_by_time(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Rows in time order, oldest first unless `descending`."""
    return df.orderBy(F.col(column).desc() if descending else F.col(column).asc())


def top_k(df: DataFrame, k: int, by: Column, tiebreak: list[str]) -> DataFrame:
    """The k largest rows by `by`, ties by `tiebreak` ascending.

    `orderBy(...).limit(k)` plans as TakeOrderedAndProject: each task keeps
    its own k best rows and only those reach the final merge.
    """
    return df.orderBy(by.desc(), *[F.col(c).asc() for c in tiebreak]).limit(k)


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _purchase_revenue() -> Column:
    """Exact decimal sum of purchase amounts; 0.00 when there are none."""
    total = F.sum(F.when(_is("purchase"), F.col("amount")))
    return F.coalesce(total, F.lit(0).cast(total_type()))


def total_type() -> str:
    """The type of an exact sum over served amounts (decimal(12,2) widened by ten digits)."""
    return "decimal(22,2)"


def _cvr(purchases: Column, page_views: Column) -> Column:
    return F.coalesce(F.try_divide(purchases.cast("double"), page_views.cast("double")), F.lit(0.0))


# --- event-table reports ----------------------------------------------------


def event_volume(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Events per minute and type, oldest first (long form: time, metric, value)."""
    ranged = time_range(events, "event_ts", start, end)
    return (
        ranged.groupBy(F.date_trunc("minute", "event_ts").alias("time"), F.col("event_type").alias("metric"))
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy("time", "metric")
    )


def event_volume_wide(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Event volume per minute with one column per known event type.

    Conditional counts in one aggregate instead of a pivot: no extra pass to
    find the pivot values, and an unknown type still makes its minute appear.
    """
    ranged = time_range(events, "event_ts", start, end)
    per_minute = ranged.groupBy(F.date_trunc("minute", "event_ts").alias("time")).agg(
        *[F.count_if(_is(t)).alias(t) for t in EVENT_TYPES]
    )
    return order_by_time(per_minute, "time")


def minute_activity(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Per minute and event type in the range: events, exact distinct sessions and the exact sum of amounts."""
    ranged = time_range(events, "event_ts", start, end)
    return ranged.groupBy(F.date_trunc("minute", "event_ts").alias("minute"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(total_type()).alias("total_amount"),
    )


def revenue_total(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Exact decimal sum of purchase amounts in the range; 0.00 when there are none."""
    ranged = time_range(events, "event_ts", start, end)
    return ranged.agg(_purchase_revenue().alias("revenue"))


def purchase_count(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Number of purchase events in the range; 0 when there are none."""
    ranged = time_range(events, "event_ts", start, end)
    return ranged.agg(F.count_if(_is("purchase")).alias("purchases"))


def session_count(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Exact distinct session ids, byte for byte."""
    ranged = time_range(events, "event_ts", start, end)
    return ranged.agg(F.count_distinct("session_id").alias("sessions"))


def conversion_rate(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Purchase events ÷ page-view events; 0.0 without page views."""
    ranged = time_range(events, "event_ts", start, end)
    return ranged.agg(_cvr(F.count_if(_is("purchase")), F.count_if(_is("page_view"))).alias("cvr"))


def dashboard_stats(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """The four headline figures in one pass over the range."""
    ranged = time_range(events, "event_ts", start, end)
    return ranged.agg(
        _purchase_revenue().alias("revenue"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.count_distinct("session_id").alias("sessions"),
        _cvr(F.count_if(_is("purchase")), F.count_if(_is("page_view"))).alias("cvr"),
    )


def top_pages(events: DataFrame, start: Bound = None, end: Bound = None, k: int = 10) -> DataFrame:
    """Pages with the most events, with exact distinct users."""
    ranged = time_range(events, "event_ts", start, end)
    per_page = ranged.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    return top_k(per_page, k, F.col("events"), ["page"])


def events_per_minute(events: DataFrame) -> DataFrame:
    """The reporting view: events per minute and type, newest first."""
    return (
        events.groupBy(F.date_trunc("minute", "event_ts").alias("minute"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("minute").desc(), F.col("event_type"))
    )


def events_in_range(events: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Every event whose event time lies in the range, columns unchanged."""
    return time_range(events, "event_ts", start, end)


def daily_revenue_by_country(events: DataFrame) -> DataFrame:
    """Purchases and exact revenue per UTC day and country as stored."""
    purchases = events.filter(_is("purchase"))
    total = F.sum("amount")
    return purchases.groupBy(F.to_date("event_ts").alias("day"), "country").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(total, F.lit(0).cast(total_type())).alias("revenue"),
    )


def funnel_from_events(events: DataFrame) -> DataFrame:
    """The 1-minute funnel recomputed from served events, revenue exact."""
    return (
        events.groupBy(F.window("event_ts", "1 minute").alias("w"))
        .agg(
            F.count_if(_is("page_view")).alias("page_views"),
            F.count_if(_is("click")).alias("clicks"),
            F.count_if(_is("add_to_cart")).alias("add_to_carts"),
            F.count_if(_is("purchase")).alias("purchases"),
            _purchase_revenue().alias("revenue"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "page_views",
            "clicks",
            "add_to_carts",
            "purchases",
            "revenue",
        )
    )


# --- reports on the 1-minute snapshot logs ----------------------------------


def funnel_series(log: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Latest funnel snapshot per window in range, oldest first."""
    ranged = time_range(log, "window_start", start, end)
    current = snapshots.latest(ranged, ["window_start"])
    series = current.select(
        F.col("window_start").alias("time"),
        "page_views",
        "clicks",
        "add_to_carts",
        "purchases",
        "revenue",
    )
    return order_by_time(series, "time")


def device_country_totals(rows: DataFrame, k: int) -> DataFrame:
    """Sum 1-minute device × country rows per pair and keep the k pairs with most events."""
    per_pair = rows.groupBy("device", "country").agg(
        F.sum("event_count").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return top_k(per_pair, k, F.col("events"), ["device", "country"])


def top_device_country(log: DataFrame, start: Bound = None, end: Bound = None, k: int = 20) -> DataFrame:
    """Top device × country pairs by events, from the latest snapshots."""
    ranged = time_range(log, "window_start", start, end)
    current = snapshots.latest(ranged, ["window_start", "device", "country"])
    return device_country_totals(current, k)


def device_country_log_totals(
    log: DataFrame, start: Bound = None, end: Bound = None, k: int = 20
) -> DataFrame:
    """The same ranking summed over every logged snapshot, repeats included.

    This is how a dashboard reading the raw log computes it; totals are
    inflated by every intermediate snapshot and replay.
    """
    ranged = time_range(log, "window_start", start, end)
    return device_country_totals(ranged, k)


def page_latency_series(log: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Latest mean page-view latency per window and page (long form)."""
    ranged = time_range(log.filter(_is("page_view")), "window_start", start, end)
    current = snapshots.latest(ranged, ["window_start", "page", "event_type"])
    return current.select(
        F.col("window_start").alias("time"),
        F.col("page").alias("metric"),
        F.col("avg_latency_ms").alias("value"),
    )


def cvr_per_minute(log: DataFrame) -> DataFrame:
    """Purchases per page view for each window's latest funnel snapshot; 0.0 without page views."""
    current = snapshots.latest(log, ["window_start"])
    return current.select(
        F.col("window_start").alias("time"),
        _cvr(F.col("purchases"), F.col("page_views")).alias("cvr"),
    )


def funnel_hourly(log: DataFrame) -> DataFrame:
    """Latest funnel snapshots summed per UTC hour, with the number of windows."""
    current = snapshots.latest(log, ["window_start"])
    return current.groupBy(F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("windows"),
        *[F.sum(c).alias(c) for c in ["page_views", "clicks", "add_to_carts", "purchases", "revenue"]],
    )


def device_country_hourly(log: DataFrame) -> DataFrame:
    """Latest device × country snapshots summed per UTC hour and pair."""
    current = snapshots.latest(log, ["window_start", "device", "country"])
    return snapshots.rollup_hours(
        current, ["device", "country"], ["event_count", "purchases", "revenue"]
    )


def page_metrics_hourly(log: DataFrame) -> DataFrame:
    """Hourly page metrics; the mean latency is weighted by event count."""
    current = snapshots.latest(log, ["window_start", "page", "event_type"])
    has_latency = F.col("avg_latency_ms").isNotNull()
    weighted = F.sum(F.when(has_latency, F.col("avg_latency_ms") * F.col("event_count")))
    weight = F.sum(F.when(has_latency, F.col("event_count")))
    return current.groupBy(
        F.date_trunc("hour", "window_start").alias("hour"), "page", "event_type"
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.try_divide(weighted, weight.cast("double")).alias("avg_latency_ms"),
        F.sum("total_amount").alias("total_amount"),
    )


def funnel_reconciliation(log: DataFrame, events: DataFrame) -> DataFrame:
    """Windows where the streamed funnel and the recomputed one disagree."""
    measures = ["page_views", "clicks", "add_to_carts", "purchases", "revenue"]
    stream = snapshots.latest(log, ["window_start"]).select(
        "window_start", *[F.col(m).alias(f"stream_{m}") for m in measures]
    )
    table = funnel_from_events(events).select(
        "window_start", *[F.col(m).alias(f"table_{m}") for m in measures]
    )
    both = stream.join(table, on="window_start", how="full_outer")
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(f"stream_{m}").eqNullSafe(F.col(f"table_{m}"))
    cols = ["window_start"]
    for m in measures:
        cols += [f"stream_{m}", f"table_{m}"]
    return both.filter(differs).select(*cols)


def hourly_conversion_by_device(events: DataFrame) -> DataFrame:
    """Per UTC hour and device as stored: page views, purchases and their ratio."""
    return (
        events.groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "device")
        .agg(F.count_if(_is("page_view")).alias("page_views"), F.count_if(_is("purchase")).alias("purchases"))
        .withColumn("cvr", _cvr(F.col("purchases"), F.col("page_views")))
    )
