"""What visitors do across a session or over several: ordered funnels, attribution, carts, tagging.

One session or user (a crawler) can hold a large share of all events. Nothing
here collects or sorts the events of one session or user in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.quantiles import exact_medians
from eventide.operators.reports import total_type
from eventide.operators.running import with_running_totals

FUNNEL_STAGES = ("page_view", "click", "add_to_cart", "purchase")


def stage_times(events: DataFrame, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """(stage, session_id, reached_at, micros) for every stage that a session reached in order.

    The first stage is reached at the earliest event of its type, each further
    one at the earliest event of its type strictly later than the stage before;
    `micros` is the time between the two, null for the first. A stage's events
    meet one row per session, and their minimum is combined in each task. Each
    stage goes to the session's checkpoint folder, as the next one builds on it.
    """
    of = lambda event_type: events.where(F.col("event_type") == event_type).select("session_id", "event_ts")
    reached = [of(stages[0]).groupBy("session_id").agg(F.min("event_ts").alias("reached_at")).withColumn("micros", F.lit(None).cast("bigint")).checkpoint()]
    for event_type in stages[1:]:
        before = reached[-1].select("session_id", F.col("reached_at").alias("since"))
        later = of(event_type).join(before, "session_id").where("event_ts > since")
        first = later.groupBy("session_id", "since").agg(F.min("event_ts").alias("reached_at"))
        reached.append(first.select("session_id", "reached_at", (F.unix_micros("reached_at") - F.unix_micros("since")).alias("micros")).checkpoint())
    numbered = [df.select(F.lit(i).alias("stage"), "session_id", "reached_at", "micros") for i, df in enumerate(reached, 1)]
    return reduce(DataFrame.unionByName, numbered)


def ordered_funnel(events: DataFrame, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """Per stage: the sessions that reached it in order, their share of the stage before, and the exact median seconds it took.

    Every stage has a row. The share is 1 for the first stage, and 0 where the
    stage before has no sessions; the median is null where nobody took the step.
    """
    times = stage_times(events, stages)
    names = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.lit(len(stages))).alias("stage"), F.array(*map(F.lit, stages)).alias("event_type")))
    every = events.sparkSession.range(1).select(names.alias("s")).select("s.stage", "s.event_type")
    counts = times.groupBy("stage").agg(F.count("*").alias("sessions"))
    known = every.join(counts, "stage", "left").join(exact_medians(times, "stage", "micros"), "stage", "left")
    known = known.withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("bigint"))
    # A row per stage: one partition holds them all.
    before = F.lag("sessions").over(Window.partitionBy().orderBy("stage"))
    share = F.when(F.col("stage") == 1, 1.0).otherwise(F.coalesce(F.try_divide("sessions", before), F.lit(0.0)))
    return known.select("stage", "event_type", "sessions", share.alias("share"), (F.col("median") / 1e6).alias("median_seconds"))


# Touches of one user that are summed up in one stretch.
STRETCH = 10_000


def revenue_attribution(events: DataFrame) -> DataFrame:
    """Purchase revenue per traffic source, credited to the first, to the last and to all touches that led to it.

    A user's touches before a purchase are the sessions that began by then; a
    user without an id has only the purchase's own session. Touches are numbered
    in order of their start, and each purchase carries the number of the last one
    before it. A touch's share is then a running total over later purchases: no
    purchase is joined with all its touches. Purchases without an amount are
    left out, and so are sources that led to no purchase.
    """
    visitor = ["user", "alone"]
    user = F.coalesce("user_id", F.lit(""))
    events = events.withColumns({"user": user, "alone": F.when(user == "", F.col("session_id")).otherwise("")})
    starts = events.groupBy(*visitor, "session_id").agg(F.min(F.struct("event_ts", "event_id", "utm_source")).alias("first"))
    starts = starts.select(*visitor, "first.*", F.lit(None).cast(events.schema["amount"].dataType).alias("amount"))
    bought = events.where((F.col("event_type") == "purchase") & F.col("amount").isNotNull())
    steps = starts.withColumn("bought", F.lit(False)).unionByName(bought.select(*starts.columns, F.lit(True).alias("bought")))
    # A session that starts at the very moment of a purchase still counts for it.
    order = [F.col("event_ts"), F.col("bought"), F.col("event_id")]
    steps = with_running_totals(steps, visitor, F.date_trunc("hour", "event_ts"), order, {"touch": (~F.col("bought")).cast("bigint")})
    sold = steps.where("bought").groupBy(*visitor, "touch").agg(
        F.sum("amount").alias("last"), F.sum(F.col("amount").cast("double") / F.col("touch")).alias("share"), F.count("*").alias("purchases")
    )
    touches = steps.where("not bought").select(*visitor, "touch", "utm_source").join(sold, [*visitor, "touch"], "left")
    later = {"revenue": F.col("last"), "linear": F.col("share"), "led_to": F.col("purchases")}
    touches = with_running_totals(touches, visitor, -F.floor(F.col("touch") / STRETCH), [F.desc("touch")], later).where("led_to > 0")
    money = lambda total: F.coalesce(total, F.lit(0)).cast(total_type())
    return touches.groupBy("utm_source").agg(
        money(F.sum(F.when(F.col("touch") == 1, F.col("revenue")))).alias("first_touch"), money(F.sum("last")).alias("last_touch"), F.sum("linear").alias("linear")
    )


def carted_together(events: DataFrame) -> DataFrame:
    """Pairs of pages that the same sessions put into the cart, with how much more often than by chance.

    Sessions are reduced to their distinct pages before pairs are made, so a
    session's pairs grow with the pages it carted, not with its events.
    """
    carts = events.where(F.col("event_type") == "add_to_cart").select("session_id", "page").distinct()
    holding = carts.groupBy("page").agg(F.count("*").alias("n"))
    other = carts.select("session_id", F.col("page").alias("page_b"))
    pairs = carts.withColumnRenamed("page", "page_a").join(other, "session_id").where("page_a < page_b")
    pairs = pairs.groupBy("page_a", "page_b").agg(F.count("*").alias("sessions"))
    for side in "ab":
        pairs = pairs.join(holding.select(F.col("page").alias(f"page_{side}"), F.col("n").alias(f"n_{side}")), f"page_{side}")
    total = carts.select(F.count_distinct("session_id")).scalar()
    lift = F.col("sessions") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("page_a", "page_b", "sessions", lift.alias("lift"))


def referrer_host(referrer: Column) -> Column:
    """The lower-cased host that a visit came from: empty without a referrer, null for a page of the shop itself."""
    authority = F.regexp_extract(referrer, r"(?i)^https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]*$", "")
    outside = F.when(referrer.rlike("(?i)^https?://"), F.lower(host))
    return F.when(F.coalesce(referrer, F.lit("")) == "", "").otherwise(outside)


def utm_referrer_mismatch(events: DataFrame, referrer_sources: DataFrame) -> DataFrame:
    """Sessions whose traffic source is not among those that the host they first came from may bring.

    Sessions that came from a page of the shop or an unlisted host are left
    out, and so are those without a source.
    """
    first = events.groupBy("session_id").agg(F.min(F.struct("event_ts", "event_id", "referrer", "utm_source")).alias("first"))
    first = first.select("session_id", F.col("first.event_ts").alias("first_event_ts"), referrer_host(F.col("first.referrer")).alias("referrer_host"), "first.utm_source")
    allowed = referrer_sources.groupBy(F.lower("host").alias("referrer_host")).agg(F.collect_set("utm_source").alias("sources"))
    wrong = first.join(allowed, "referrer_host").where(~F.array_contains("sources", F.col("utm_source")))
    return wrong.select("session_id", "first_event_ts", "referrer_host", "utm_source")
