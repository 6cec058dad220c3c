"""Minutes in which traffic jumps or breaks off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_MINUTES = 60
FACTOR = 2
DAY_MINUTES = 1440


def traffic_alerts(events: DataFrame, window_minutes: int = WINDOW_MINUTES, factor: float = FACTOR) -> DataFrame:
    """Minutes with over `factor` times the mean of the minutes before ('spike'), or under that part of it ('drop').

    Judged is every minute from `window_minutes` after the first event's to the
    last event's, silent ones included. Only minutes with events, and as many
    silent ones after each as the window is long, can differ from the minutes
    before: others are never made, so a far-future event adds an hour at most.
    The series is cut into days, or longer stretches for a longer window; each
    takes along the window before it and is summed up by itself.
    """
    stretch = max(DAY_MINUTES, window_minutes)
    minute = F.floor(F.unix_seconds("event_ts") / 60)
    counts = events.where(F.col("event_ts").isNotNull()).groupBy(minute.alias("at")).agg(F.count("*").alias("n"))
    first, last = (counts.select(bound("at")).scalar() for bound in (F.min, F.max))
    number = lambda at: F.floor(at / stretch)
    held = counts.select("at", "n", F.explode(F.array_distinct(F.array(number(F.col("at")), number(F.col("at") + window_minutes)))).alias("stretch"))
    following = F.lead("at").over(Window.partitionBy("stretch").orderBy("at")) - 1
    end = F.least(following, F.col("at") + window_minutes, (F.col("stretch") + 1) * stretch - 1)
    # A null `following` is skipped by least: nothing comes after the last minute of a stretch.
    series = held.withColumn("end", end).select("stretch", "n", "at", F.explode(F.sequence("at", "end")).alias("minute"))
    series = series.select("stretch", "minute", F.when(F.col("minute") == F.col("at"), F.col("n")).otherwise(0).alias("events"))
    before = Window.partitionBy("stretch").orderBy("minute").rangeBetween(-window_minutes, -1)
    series = series.withColumn("before", F.coalesce(F.sum("events").over(before), F.lit(0)))
    judged = series.where((number(F.col("minute")) == F.col("stretch")) & (F.col("minute") >= first + window_minutes) & (F.col("minute") <= last))
    # Compared as whole numbers, so that exactly twice or half is no alert.
    now = F.col("events") * window_minutes
    kind = F.when(now > F.col("before") * factor, "spike").when(now * factor < F.col("before"), "drop")
    found = judged.select(F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "events", (F.col("before") / window_minutes).alias("baseline"), kind.alias("kind"))
    return found.where(F.col("kind").isNotNull())
