"""Exact medians of any number of values, without sorting them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are told apart step by step: first to the minute, then to the millisecond, then fully.
STEPS = (60_000_000, 1_000, 1)


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) of whole numbers that are not negative, such as microseconds; of two middle values their mean.

    Every step counts the values per digit, combined in each task, and keeps the
    digit that holds the middle rank. So one task sees at most as many rows as
    there are digits: the minutes that the values span, then 60,000, then 1,000.
    `values` is read once per step and should be stored; groups must be few.
    Null values are left out, and so are groups without any.
    """
    values = values.select(F.col(group).alias("_group"), F.col(value).cast("bigint").alias("_value")).where("_value is not null")
    middle = F.expr("explode(array_distinct(array((n - 1) div 2, n div 2)))")
    sought = values.groupBy("_group").agg(F.count("*").alias("n")).select("_group", middle.alias("rank"))
    sought = sought.select("_group", "rank", F.col("rank").alias("middle"), F.lit(0).cast("bigint").alias("digit"))
    coarser = None
    for step in STEPS:
        within = F.lit(0) if coarser is None else F.expr(f"_value div {coarser}")
        narrowed = values.withColumn("_within", within.cast("bigint")).join(
            F.broadcast(sought.withColumnsRenamed({"_group": "_sought", "digit": "_within_sought"})),
            F.col("_group").eqNullSafe(F.col("_sought")) & (F.col("_within") == F.col("_within_sought")),
        )
        counts = narrowed.groupBy("_group", "middle", "rank", F.expr(f"_value div {step}").alias("digit")).agg(F.count("*").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("_group", "middle").orderBy("digit"))
        holds = counts.withColumn("up_to", up_to).where("up_to > rank and up_to - n <= rank")
        sought = holds.select("_group", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"), "middle", "digit")
        coarser = step
    return sought.groupBy(F.col("_group").alias(group)).agg(F.avg("digit").alias("median"))
