"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(rows: DataFrame, keys: list[str], part: Column, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, per group of `keys`, the totals of each column's expression over the rows up to and with each one.

    `part` cuts a group into stretches that follow each other in `order`. Rows
    are sorted within their stretch only, and the totals of earlier stretches
    are added, so that a large group is spread over tasks. Null counts as zero.
    Keys and `part` are never null.
    """
    names, added = list(totals), {f"_{name}": F.coalesce(value, F.lit(0)) for name, value in totals.items()}
    rows = rows.withColumns({"_part": part} | added)
    stretches = rows.groupBy(*keys, "_part").agg(*(F.sum(f"_{name}").alias(name) for name in names))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select(*keys, "_part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}_before") for name in names))
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumns({f"_{name}": F.sum(f"_{name}").over(within) for name in names}).join(before, [*keys, "_part"])
    found = counted.withColumns({name: F.col(f"_{name}") + F.col(f"_{name}_before") for name in names})
    return found.drop("_part", *(f"_{name}" for name in names), *(f"_{name}_before" for name in names))
