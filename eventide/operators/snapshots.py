"""Reading the snapshot logs that update-mode metric streams append.

A log holds, per micro-batch, the running totals of every key it touched,
so one key has many rows and a replayed batch repeats its rows under the
same `batch_id`. The current value of a key is its row with the highest
`batch_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.schemas import SNAPSHOT_DIMENSIONS


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the highest `batch_id` per key, columns as stored.

    A grouped `max` over a struct led by `batch_id` keeps the whole row; it
    aggregates map-side, so a key with thousands of snapshots never gathers
    them in one task (a ranking window would). Rows tied at the highest
    batch id are broken by their remaining columns, deterministically.
    """
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_latest"))
    flat = best.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in ["batch_id", *values]])
    return flat.select(*log.columns)


def log_keys(log_name: str) -> list[str]:
    """The columns that key a snapshot log: window start plus its dimensions."""
    return ["window_start", *SNAPSHOT_DIMENSIONS[log_name]]


def replayed_batches(log: DataFrame, log_name: str) -> DataFrame:
    """Per batch id, the keys written more than once and the extra rows."""
    keys = log_keys(log_name)
    per_key = log.groupBy("batch_id", *keys).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_key.filter(F.col("rows") > 1)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("repeated_keys"),
            F.sum(F.col("rows") - 1).alias("extra_rows"),
        )
        .select(F.lit(log_name).alias("log"), "batch_id", "repeated_keys", "extra_rows")
    )


def rollup_hours(latest_rows: DataFrame, dims: list[str], sums: list[str]) -> DataFrame:
    """Sum 1-minute snapshots per UTC hour and dimensions."""
    return latest_rows.groupBy(
        F.date_trunc("hour", "window_start").alias("hour"), *dims
    ).agg(*[F.sum(c).alias(c) for c in sums])
