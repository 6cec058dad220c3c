"""Upkeep of the serving table of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.schemas import SERVING_COLUMNS, SERVING_EVENT
from eventide.sources import versions
from eventide.sources.tables import read_table


def compacted_events(spark: SparkSession, root: str, batches: DataFrame | None = None) -> DataFrame:
    """The compacted table with `event_date`, and the rows of later micro-batches of `batches`, if given.

    `batches` is the table that the streaming job appends to, with its `batch_id`.
    """
    version = versions.current(spark, root)
    schema = f"{SERVING_EVENT.simpleString()[7:-1].replace(':', ' ')}, event_date date"
    table = spark.read.schema(schema).parquet(version.path) if version else spark.createDataFrame([], schema)
    if batches is None:
        return table
    last = version.last_batch if version else None
    later = batches if last is None else batches.where(F.col("batch_id") > last)
    return table.unionByName(later.select(*SERVING_COLUMNS, F.to_date("event_ts").alias("event_date")))


def compact_events(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """Store the event table anew by UTC day of the event, in few large files; returns it read back.

    With a `batch_id`, `batches` is the table that the streaming job appends to:
    its complete batches so far are added to what was compacted before, and the job
    may run on. Without one it is taken whole, in place of what was there.
    Nothing is deleted; older versions and compacted batches can be removed when
    no reader needs them.
    """
    session.configure(spark)
    last = None
    rows = batches.select(*SERVING_COLUMNS, F.to_date("event_ts").alias("event_date"))
    if "batch_id" in batches.columns:
        last = batches.agg(F.max("batch_id")).first()[0]
        rows = compacted_events(spark, root, batches.where(F.col("batch_id") <= last) if last is not None else batches)
    versions.publish(rows, root, "event_date", last)
    return compacted_events(spark, root)


def compact_event_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the serving table of events into a new folder; returns the stored table."""
    session.configure(spark)
    return compact_events(spark, session.run_dir(spark, "compacted-events"), read_table(spark, tables_dir, "served_events"))
