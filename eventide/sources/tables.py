"""Batch reads of the pipeline's tables.

A table lives at `<tables_dir>/<name>.parquet` (a file or a folder of
files) or, in the folder that the streaming jobs write to, where the curating
job fills it. It is read with its declared schema, so filters and projections
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from eventide.functions.schemas import TABLES


# The serving tables by the names that the curating job gives them.
FILLED_BY_JOB = {
    "served_events": "events_cleaned",
    "funnel_snapshots": "funnel_1m",
    "device_country_snapshots": "device_country_1m",
    "page_metric_snapshots": "page_metrics_1m",
}


def table_path(tables_dir, name: str) -> str:
    """`<tables_dir>/<name>.parquet`; `tables_dir` may be any path-like."""
    return f"{os.fspath(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the pipeline's tables, by name."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        if name not in FILLED_BY_JOB or error.getCondition() != "PATH_NOT_FOUND":
            raise
    filled = reader.parquet(f"{os.fspath(tables_dir).rstrip('/')}/serving/{FILLED_BY_JOB[name]}")
    return filled.select(*schema.names)


def read_messages(spark: SparkSession, tables_dir: str, topic_table: str) -> DataFrame:
    """A topic's messages as a batch: the envelope columns."""
    return read_table(spark, tables_dir, topic_table)


def serving_scan(spark: SparkSession, tables_dir: str, table: str = "served_events") -> DataFrame:
    """A serving table for reporting."""
    return read_table(spark, tables_dir, table)


def serving_scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A serving table in a relational database; filters are pushed to it."""
    return spark.read.jdbc(url, table, properties=properties or {})


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work (JSON parsing) at least one partition per core.

    A topic table stored as a few large row groups scans as a few tasks.
    When the scan has fewer partitions than the cluster has cores, a
    round-robin repartition spreads the raw bytes first; a large input
    already has more splits than cores and is left as it is, unshuffled.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        # sessions without a Spark context (Spark Connect) keep their scan as it is
        return df
    if partitions < target:
        return df.repartition(target)
    return df
