"""Tables that are rewritten as a whole while others read them.

Each rewrite goes to a folder of its own. One small file then names that folder
as the current version, so readers see the old table until the new one is
complete, and a run that breaks off leaves a folder that nobody reads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.sinks import TableTarget, ensure_table

RECORD = "number long, path string, last_batch long"


@dataclass(frozen=True)
class Version:
    """A complete version of a table: its folder, and the last micro-batch that it holds."""

    number: int
    path: str
    last_batch: int | None


def current(spark: SparkSession, root: str) -> Version | None:
    """The latest complete version under `root`, if there is one."""
    ensure_table(spark, TableTarget(f"{root}/versions"), spark.createDataFrame([], RECORD).schema)
    record = spark.read.schema(RECORD).parquet(f"{root}/versions").orderBy(F.desc("number"), "path").first()
    return Version(*record) if record else None


def publish(rows: DataFrame, root: str, partition_by: str, last_batch: int | None = None) -> Version:
    """Store `rows` as the next version, by `partition_by`, and then make it the current one.

    Small partitions are merged and large ones split by their size, so that each
    value of the column gets few files and none fills one task.
    """
    spark, before = rows.sparkSession, current(rows.sparkSession, root)
    version = Version(before.number + 1 if before else 1, f"{root}/version-{uuid.uuid4().hex[:12]}", last_batch)
    rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(version.path)
    record = (version.number, version.path, version.last_batch)
    spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version
