"""Table sinks that make micro-batch writes safe to replay.

Structured Streaming re-runs an unfinished micro-batch after a restart with
the same batch id and the same input. Each table write below is keyed by
that batch id, so running a batch again replaces its own rows instead of
adding a second copy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class TableTarget:
    """A table at `path` in `fmt`, partitioned by `batch_id`."""

    path: str
    fmt: str = "parquet"


@dataclass(frozen=True)
class JdbcTarget:
    """A relational table; `key` columns identify a row for replay checks."""

    url: str
    table: str
    key: tuple[str, ...]
    properties: dict | None = None


# Rows per written file for micro-batch outputs (about 64-128 MB of events).
ROWS_PER_FILE = 1_000_000


def files_for(rows: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """How many files `rows` rows need at `rows_per_file` each (at least one)."""
    return max(1, -(-rows // rows_per_file))


def write_batch(df: DataFrame, target: TableTarget, batch_id: int, files: int | None = None) -> None:
    """Write one micro-batch as the table's `batch_id=<n>` partition.

    Dynamic partition overwrite replaces that one partition only: the rows
    this job wrote for the same batch id before a restart, complete or not.
    A replayed batch therefore lands once, and every other batch and file in
    the table is left alone. `files` merges the batch's partitions into that
    many files, so a stream with frequent small batches does not leave one
    tiny file per shuffle partition behind each batch.
    """
    if files:
        df = df.coalesce(files)
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.format(target.fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .save(target.path)
    )


# Errors of a read that mean that nothing has been written at the path yet.
_NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "DELTA_PATH_DOES_NOT_EXIST"}


def nothing_written(error: AnalysisException) -> bool:
    """True when a read failed because the table does not exist yet, and for no other reason."""
    return error.getCondition() in _NOTHING_WRITTEN


def ensure_table(spark: SparkSession, target: TableTarget, schema: T.StructType) -> None:
    """Create the table with its schema if it does not exist yet."""
    try:
        spark.read.format(target.fmt).schema(schema).load(target.path).limit(0).collect()
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        spark.createDataFrame([], schema).write.format(target.fmt).mode("append").save(target.path)


def has_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when `path` holds a readable table with at least one row."""
    try:
        return not spark.read.format(fmt).load(path).limit(1).isEmpty()
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return False


def read_batches(
    spark: SparkSession, target: TableTarget, schema: T.StructType, exclude_batch: int | None = None
) -> DataFrame:
    """The table's rows with their `batch_id`, optionally without one batch."""
    with_batch = T.StructType(
        [f for f in schema.fields if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())]
    )
    df = spark.read.format(target.fmt).schema(with_batch).option("basePath", target.path).load(target.path)
    if exclude_batch is not None:
        df = df.filter(F.col("batch_id") != F.lit(exclude_batch))
    return df


def unsent(rows: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key `existing` does not hold yet; null dimensions equal each other."""
    held = existing.select(*(F.col(c).alias(f"_held_{c}") for c in key))
    return rows.join(held, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in key)), "left_anti")


def write_jdbc(df: DataFrame, target: JdbcTarget, batch_id: int | None = None) -> None:
    """Append rows to a relational table without violating its key on replay.

    Spark's JDBC writer has no upsert and a failed batch may be partly
    committed, so rows whose key (plus `batch_id`, for snapshot logs) is
    already in the table are dropped before appending.
    """
    props = target.properties or {}
    rows = df if batch_id is None else df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    key = list(target.key)
    existing = rows.sparkSession.read.jdbc(target.url, target.table, properties=props)
    if batch_id is not None and "batch_id" in key:
        # the check only needs this batch's rows; the filter runs in the database
        existing = existing.filter(F.col("batch_id") == F.lit(batch_id))
    unsent(rows, existing, key).write.mode("append").jdbc(target.url, target.table, properties=props)
