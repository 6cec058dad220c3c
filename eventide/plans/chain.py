"""Both streaming jobs in a row: from the raw topic to the tables that reports read."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.plans import serving
from eventide.sources.sinks import TableTarget
from eventide.sources.tables import table_path
from eventide.sources.topics import FileTopic, Topic, read_topic_stream
from eventide.streaming import clean_job, curate_job

DRAIN = {"availableNow": True}


def fill_tables(spark: SparkSession, raw: Topic, root: str) -> str:
    """Clean and curate all that the raw topic holds now; returns the folder with the tables.

    Topics, tables and checkpoints lie under `root`. Running it again there takes
    up where the last run ended, also where it broke off.
    """
    session.configure(spark)
    cleaned, tables = FileTopic(f"{root}/topics/cleaned"), f"{root}/tables"
    outputs = clean_job.CleanOutputs(TableTarget(f"{tables}/silver/events_cleaned"), cleaned, FileTopic(f"{root}/topics/dead_letter"))
    for query in clean_job.start_clean_job(read_topic_stream(spark, raw, "earliest"), outputs, f"{root}/checkpoints/clean", DRAIN):
        query.awaitTermination()
    sinks = curate_job.CurateOutputs.from_env(spark, {"TABLE_ROOT": tables})
    sinks = replace(sinks, funnel=replace(sinks.funnel, topic=FileTopic(f"{root}/topics/curated")))
    stream = lambda: read_topic_stream(spark, cleaned, "earliest")
    for query in curate_job.start_curate_job(stream, sinks, f"{root}/checkpoints/curate", DRAIN, spark.sparkContext.defaultParallelism):
        query.awaitTermination()
    return tables


def raw_to_reports_job(spark: SparkSession, tables_dir: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Run both jobs over the raw topic; returns the activity per minute and event type in the range."""
    filled = fill_tables(spark, FileTopic(table_path(tables_dir, "raw_messages")), session.run_dir(spark, "raw-to-reports"))
    return serving.minute_activity(spark, filled, start, end)
