"""Command line: run the streaming jobs or print a report.

    python -m eventide clean-job           # raw topic → silver, cleaned topic, dead-letter topic
    python -m eventide curate-job          # cleaned topic → event rows and 1-minute metrics
    python -m eventide report NAME TABLES  # one named report over a folder of tables
    python -m eventide raw-to-reports TABLES   # both jobs over the raw topic table, then its activity per minute

TABLES may be the folder that the jobs fill (TABLE_ROOT). `--start` and `--end`
limit a time-ranged report (ISO times, both inclusive, UTC without an offset),
`--k` a ranking; `--last-minutes 15` is the dashboard's own range.

The jobs read their settings from the environment: KAFKA_BOOTSTRAP,
RAW_TOPIC, CLEANED_TOPIC, DLQ_TOPIC, CURATED_TOPIC, TABLE_ROOT, TABLE_FORMAT,
CHECKPOINT_ROOT, STARTING_OFFSETS, MAX_OFFSETS_PER_TRIGGER (bounds every
micro-batch), MIN_PARTITIONS (splits hot topic partitions into several read
tasks) and, for a relational serving database,
SERVING_JDBC_URL, SERVING_JDBC_USER, SERVING_JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide import session
from eventide.functions.time import last_minutes
from eventide.plans import chain, curate, ingest, journeys, serving, snapshots
from eventide.sources.topics import KafkaTopic, read_topic_stream
from eventide.streaming import clean_job, curate_job

REPORT_MODULES = (ingest, curate, serving, snapshots, journeys)
POLL_SECONDS = 5


def _topic(name: str, default: str) -> KafkaTopic:
    return KafkaTopic(os.environ.get("KAFKA_BOOTSTRAP", "localhost:9092"), os.environ.get(name, default))


def _max_per_trigger() -> int | None:
    value = os.environ.get("MAX_OFFSETS_PER_TRIGGER")
    return int(value) if value else None


def _min_partitions() -> int | None:
    value = os.environ.get("MIN_PARTITIONS")
    return int(value) if value else None


def wait_for_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; report a failure at once and let the others run on."""
    running, failures = list(queries), []
    while running:
        for query in list(running):
            try:
                ended = query.awaitTermination(POLL_SECONDS)
            except StreamingQueryException as failure:
                logging.getLogger("eventide").error("a query failed, the others run on: %s", failure)
                failures.append(failure)
                ended = True
            if ended:
                running.remove(query)
    if failures:
        raise failures[0]


def run_clean_job(spark: SparkSession) -> None:
    settings = clean_job.CleanSettings.from_env()
    raw = read_topic_stream(
        spark,
        _topic("RAW_TOPIC", "clickstream.raw"),
        starting=os.environ.get("STARTING_OFFSETS", "latest"),
        max_per_trigger=_max_per_trigger(),
        min_partitions=_min_partitions(),
    )
    wait_for_all(clean_job.start_clean_job(raw, settings.outputs, settings.checkpoint_root))


def run_curate_job(spark: SparkSession) -> None:
    outputs = curate_job.CurateOutputs.from_env(spark)
    root = os.environ.get("CHECKPOINT_ROOT", "checkpoints").rstrip("/")
    starting = os.environ.get("STARTING_OFFSETS", "latest")
    queries = curate_job.start_curate_job(
        lambda: read_topic_stream(
            spark,
            _topic("CLEANED_TOPIC", "clickstream.cleaned"),
            starting=starting,
            max_per_trigger=_max_per_trigger(),
            min_partitions=_min_partitions(),
        ),
        outputs,
        root,
    )
    spark.streams.awaitAnyTermination()
    for query in queries:
        query.stop()


def run_report(spark: SparkSession, name: str, tables_dir: str, rows: int, **options) -> None:
    """Print a report; options that are None are left at the report's defaults."""
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            given = {option: value for option, value in options.items() if value is not None}
            if unknown := given.keys() - inspect.signature(job).parameters.keys():
                raise SystemExit(f"{name} takes no {', '.join(sorted(unknown))}")
            job(spark, tables_dir, **given).show(rows, truncate=False)
            return
    raise SystemExit(f"no report named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("clean-job")
    sub.add_parser("curate-job")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("--k", type=int)
    whole = sub.add_parser("raw-to-reports")
    for command in (report, whole):
        command.add_argument("tables_dir")
        command.add_argument("--rows", type=int, default=20)
        command.add_argument("--start", type=datetime.fromisoformat)
        command.add_argument("--end", type=datetime.fromisoformat)
        command.add_argument("--last-minutes", type=int)
    args = parser.parse_args(argv)
    spark = session.configure(SparkSession.builder.appName(f"eventide-{args.command}").getOrCreate())
    if args.command == "clean-job":
        run_clean_job(spark)
    elif args.command == "curate-job":
        run_curate_job(spark)
    else:
        start, end = last_minutes(args.last_minutes) if args.last_minutes else (args.start, args.end)
        if args.command == "report":
            run_report(spark, args.name, args.tables_dir, args.rows, start=start, end=end, k=args.k)
        else:
            chain.raw_to_reports_job(spark, args.tables_dir, start, end).orderBy("minute", "event_type").show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
