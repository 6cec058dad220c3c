"""Both jobs in a row, reports over the tables that they fill, and upkeep of the event table."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide import __main__ as command_line
from eventide import session
from eventide.functions.schemas import SERVING_COLUMNS
from eventide.plans import chain, ingest, maintenance, serving, snapshots
from eventide.sources.sinks import TableTarget, read_batches, unsent, write_batch
from eventide.sources.tables import read_table, table_path
from eventide.sources.topics import FileTopic, read_published

START, END = datetime(2026, 3, 2, 9, tzinfo=timezone.utc), datetime(2026, 3, 2, 11, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def filled(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("chain"))
    tables = chain.fill_tables(spark, FileTopic(table_path(sf0001, "raw_messages")), root)
    return root, tables


def test_reports_read_what_the_jobs_filled(spark, sf0001, filled):
    _, tables = filled
    valid = ingest.clean_events(spark, sf0001).where("abs(amount) < 1e10")
    one = valid.groupBy("event_id").agg(F.min("event_ts").alias("ts"), F.count_distinct("event_ts", "event_type", "amount").alias("kinds"))
    assert one.where("kinds > 1").isEmpty()
    served = read_table(spark, tables, "served_events")
    assert served.columns == SERVING_COLUMNS
    assert served.count() == one.count()
    found = serving.minute_activity(spark, tables, START, END)
    within = valid.dropDuplicates(["event_id"]).where(F.date_trunc("millisecond", "event_ts").between(START, END))
    expected = within.groupBy(F.date_trunc("minute", "event_ts").alias("minute"), "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("session_id").alias("sessions"), F.sum(F.col("amount").cast("decimal(12,2)")).cast("decimal(22,2)").alias("total_amount")
    )
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
    assert snapshots.latest_funnel(spark, tables).count() > 0
    assert snapshots.top_device_country(spark, tables).count() == 20


def test_running_the_chain_again_adds_nothing(spark, sf0001, filled):
    root, tables = filled
    topics = [FileTopic(f"{root}/topics/{name}") for name in ("cleaned", "dead_letter", "curated")]
    counts = lambda: [read_table(spark, tables, "served_events").count(), *(read_published(spark, t).count() for t in topics)]
    before = counts()
    assert min(before) > 0
    chain.fill_tables(spark, FileTopic(table_path(sf0001, "raw_messages")), root)
    assert counts() == before


def test_time_range_from_the_command_line(spark, filled, capsys, monkeypatch):
    monkeypatch.setattr(command_line.SparkSession.builder, "getOrCreate", lambda: spark)
    command_line.main(["report", "event_volume", filled[1], "--start", "2026-03-02T10:00", "--end", "2026-03-02T10:59", "--rows", "500"])
    shown = capsys.readouterr().out
    assert "2026-03-02 10:" in shown and "2026-03-02 09:" not in shown and "2026-03-02 11:" not in shown
    with pytest.raises(SystemExit):
        command_line.main(["report", "session_summary", filled[1], "--k", "3"])


def test_keys_with_nulls_are_not_sent_twice(spark):
    rows = spark.createDataFrame([("a", None), ("a", "x"), (None, None)], "device string, country string")
    assert [tuple(r) for r in unsent(rows, rows.where("country is null"), ["device", "country"]).collect()] == [("a", "x")]


def test_compaction_keeps_every_row_while_the_stream_runs_on(spark, sf0001, tmp_path, monkeypatch):
    session.configure(spark)
    events = read_table(spark, sf0001, "served_events")
    table, root = TableTarget(str(tmp_path / "events")), str(tmp_path / "compacted")
    part = lambda i: events.where(F.pmod(F.xxhash64("event_id"), F.lit(4)) == i)
    batches = lambda: read_batches(spark, table, events.schema)
    rows = lambda df: sorted(map(str, df.select(*SERVING_COLUMNS).collect()))
    for i in range(3):
        write_batch(part(i).repartition(20), table, i)
    compacted = maintenance.compact_events(spark, root, batches())
    assert rows(compacted) == rows(batches())
    assert compacted.where("event_date != to_date(event_ts)").isEmpty()
    days = compacted.select("event_date").distinct().count()
    assert len(compacted.inputFiles()) <= days + 8 < len(batches().inputFiles())
    write_batch(part(3).repartition(20), table, 3)
    assert rows(maintenance.compacted_events(spark, root, batches())) == rows(events)

    # A run that breaks off after writing its files, before naming them.
    def broken(self, *args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(type(events), "coalesce", broken)
        with pytest.raises(RuntimeError):
            maintenance.compact_events(spark, root, batches())
    assert rows(maintenance.compacted_events(spark, root, batches())) == rows(events)
    for _ in range(2):
        assert rows(maintenance.compact_events(spark, root, batches())) == rows(events)
