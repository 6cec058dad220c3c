"""Job settings from the environment and the command line."""

from __future__ import annotations

import io
import contextlib

from eventide import __main__ as cli
from eventide.sources.sinks import TableTarget
from eventide.sources.topics import KafkaTopic
from eventide.streaming import clean_job


def test_clean_settings_from_environment():
    # made-up addresses and paths for the test
    env = {"KAFKA_BOOTSTRAP": "broker:9092", "TABLE_ROOT": "/lake/", "CHECKPOINT_ROOT": "/ck/", "DLQ_TOPIC": "dead"}
    settings = clean_job.CleanSettings.from_env(env)
    assert settings.checkpoint_root == "/ck"
    assert settings.outputs.silver == TableTarget("/lake/silver/events_cleaned", "parquet")
    assert settings.outputs.dlq == KafkaTopic("broker:9092", "dead")


def test_report_from_the_command_line(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.run_report(spark, "purchase_count", sf0001, 5)
    assert "purchases" in out.getvalue()
