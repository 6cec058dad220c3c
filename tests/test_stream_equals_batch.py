"""Each streaming job, read in one micro-batch, equals its batch counterpart."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from eventide.plans import ingest, streams

FOLDERS = ["sf001", "odd"]


def _same(stream_df, batch_df, keys, doubles=()):
    a = {tuple(r[k] for k in keys): r.asDict() for r in stream_df.collect()}
    b = {tuple(r[k] for k in keys): r.asDict() for r in batch_df.collect()}
    assert a.keys() == b.keys()
    for k, row in b.items():
        for col, value in row.items():
            if col in doubles and value is not None:
                assert a[k][col] == pytest.approx(value, rel=1e-9, abs=1e-6), (k, col)
            else:
                assert a[k][col] == value, (k, col)


def _without(values, field):
    out = set()
    for v in values:
        body = json.loads(v)
        body.pop(field, None)
        out.add(json.dumps(body, sort_keys=True))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_streams(spark, request, folder):
    tables = request.getfixturevalue(folder)
    cleaned = [r.value for r in streams.cleaned_topic_stream(spark, tables).collect()]
    expected = [r.value for r in ingest.encode_cleaned_messages(spark, tables).collect()]
    assert _without(cleaned, "cleaned_at") == _without(expected, "cleaned_at")
    dlq = streams.dlq_stream(spark, tables)
    assert dlq.filter(F.col("key") != "dlq").count() == 0
    expected_dlq = [r.value for r in ingest.encode_dlq_messages(spark, tables).collect()]
    assert _without([r.value for r in dlq.collect()], "rejected_at") == _without(expected_dlq, "rejected_at")
