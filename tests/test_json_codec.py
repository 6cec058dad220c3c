"""Strict parsing of message texts; every text here is made up for the test."""

from __future__ import annotations

import pytest

from eventide.functions import json_codec
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("amount", T.DoubleType())])


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"id":"a","amount":1.5}', ("a", 1.5)),
        (' {"id":"a"} ', ("a", None)),
        ('{"id":"a","amount":"NaN"}', ("a", None)),
        ('{"id":"a","amount":"Infinity"}', ("a", None)),
        ('{"amount":[1],"id":"a"}', ("a", None)),
        ('{"id":"a"} and more', (None, None)),
        ('{"id":"a"}{"id":"b"}', (None, None)),
        ('{"id":"a"},"x":1', (None, None)),
        ('{"id":"a"}} trailing', (None, None)),
        ('{"id":"a"},"object":{"id":"b"}', (None, None)),
        ('{"id":"a"},{"id":"b"}', (None, None)),
        ('{"id":"a"}]', (None, None)),
        ('{"id":"a"},{"end of text":1}] trailing', (None, None)),
        ('{"id":"a","end of text":1}', ("a", None)),
        ("{}", (None, None)),
        ("null", (None, None)),
        ("{'id':'a'}", (None, None)),
        ('{"id":"a"', (None, None)),
        ("[1]", (None, None)),
        ("7", (None, None)),
        ("", (None, None)),
        (None, (None, None)),
    ],
)
def test_only_one_whole_object_is_read(spark, text, expected):
    texts = spark.createDataFrame([(text,)], "text string")
    rows = texts.select(F.inline(F.array(json_codec.parse_object(F.col("text"), SCHEMA)))).collect()
    assert [tuple(r) for r in rows] == [expected]
