"""Rows at the edges: trailing text, far creation times, copies in uneven windows, long chains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from feedpulse.functions.jsonvalues import is_single_object, parse_object
from feedpulse.operators.graph import connected_components
from feedpulse.operators.points import time_ns
from feedpulse.operators.windows import windowed_agg
from feedpulse.plans.points import created_time


def test_text_behind_an_object_is_rejected(spark):
    # Made-up messages, some deliberately broken.
    values = {'{"a":1}': True, '{"a":[{"b":1}]}': True, '{"a":1}]{}': False, '{"a":1} ] x }': False, '{"a":1}{}': False}
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    found = rows.select("value", is_single_object("value", parse_object("value", ["a"])).alias("ok")).collect()
    assert {row.value: row.ok for row in found} == values


def test_far_creation_times_do_not_overflow(spark):
    feed = spark.createDataFrame([(2e10,), (9.2e9,), (-1.5,), (None,)], "created_utc double")
    found = created_time(feed).select(time_ns("ts").alias("ns")).collect()
    assert {row.ns for row in found} == {9_200_000_000 * 10**9, -2 * 10**9}


def test_copies_count_once_if_the_step_does_not_divide_the_length(spark):
    row = (datetime(2026, 5, 2, 14), "a", 0, 7)
    feed = spark.createDataFrame([row, row], "ts timestamp, k string, partition int, offset long")
    found = windowed_agg(feed, "ts", ["k"], "45 seconds", "30 seconds", message_keys=["partition", "offset"])
    assert {r["count"] for r in found.collect()} == {1}


def test_one_key_over_many_time_blocks(spark):
    seconds = [7 * i * i % 50_000 for i in range(400)]
    feed = spark.createDataFrame([(s, "bot") for s in seconds], "s long, k string")
    feed = feed.select(F.timestamp_seconds("s").alias("ts"), "k")
    found = windowed_agg(feed, "ts", ["k"], "10 minutes", "1 minute").select(F.unix_seconds("window_start").alias("s"), "count")
    expected = {}
    for s in seconds:
        for start in range(s // 60 * 60 - 540, s // 60 * 60 + 1, 60):
            expected[start] = expected.get(start, 0) + 1
    assert {row.s: row["count"] for row in found.collect()} == expected


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS src", "id + 1 AS dst").union(spark.sql("SELECT 900L, 901L"))
    labels = {row.node: row.label for row in connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}
