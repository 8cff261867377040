"""Window boundaries, the pane rewrite and word rules, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import metrics
from feedpulse.operators.windows import direct_windows, windowed_agg
from feedpulse.plans import ingest
from feeds import comment, post, write_logs

EPOCH = dt.datetime(1970, 1, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def test_window_boundaries(spark):
    rows = [(at(1205), "a"), (at(1229), "a"), (at(1230), "a"), (at(1231), "b"), (at(1300), "a")]
    df = spark.createDataFrame(rows, "ts timestamp, k string")
    out = windowed_agg(df, "ts", ["k"], "60 seconds", "30 seconds")
    got = sorted((int((r.window_end - EPOCH).total_seconds()), r.k, r["count"]) for r in out.collect())
    assert got == [
        (1230, "a", 2),
        (1260, "a", 3),
        (1260, "b", 1),
        (1290, "a", 1),
        (1290, "b", 1),
        (1320, "a", 1),
        (1350, "a", 1),
    ]


@pytest.mark.parametrize("length, slide", [("30 minutes", "10 seconds"), ("60 seconds", "30 seconds"), ("10 seconds", "10 seconds")])
def test_panes_equal_direct_windows(spark, length, slide):
    # odd rows: a null key, repeated rows, a row on a pane boundary
    rows = [(at(t), k) for t, k in [(0, "x"), (9.999, "x"), (10, "x"), (10, "x"), (1799, None), (1800, "y"), (3725.5, "x")]]
    df = spark.createDataFrame(rows, "ts timestamp, k string")
    a = windowed_agg(df, "ts", ["k"], length, slide, min_cols={"m": "k"})
    b = direct_windows(df, "ts", ["k"], length, slide, min_cols={"m": "k"})
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_panes_equal_direct_windows_over_several_blocks(spark):
    draw = random.Random(5)
    rows = [(at(draw.uniform(-9000, 9000)), draw.choice(["a", "b", None]), draw.choice(["u", "v", "w", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "ts timestamp, k string, m string")
    for keys in (["k"], []):
        a = windowed_agg(df, "ts", keys, "10 minutes", "1 minute", min_cols={"low": "m"})
        b = direct_windows(df, "ts", keys, "10 minutes", "1 minute", min_cols={"low": "m"})
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_added_columns_are_made_once_for_equal_windows(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def label(key, count):
        calls.add(1)
        return f"{key}{count}"

    df = spark.createDataFrame([(at(3600), "a"), (at(3700), "a")], "ts timestamp, k string")
    out = windowed_agg(df, "ts", ["k"], "30 minutes", "10 seconds", added={"label": label("k", "count")}).collect()
    assert len(out) == 190 and all(row.label == f"a{row['count']}" for row in out)
    assert calls.value <= 6


def test_counts_sum_law(spark):
    rows = [(at(i * 7.3), f"k{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "ts timestamp, k string")
    out = windowed_agg(df, "ts", ["k"], "30 minutes", "10 seconds")
    assert out.agg(F.sum("count")).collect()[0][0] == 200 * 180


def words(spark, texts, ts=None):
    rows = [(ts or at(0), t) for t in texts]
    df = spark.createDataFrame(rows, "ts timestamp, text string")
    return {r.word: r["count"] for r in metrics.word_frequency(df).collect()}


def test_word_rules(spark):
    assert words(spark, ["spark"] * 5) == {}
    assert words(spark, ["Spark Spark Spark", "SPARK SPARK SPARK"]) == {"spark": 6}
    assert words(spark, ["Is"] * 6) == {}
    assert words(spark, ["is, the"] * 6) == {"is,": 6, "the": 6}
    assert words(spark, [""] * 6) == {}
    assert words(spark, ["a b"] * 6) == {"a": 6, "b": 6}
    assert words(spark, ["x y"] * 6) == {"x y": 6}
    assert words(spark, ["\t lead\x0bvt\x0cff\r\n"] * 6) == {"lead": 6, "vt": 6, "ff": 6}
    # final sigma and full lower-casing, independent of locale
    assert words(spark, ["ΟΔΟΣ ΣΑΣ İ"] * 6) == {"οδος": 6, "σας": 6, "i̇": 6}


def test_words_split_by_window(spark):
    rows = [(at(9), "edge edge edge"), (at(10), "edge edge edge")]
    df = spark.createDataFrame(rows, "ts timestamp, text string")
    assert metrics.word_frequency(df).count() == 0


def test_words_are_counted_within_their_message(spark, scratch_dir):
    sent = (comment(body="b A b is\nB c"), at(0), 0, 1)
    root = write_logs(spark, scratch_dir, [sent, sent, (comment(body="is"), at(1), 0, 2)], [(post("a b", "b"), at(2))])
    words = ingest.tokenize_feed_text(spark, root)
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of messages, not of a row for each word
    assert sorted(tuple(row) for row in words.collect()) == [
        ("comments", 0, 1, "a", 1), ("comments", 0, 1, "b", 3), ("comments", 0, 1, "c", 1), ("posts", 0, 0, "a", 1), ("posts", 0, 0, "b", 2),
    ]
