"""Approximate answers with small state: distinct authors, heavy-hitter words and authors.

Distinct authors per sliding window use HyperLogLog sketches: one sketch per
10-second pane (a few kilobytes, built with map-side merging), and each
30-minute window unions the sketches of its 180 panes. State and shuffle size
depend on the number of panes, not on the number of messages or authors.

Heavy hitters come from a frequent-items sketch per window, whose size follows from
the allowed error and not from the number of distinct words or authors. While a
window has fewer distinct keys than the sketch has slots, its counts are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.text import tokens
from feedpulse.operators.decode import activity
from feedpulse.operators.windows import duration_us, floor_time
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import read_topic_log

# HyperLogLog precision: 2^14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14


def _feed(spark: SparkSession, root: str, columns, with_text=False) -> DataFrame:
    return activity(
        read_topic_log(spark, root, COMMENTS), read_topic_log(spark, root, POSTS), columns, with_text=with_text
    )


def approx_distinct_authors(
    spark: SparkSession, root: str, length: str = "30 minutes", slide: str = "10 seconds"
) -> DataFrame:
    """Estimated distinct non-null authors and exact messages per sliding window."""
    length_us, slide_us = duration_us(length), duration_us(slide)
    n = length_us // slide_us
    feed = _feed(spark, root, ["author"])
    panes = feed.groupBy(floor_time(F.col("ts"), slide_us).alias("_pane")).agg(
        F.hll_sketch_agg("author", HLL_LG_K).alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    pane_us = F.unix_micros("_pane")
    starts = F.sequence(pane_us - F.lit((n - 1) * slide_us), pane_us, F.lit(slide_us))
    spread = panes.select("_sketch", "_n", F.explode(starts).alias("_start"))
    windows = spread.groupBy("_start").agg(
        F.hll_union_agg("_sketch").alias("_u"), F.sum("_n").alias("messages")
    )
    return windows.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(length_us)).alias("window_end"),
        F.hll_sketch_estimate("_u").cast("double").alias("approx_users"),
        F.col("messages").cast("bigint").alias("messages"),
    )


def _heavy_hitters(rows: DataFrame, key: str, phi: float, eps: float) -> DataFrame:
    """``window_start, item, count`` of the keys with at least ``phi`` of a window's rows.

    The sketch never counts a key too low, and by at most 3.5 / slots of the window's rows
    too high; so many slots are taken that this stays within ``eps``.
    """
    slots = 2 ** math.ceil(math.log2(3.5 / eps))
    most = math.ceil(1 / (phi - eps))  # no more keys than this can reach the share
    found = rows.groupBy("window_start").agg(
        F.expr(f"approx_top_k({key}, {most}, {slots * 3 // 4})").alias("_top"), F.count(key).alias("_total")
    )
    hits = found.select("window_start", "_total", F.inline("_top"))
    return hits.where(F.col("count") >= F.lit(phi) * F.col("_total"))


def approx_top_words(
    spark: SparkSession, root: str, phi: float = 0.001, eps: float = 0.0001, window: str = "1 hour"
) -> DataFrame:
    """Words making up at least ``phi`` of an hour's word occurrences.

    ``approx_count`` is off by at most ``eps`` of them.
    """
    width = duration_us(window)
    words = _feed(spark, root, [], with_text=True).select(
        floor_time(F.col("ts"), width).alias("window_start"), F.explode(tokens("text")).alias("word")
    )
    return _heavy_hitters(words, "word", phi, eps).select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(width)).alias("window_end"),
        F.col("item").alias("word"),
        F.col("count").alias("approx_count"),
    )


def approx_author_heavy_hitters(
    spark: SparkSession, root: str, phi: float = 0.005, eps: float = 0.0005, window: str = "30 minutes"
) -> DataFrame:
    """Authors with at least ``phi`` of a 30-minute window's messages (bot spotting)."""
    width = duration_us(window)
    feed = _feed(spark, root, ["author"]).where(F.col("author").isNotNull())
    authors = feed.select(floor_time(F.col("ts"), width).alias("window_start"), "author")
    return _heavy_hitters(authors, "author", phi, eps).select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(width)).alias("window_end"),
        F.col("item").alias("username"),
        F.col("count").alias("approx_count"),
    )


# --- DuckDB reference SQL (exact heavy hitters) -----------------------------------

APPROX_TOP_WORDS_SQL = f"""WITH {R.VALID_BOTH},
words AS (SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS h, {R.words_sql('text')} AS word FROM activity),
counts AS (SELECT h, word, count(*) AS c FROM words GROUP BY ALL),
totals AS (SELECT h, sum(c) AS n FROM counts GROUP BY h)
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, word, c AS approx_count
FROM counts JOIN totals USING (h) WHERE c >= 0.001 * n"""

APPROX_AUTHOR_HEAVY_HITTERS_SQL = f"""WITH {R.VALID_BOTH},
counts AS (
  SELECT epoch_us(ts) - epoch_us(ts) % 1800000000 AS w, author, count(*) AS c
  FROM activity WHERE author IS NOT NULL GROUP BY ALL
),
totals AS (SELECT w, sum(c) AS n FROM counts GROUP BY w)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 1800000000) AS window_end,
       author AS username, c AS approx_count
FROM counts JOIN totals USING (w) WHERE c >= 0.005 * n"""
