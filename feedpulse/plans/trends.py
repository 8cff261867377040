"""Emerging words: use that rises sharply against the word's own recent past.

Words are counted per 10-minute window (as the word metrics tokenize them).
For each word and window the baseline is the mean count over the previous six
windows, zeros included, taken with a range frame over the window index so that
windows without the word count as zero. A word emerges when its count is at
least ``min_count`` and at least ``ratio`` times ``baseline + 1``; the score is
a Poisson z-score of the count against the baseline.

The frame is partitioned by word: a word's rows are one per window in which it
occurs, bounded by the time span, however often the word is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.text import tokens
from feedpulse.operators.decode import activity
from feedpulse.operators.windows import duration_us, floor_time
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import read_topic_log


def word_window_counts(texts: DataFrame, width_us: int) -> DataFrame:
    """``window_index, word, count`` of lower-cased words per tumbling window."""
    words = texts.select(
        (F.unix_micros(floor_time(F.col("ts"), width_us)) / F.lit(width_us)).cast("bigint").alias("window_index"),
        F.explode(tokens("text")).alias("word"),
    )
    return words.groupBy("window_index", "word").agg(F.count(F.lit(1)).alias("count"))


def rising(counts: DataFrame, history: int, min_count: int, ratio: float) -> DataFrame:
    """Rows of ``counts`` that rise against the mean of the previous ``history`` windows."""
    past = Window.partitionBy("word").orderBy("window_index").rangeBetween(-history, -1)
    scored = counts.withColumn(
        "baseline", F.coalesce(F.sum("count").over(past), F.lit(0)) / F.lit(float(history))
    )
    scored = scored.withColumn(
        "score", (F.col("count") - F.col("baseline")) / F.sqrt(F.col("baseline") + F.lit(1.0))
    )
    return scored.where(
        (F.col("count") >= min_count) & (F.col("count") >= F.lit(ratio) * (F.col("baseline") + F.lit(1.0)))
    )


def emerging_words(
    spark: SparkSession,
    root: str,
    window: str = "10 minutes",
    history: int = 6,
    min_count: int = 10,
    ratio: float = 3.0,
) -> DataFrame:
    """Words whose count in a window jumps against their mean over the previous windows.

    Columns: ``window_start, window_end, word, count, baseline, score``. Only
    windows with a full history inside the feed are scored.
    """
    width = duration_us(window)
    logs = [read_topic_log(spark, root, t) for t in (COMMENTS, POSTS)]
    texts = activity(*logs, [], with_text=True)
    counts = word_window_counts(texts, width)
    # where the feed starts: the earliest arrival, a one-column scan of the logs
    start = logs[0].select("timestamp").unionByName(logs[1].select("timestamp")).agg(
        F.min(F.unix_micros("timestamp"))
    ).collect()[0][0]
    if start is None:
        return _empty(spark)
    first = (start - start % width) // width
    hits = rising(counts, history, min_count, ratio).where(F.col("window_index") >= first + history)
    start_us = F.col("window_index") * F.lit(width)
    return hits.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(width)).alias("window_end"),
        "word",
        "count",
        F.col("baseline").cast("double").alias("baseline"),
        F.col("score").cast("double").alias("score"),
    )


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "window_start timestamp, window_end timestamp, word string, count bigint, baseline double, score double",
    )
