"""Activity sessions: runs of events of one key separated by less than a gap.

Sessionizing all of a key's events in one window partition would put a
prolific key (a bot with a third of all messages) into a single task. Instead:

1. Events are partitioned by key and a coarse time bucket; inside each bucket,
   a window function marks where a pause of ``gap`` or more starts a new run,
   and each run becomes one partial session (first time, last time, events).
   A busy key is thus spread over as many tasks as it has buckets.
2. Partial sessions of a key (at most one per run and bucket, a number bounded
   by the time span rather than by traffic) are ordered by first time and
   merged where the pause between one's last and the next one's first event is
   shorter than ``gap``; runs never overlap across buckets, so that is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_us: int,
    bucket_us: int | None = None,
) -> DataFrame:
    """``*keys, session_start, session_end, items``; ``session_end`` is the last event plus the gap."""
    keys = list(keys)
    bucket_us = bucket_us or max(gap_us, 60_000_000)
    us = F.unix_micros(time_col)
    events = df.select(*keys, us.alias("_t"), (us - F.pmod(us, F.lit(bucket_us))).alias("_b"))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    marked = events.withColumn(
        "_new", F.when(prev.isNull() | (F.col("_t") - prev >= F.lit(gap_us)), 1).otherwise(0)
    )
    runs = marked.withColumn(
        "_run", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    partial = runs.groupBy(*keys, "_b", "_run").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")
    )

    by_key = Window.partitionBy(*keys).orderBy("_first", "_b")
    prev_last = F.lag("_last").over(by_key)
    joined = partial.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("_first") - prev_last >= F.lit(gap_us)), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = joined.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n")
    )
    return merged.select(
        *keys,
        F.timestamp_micros("_first").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        F.col("_n").cast("bigint").alias("items"),
    )
