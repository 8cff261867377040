"""Distinct keys and rows per sliding window, without copying rows into every window.

A row in pane ``p`` (``slide``-wide tumbling bucket) lies in the ``k = length /
slide`` windows whose start index is ``p - k + 1 .. p``. So

* the rows of a window are a range sum over panes: each pane adds ``+n`` at
  window index ``p - k + 1`` and ``-n`` at ``p + 1`` of a difference array;
* a key is active in a window when one of its panes is: a key's active panes,
  in order, form runs in which consecutive panes are at most ``k`` apart, and
  each run covers the contiguous window indexes ``first - k + 1 .. last``, so it
  adds ``+1`` and ``-1`` at the ends. Runs of one key never touch, so no key is
  counted twice.

Prefix sums over the difference array give both values at every change point;
they are taken in two levels (running sums inside blocks of window indexes plus
the totals of earlier blocks), so no step sees more than one block or the short
list of block totals. Finally each change point is expanded into the windows up
to the next one. The work is proportional to key-panes plus windows, where
spreading every key-pane over its ``k`` windows would cost ``k`` times the
key-panes (180 for 30 minutes every 10 seconds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Window indexes per prefix-sum block (one day of 10-second slides).
BLOCK = 8640


def sliding_distinct_counts(
    df: DataFrame,
    key: str,
    time_col: str,
    length_us: int,
    slide_us: int,
    message_keys: Sequence[str] = (),
    block: int = BLOCK,
) -> DataFrame:
    """``window_start, window_end, keys, rows`` for every window holding a row.

    ``keys`` counts distinct non-null values of ``key``; ``rows`` counts rows
    (distinct ``message_keys`` when given, so copies count once).
    """
    k = length_us // slide_us
    us = F.unix_micros(time_col)
    pane = ((us - F.pmod(us, F.lit(slide_us))) / F.lit(slide_us)).cast("bigint").alias("_p")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(key).alias("_k"), pane, *message_keys)
    if message_keys:
        rows = rows.repartition(parts, "_k", "_p").distinct()
    panes = rows.groupBy("_k", "_p").agg(F.count(F.lit(1)).alias("_n"))

    row_events = panes.select((F.col("_p") - F.lit(k - 1)).alias("pos"), F.col("_n").alias("dm"), F.lit(0).alias("du"))
    row_events = row_events.unionByName(
        panes.select((F.col("_p") + 1).alias("pos"), (-F.col("_n")).alias("dm"), F.lit(0).alias("du"))
    )
    by_key = Window.partitionBy("_k").orderBy("_p")
    prev = F.lag("_p").over(by_key)
    runs = (
        panes.where(F.col("_k").isNotNull())
        .withColumn("_new", F.when(prev.isNull() | (F.col("_p") - prev > F.lit(k)), 1).otherwise(0))
        .withColumn("_run", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("_k", "_run")
        .agg(F.min("_p").alias("_first"), F.max("_p").alias("_last"))
    )
    key_events = runs.select((F.col("_first") - F.lit(k - 1)).alias("pos"), F.lit(0).alias("dm"), F.lit(1).alias("du"))
    key_events = key_events.unionByName(
        runs.select((F.col("_last") + 1).alias("pos"), F.lit(0).alias("dm"), F.lit(-1).alias("du"))
    )
    changes = (
        row_events.unionByName(key_events)
        .groupBy("pos")
        .agg(F.sum("dm").alias("dm"), F.sum("du").alias("du"))
        .withColumn("_b", F.floor(F.col("pos") / F.lit(block)))
    )

    # level 1: block totals and the sums of all earlier blocks (one row per block)
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = changes.groupBy("_b").agg(
        F.sum("dm").alias("_bm"), F.sum("du").alias("_bu"), F.min("pos").alias("_bfirst")
    )
    blocks = blocks.select(
        "_b",
        F.coalesce(F.sum("_bm").over(earlier), F.lit(0)).alias("_om"),
        F.coalesce(F.sum("_bu").over(earlier), F.lit(0)).alias("_ou"),
        F.lead("_bfirst").over(Window.orderBy("_b")).alias("_next_block_first"),
    )
    # level 2: running sums inside each block, plus the earlier blocks' totals
    inside = Window.partitionBy("_b").orderBy("pos")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = changes.join(blocks, "_b").select(
        "pos",
        (F.col("_om") + F.sum("dm").over(running)).alias("rows"),
        (F.col("_ou") + F.sum("du").over(running)).alias("keys"),
        F.coalesce(F.lead("pos").over(inside), F.col("_next_block_first")).alias("_next"),
    )
    held = values.where((F.col("rows") > 0) & F.col("_next").isNotNull())
    windows = held.select(
        F.explode(F.sequence(F.col("pos"), F.col("_next") - 1)).alias("_s"), "keys", "rows"
    )
    start_us = F.col("_s") * F.lit(slide_us)
    return windows.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(length_us)).alias("window_end"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("rows").cast("bigint").alias("rows"),
    )
