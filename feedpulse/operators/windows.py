"""Time windows: epoch-aligned ``[start, end)`` windows of a length sliding by a step.

A direct sliding window copies every input row into ``length / slide`` windows
(180 copies for 30 minutes every 10 seconds) before aggregating. Instead the
batch form first aggregates each key per *pane*, a tumbling bucket one slide
wide, and only then combines the panes of each window ("No pane, no gain", Li et al.,
SIGMOD Record 2005). Counts, sums, minima and maxima combine this way.

Partitioning. The pane aggregate is a hash aggregate with a map-side partial
step, so a hot key is pre-combined before any shuffle and is spread over tasks by
``(key, pane)``. The pane rows are then hash-partitioned by key and time block: each key
holds at most one row per pane, a number bounded by the time span and not by
data volume; long time spans are cut into blocks, so no task holds a key's whole
history. There each key's panes are sorted by time, and its count is written out for all
windows between two changes at once, without a further exchange and without adding up
``length / slide`` copies of each pane.

Windows whose length is no multiple of the slide use :func:`direct_windows`, Spark's own
``window`` grouping.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a time block, in window lengths: one pane in so many lies in two blocks.
BLOCK_LENGTHS = 8

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_us(text: str | int) -> int:
    """Parse '30 minutes', '10 seconds', '1 hour' (or microseconds as an int)."""
    if isinstance(text, int):
        return text
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS_US:
        raise ValueError(f"cannot read duration {text!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2)]


def floor_time(ts: Column, step_us: int) -> Column:
    """Start of the epoch-aligned bucket of width ``step_us`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def add_us(ts: Column, us: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (us if isinstance(us, Column) else F.lit(us)))


def windowed_agg(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    length: str | int,
    slide: str | int | None = None,
    *,
    count_name: str = "count",
    weight_col: str | None = None,
    min_cols: dict[str, str] | None = None,
    message_keys: Sequence[str] | None = None,
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows per window and key, with optional combinable extras.

    Returns ``window_start, window_end, *keys, count_name`` plus ``min_cols``
    (output name -> input column, the minimum per window and key). With
    ``weight_col`` the count is the sum of that column instead of the row count.
    Only windows and keys holding at least one row appear.

    ``added`` are further columns (name -> expression over the keys, the count and the
    minima). They are worked out once for all neighbouring windows of a key that are alike,
    which saves most of the time where they are texts or maps.

    ``message_keys`` names columns that identify a message when the input may
    still hold whole-row copies. Copies share key and pane, so the rows are
    hash-partitioned once by ``(key, pane)`` and copies are dropped and panes
    counted inside each task: one shuffle of the projected rows instead of one
    to drop copies and another for the pane partials. A hot key is split by
    pane, so a task holds at most one key's traffic of one slide.
    """
    length_us = duration_us(length)
    slide_us = duration_us(slide) if slide is not None else length_us
    min_cols, added = dict(min_cols or {}), dict(added or {})
    keys = list(keys)
    if length_us % slide_us:
        if message_keys:
            df = df.select(*keys, *min_cols.values(), time_col, *message_keys).distinct()
        return direct_windows(
            df, time_col, keys, length, slide, count_name=count_name,
            weight_col=weight_col, min_cols=min_cols,
        ).withColumns(added)
    n = length_us // slide_us

    weight = F.col(weight_col) if weight_col else F.lit(1)
    pane_aggs = [F.sum(weight).alias("_n")] if weight_col else [F.count(F.lit(1)).alias("_n")]
    # Columns whose minimum is carried are grouping keys of the pane step, which
    # keeps it a hash aggregate (a string minimum needs a sort-based one); the
    # minimum is taken where panes merge into windows, inside each key's task.
    carried = [F.col(src).alias(out) for out, src in min_cols.items()]
    pane = floor_time(F.col(time_col), slide_us).alias("_pane")
    if message_keys:
        if weight_col:
            raise ValueError("message_keys and weight_col cannot be combined")
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = df.select(*keys, *carried, pane, *message_keys)
        rows = rows.repartition(parts, *keys, "_pane").distinct()
        panes = rows.groupBy(*keys, *min_cols, "_pane").agg(*pane_aggs)
    else:
        panes = df.groupBy(*keys, *carried, pane).agg(*pane_aggs)

    if n == 1:
        windows = panes.withColumnRenamed("_pane", "window_start")
        if min_cols:
            windows = windows.groupBy(*keys, "window_start").agg(
                F.sum("_n").alias("_n"), *[F.min(c).alias(c) for c in min_cols]
            )
        windows = windows.withColumn(count_name, F.col("_n").cast("bigint")).withColumns(added)
    else:
        runs = _runs_of_windows(panes, keys, length_us, slide_us, list(min_cols))
        runs = runs.withColumn(count_name, F.col("_n").cast("bigint")).withColumns(added)
        starts = F.explode(F.sequence("_from", "_to", F.lit(slide_us)))
        windows = runs.select(*keys, count_name, *min_cols, *added, starts.alias("_start"))
        windows = windows.withColumn("window_start", F.timestamp_micros("_start"))
    return windows.select(
        "window_start",
        add_us(F.col("window_start"), length_us).alias("window_end"),
        *keys,
        count_name,
        *min_cols,
        *added,
    )


def _runs_of_windows(
    panes: DataFrame, keys: list[str], length_us: int, slide_us: int, min_cols: list[str]
) -> DataFrame:
    """``_n`` and the minima of a key's windows that start at ``_from``, ``_to`` or in between.

    A key's counts only change where a pane enters or leaves the window. They are taken at
    these changes and hold up to the next one, so no pane is copied and added up once for
    every window.
    """
    # An explicit partition count: the stage below multiplies rows, so it must not be sized
    # (and coalesced) by its small pane input.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A pane goes to each time block in which one of its windows starts, so a busy key is
    # split by time and all panes of a window still meet in one task.
    block_us = BLOCK_LENGTHS * length_us
    pane_us = F.unix_micros("_pane")
    first = pane_us - F.lit(length_us - slide_us)
    blocks = F.sequence(F.floor(first / block_us), F.floor(pane_us / block_us))
    panes = panes.withColumn("_block", F.explode(blocks)).repartition(max(parts, 1), *keys, "_block")

    kinds = {name: panes.schema[name].dataType for name in min_cols}
    enters = F.struct(first.alias("_at"), F.col("_n"), F.lit(1).alias("_panes"), *min_cols)
    leaves = F.struct(
        (pane_us + F.lit(slide_us)).alias("_at"), (-F.col("_n")).alias("_n"), F.lit(-1).alias("_panes"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()],
    )
    changes = panes.select(*keys, "_block", F.inline(F.array(enters, leaves)))
    so_far = Window.partitionBy(*keys, "_block").orderBy("_at")
    held = so_far.rangeBetween(slide_us - length_us, 0)
    runs = changes.select(
        *keys,
        F.greatest("_at", F.col("_block") * block_us).alias("_from"),
        (F.least(F.lead("_at").over(so_far), (F.col("_block") + 1) * block_us) - F.lit(slide_us)).alias("_to"),
        F.sum("_n").over(so_far).alias("_n"),
        F.sum("_panes").over(so_far).alias("_panes"),
        *[F.min(name).over(held).alias(name) for name in min_cols],
    )
    return runs.where("_panes > 0 AND _from <= _to")


def direct_windows(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    length: str | int,
    slide: str | int | None = None,
    *,
    count_name: str = "count",
    weight_col: str | None = None,
    min_cols: dict[str, str] | None = None,
) -> DataFrame:
    """The same result through Spark's ``window`` grouping (works on streams)."""
    length_s = f"{duration_us(length)} microseconds"
    slide_s = f"{duration_us(slide)} microseconds" if slide is not None else length_s
    min_cols = dict(min_cols or {})
    agg = [F.sum(weight_col).alias("_n")] if weight_col else [F.count(F.lit(1)).alias("_n")]
    agg += [F.min(src).alias(out) for out, src in min_cols.items()]
    out = df.groupBy(F.window(time_col, length_s, slide_s).alias("_w"), *keys).agg(*agg)
    return out.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *keys,
        F.col("_n").cast("bigint").alias(count_name),
        *min_cols,
    )
