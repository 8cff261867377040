"""Windowed counts of a stream that wait for late messages as long as it takes.

A batch is counted by key and pane, a time span one slide wide, and these counts are added to
a table of panes. The windows that hold a changed pane are then built from that table. So no
message is copied for each of its windows, what is kept is one row for each key, pane and
batch, and a message that comes hours late corrects the windows it belongs to.

The table is partitioned by hour and batch. A batch reads only the hours around its own
messages, and one that is repeated after a failure replaces what it wrote before. Hours so
old that no message can belong to them any more may be deleted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.windows import duration_us, floor_time, windowed_agg
from feedpulse.streaming.checkpoints import path_exists
from feedpulse.streaming.replacing import overwrite_partitions

HOUR_US = 3_600_000_000


class Counted(NamedTuple):
    """Rows to count: ``ts``, ``keys`` and ``smallest``, whose minimum goes along.

    ``window`` is a length and, if windows overlap, a slide.
    """

    rows: DataFrame
    keys: list[str]
    window: tuple[str, ...]
    count_name: str = "count"
    smallest: tuple[str, ...] = ()


def add_batch(batch: DataFrame, counted: Counted, path: str, batch_id: int) -> DataFrame | None:
    """Add a batch of rows to the panes in ``path``; returns the windows it changed."""
    spark = batch.sparkSession
    _, keys, window, count_name, smallest = counted
    length = duration_us(window[0])
    in_hour = F.floor(F.unix_micros("ts") / HOUR_US)
    hours = {row.hour for row in batch.select(in_hour.alias("hour")).distinct().collect()}
    if not hours:
        return None
    pane = floor_time(F.col("ts"), duration_us(window[-1])).alias("ts")
    counts = batch.groupBy(pane, *keys, *smallest).agg(F.count("*").alias("n"))
    counts = counts.withColumns({"hour": in_hour, "batch_id": F.lit(batch_id).cast("long")})
    overwrite_partitions(counts, path, ["hour", "batch_id"])

    reach = -(-length // HOUR_US)
    near = sorted({hour + step for hour in hours for step in range(-reach, reach + 1)})
    folders = [folder for folder in (f"{path}/hour={hour}" for hour in near) if path_exists(spark, folder)]
    panes = spark.read.schema(counts.schema).option("basePath", path).parquet(*folders)
    panes = panes.withColumns({"key": F.xxhash64(*keys), "old": (F.col("batch_id") != batch_id).cast("int")})
    changed = panes.where("old = 0").groupBy("key").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    apart = F.expr(f"INTERVAL {length} MICROSECONDS")
    around = panes.join(changed, "key").where(F.col("ts").between(F.col("first") - apart, F.col("last") + apart))
    carried = {name: name for name in (*smallest, "old")}
    windows = windowed_agg(around, "ts", keys, *window, count_name=count_name, weight_col="n", min_cols=carried)
    return windows.where("old = 0").drop("old")
