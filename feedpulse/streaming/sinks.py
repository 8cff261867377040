"""Time-series sinks for streamed metric points.

Both sinks are idempotent per micro-batch: a batch replayed after a failure
writes the same points again, and a point is identified by measurement, tags
and time, so the store ends with one value per point.

* :class:`LineFileSink` writes each batch's line protocol into its own folder
  ``batch_id=<n>`` with dynamic partition overwrite, so a replay replaces it.
* :class:`HttpLineSink` posts bounded chunks of lines per partition to a
  line-protocol write endpoint and raises on any failed write, which fails the
  batch instead of losing points. The transport is a parameter, so tests run
  without a server.
* :class:`PointTable` keeps the points themselves in a Parquet table.

The last two can also replace all points of a time range.
"""

from __future__ import annotations

import base64
import os
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators.points import METRIC_POINTS, encode_lines
from feedpulse.streaming.checkpoints import path_exists
from feedpulse.streaming.replacing import finish_replacing, overwrite_partitions, replace_partitions

#: Sends a body to a URL and returns the answer, if there is one.
Transport = Callable[[str, bytes], bytes | None]

HOUR_NS = 3_600_000_000_000


class LineFileSink:
    def __init__(self, path: str, precision: str = "ns"):
        self.path = path
        self.precision = precision

    def write(self, points: DataFrame, batch_id: int, scope: str = "points") -> None:
        """Write one batch; ``scope`` names the writing query, whose batch ids are its own."""
        lines = encode_lines(points, self.precision).select(
            "line", F.lit(scope).alias("scope"), F.lit(batch_id).alias("batch_id")
        )
        (
            lines.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("scope", "batch_id")
            .text(self.path)
        )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored points of a :class:`LineFileSink`: the latest line per series and time.

    A line's series is everything before the first unescaped space-separated
    field set, and its time the last token; a later batch overwrites an earlier
    value of the same point, as a time-series database does.
    """
    raw = spark.read.text(path)
    series = F.regexp_extract("value", r"^((?:[^ \\]|\\.)*) ", 1)
    stamp = F.regexp_extract("value", r" (-?\d+)$", 1)
    return (
        raw.groupBy("scope", series.alias("series"), stamp.alias("time"))
        .agg(F.max_by("value", "batch_id").alias("line"))
        .select("line")
    )


def write_request(url: str, body: bytes, login: tuple[str, str] | None = None) -> urllib.request.Request:
    """The request of one write; a login goes into its header, never into the URL."""
    request = urllib.request.Request(url, data=body, method="POST")
    if login:
        request.add_header("Authorization", "Basic " + base64.b64encode(":".join(login).encode()).decode())
    return request


def http_transport(timeout: float = 30.0, login: tuple[str, str] | None = None) -> Transport:
    """Posts to the database, as user and password if ``login`` names them."""

    def send(url: str, body: bytes) -> bytes:
        req = write_request(url, body, login)
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if resp.status >= 300:
                raise OSError(f"write to {url} failed with HTTP {resp.status}")
            return resp.read()

    return send


class HttpLineSink:
    """Posts line protocol to ``<base_url>/write?db=...`` in chunks of ``chunk_lines``."""

    def __init__(
        self,
        base_url: str,
        database: str = "reddit_stats",
        precision: str = "ns",
        consistency: str | None = None,
        retention_policy: str | None = None,
        chunk_lines: int = 5000,
        transport: Transport | None = None,
        login: tuple[str, str] | None = None,
    ):
        self.precision = precision
        self.chunk_lines = chunk_lines
        self.transport = transport or http_transport(login=login)
        params = {"db": database, "precision": precision}
        if consistency:
            params["consistency"] = consistency
        if retention_policy:
            params["rp"] = retention_policy
        self.url = f"{base_url.rstrip('/')}/write?{urllib.parse.urlencode(params)}"
        self.query_url = f"{base_url.rstrip('/')}/query?{urllib.parse.urlencode({'db': database})}"

    def write(self, points: DataFrame, batch_id: int, scope: str = "points") -> None:
        url, chunk_lines, transport = self.url, self.chunk_lines, self.transport

        def send(rows):
            sink = _PartitionSender(url, chunk_lines, transport)
            sink.send(r.line for r in rows)

        encode_lines(points, self.precision).foreachPartition(send)

    def replace(self, points: DataFrame, start_ns: int, end_ns: int) -> None:
        """Delete all metric points of ``[start_ns, end_ns)``, then write ``points``.

        A failed deletion or write raises; replacing again completes it.
        """
        for measurement in METRIC_POINTS:
            delete = f'DELETE FROM "{measurement}" WHERE time >= {start_ns} AND time < {end_ns}'
            answer = self.transport(self.query_url, urllib.parse.urlencode({"q": delete}).encode())
            if b'"error"' in (answer or b""):  # the database reports errors with status 200
                raise OSError(f"{delete} failed: {answer.decode(errors='replace')}")
        self.write(points, 0)


class _PartitionSender:
    def __init__(self, url: str, chunk_lines: int, transport: Transport):
        self.url, self.chunk_lines, self.transport = url, chunk_lines, transport

    def send(self, lines: Iterable[str]) -> None:
        chunk: list[str] = []
        for line in lines:
            chunk.append(line)
            if len(chunk) >= self.chunk_lines:
                self.transport(self.url, "\n".join(chunk).encode("utf-8"))
                chunk = []
        if chunk:
            self.transport(self.url, "\n".join(chunk).encode("utf-8"))


class PointTable:
    """Metric points in Parquet files by writing query, batch and hour.

    A batch that is written again replaces itself. Where several batches hold a point, the
    one with the highest number counts.
    """

    KEYS = ("scope", "batch_id", "hour")
    SCHEMA = (
        T.StructType()
        .add("measurement", "string")
        .add("tags", T.MapType(T.StringType(), T.StringType()))
        .add("field", "string")
        .add("value", "long")
        .add("time_ns", "long")
        .add("scope", "string")
        .add("batch_id", "long")
        .add("hour", "long")
    )
    #: Batch number of replaced points; whatever a stream writes later counts more.
    REPLACED = -1

    def __init__(self, path: str):
        self.path = path

    def write(self, points: DataFrame, batch_id: int, scope: str = "points", gather: bool = True) -> None:
        """Write one batch. ``gather`` brings the points of an hour together first.

        That keeps the files of small batches few; large ones need no shuffle of all points.
        """
        rows = self._placed(points, F.lit(scope), batch_id)
        overwrite_partitions(rows.hint("rebalance", "scope", "hour") if gather else rows, self.path, self.KEYS)

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored points: ``measurement, tags, field, value, time_ns``.

        Only points of times that several batches wrote are compared with each other.
        """
        rows = self._rows(spark).where("time_ns IS NOT NULL")
        batches = rows.groupBy("time_ns").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        # one row for each slide of the windows, however many points there are
        shared = F.broadcast(batches.where("first < last").select("time_ns"))
        point = Window.partitionBy("measurement", F.array_sort(F.map_entries("tags")), "field", "time_ns")
        latest = rows.join(shared, "time_ns", "left_semi").withColumn("latest", F.max("batch_id").over(point))
        names = self.SCHEMA.names[:5]
        return rows.join(shared, "time_ns", "left_anti").select(names).union(latest.where("batch_id = latest").select(names))

    def replace(self, points: DataFrame, start_ns: int, end_ns: int) -> None:
        """Put ``points`` in place of everything stored in ``[start_ns, end_ns)``.

        Only partitions of the hours in that range are rewritten. If this is cut off,
        replacing again completes it.
        """
        spark = points.sparkSession
        finish_replacing(spark, self.path, self.SCHEMA, self.KEYS)
        rows = self._placed(points, F.col("measurement"), self.REPLACED)
        if path_exists(spark, self.path):
            touched = self._rows(spark).where(F.col("hour").between(start_ns // HOUR_NS, (end_ns - 1) // HOUR_NS))
            kept = touched.where((F.col("time_ns") < start_ns) | (F.col("time_ns") >= end_ns))
            # a partition is only replaced by rows, so each gets one without a point
            marks = touched.select(*self.KEYS).distinct()
            rows = rows.unionByName(kept).unionByName(marks, allowMissingColumns=True)
        replace_partitions(rows, self.path, self.KEYS)

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.SCHEMA).parquet(self.path)

    def _placed(self, points: DataFrame, scope: F.Column, batch_id: int) -> DataFrame:
        hour = F.expr(f"(time_ns - pmod(time_ns, {HOUR_NS})) div {HOUR_NS}")
        return points.select(
            *self.SCHEMA.names[:5], scope.alias("scope"), F.lit(batch_id).cast("long").alias("batch_id"), hour.alias("hour")
        )


def database_sink(url: str | None = None, database: str = "reddit_stats") -> HttpLineSink:
    """The database that ``url`` or the environment names, with the environment's login.

    Reads ``INFLUXDB_HOST``, ``INFLUXDB_PORT``, ``INFLUXDB_USERNAME`` and ``INFLUXDB_PASSWORD``.
    """
    env = os.environ
    url = url or f"http://{env.get('INFLUXDB_HOST', 'localhost')}:{env.get('INFLUXDB_PORT', '8086')}"
    user = env.get("INFLUXDB_USERNAME")
    return HttpLineSink(url, database, login=(user, env.get("INFLUXDB_PASSWORD", "")) if user else None)
