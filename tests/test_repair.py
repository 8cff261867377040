"""Replacing the stored points of a time range, in files and in a database."""

from __future__ import annotations

import os
from urllib.parse import unquote_plus

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from feedpulse.plans import repair
from feedpulse.streaming import replacing
from feedpulse.streaming.sinks import HOUR_NS, HttpLineSink, PointTable
from oracle import assert_same_rows

POINTS = StructType(PointTable.SCHEMA.fields[:5])


def points(spark, *values: tuple[str, int, int]):
    rows = [("comment_rate", {"subreddit": name}, "count", value, time) for name, value, time in values]
    return spark.createDataFrame(rows, POINTS)


def stored(table: PointTable, spark) -> list[tuple[str, int, int]]:
    return sorted((row.tags["subreddit"], row.value, row.time_ns) for row in table.read(spark).collect())


def test_repaired_range_equals_the_recomputed_points(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert assert_same_rows(repair.repair_metric_range(spark, root), repair.REPAIR_METRIC_RANGE_SQL, root) > 0


def test_stale_points_go_and_others_stay(spark, scratch_dir):
    table = PointTable(os.path.join(scratch_dir, "points"))
    hour = 500_000 * HOUR_NS
    table.write(points(spark, ("a", 1, hour - 1), ("a", 2, hour), ("stale", 3, hour + 5), ("b", 4, hour + 10)), 0, "rates")
    table.write(points(spark, ("stale", 5, hour + HOUR_NS), ("a", 6, hour)), 1, "rates")
    assert stored(table, spark) == [
        ("a", 1, hour - 1), ("a", 6, hour), ("b", 4, hour + 10), ("stale", 3, hour + 5), ("stale", 5, hour + HOUR_NS),
    ]
    for _ in range(2):  # twice gives the same as once
        table.replace(points(spark, ("a", 7, hour)), hour, hour + 10)
        assert stored(table, spark) == [("a", 1, hour - 1), ("a", 7, hour), ("b", 4, hour + 10), ("stale", 5, hour + HOUR_NS)]
    table.replace(points(spark), hour - 1, hour + 2 * HOUR_NS)
    assert stored(table, spark) == []
    table.write(points(spark, ("a", 8, hour)), 2, "rates")  # a late message after the repair
    assert stored(table, spark) == [("a", 8, hour)]


def test_only_times_of_several_batches_are_compared(spark, scratch_dir):
    table = PointTable(os.path.join(scratch_dir, "points"))
    table.write(points(spark, *(("a", 1, time) for time in range(50))), 0)
    table.write(points(spark, ("a", 2, 49), ("b", 3, 50)), 1)
    assert stored(table, spark) == sorted([*(("a", 1, time) for time in range(49)), ("a", 2, 49), ("b", 3, 50)])
    compared = table.read(spark)._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)[1]
    assert "LeftSemi" in compared


def test_a_replacement_that_was_cut_off_is_completed(spark, scratch_dir, monkeypatch):
    table = PointTable(os.path.join(scratch_dir, "points"))
    table.write(points(spark, ("a", 1, 5), ("b", 2, HOUR_NS)), 0)

    def crash(*args):
        raise RuntimeError("the process ends here")

    with monkeypatch.context() as patch:
        patch.setattr(replacing, "overwrite_partitions", crash)
        with pytest.raises(RuntimeError):
            table.replace(points(spark, ("a", 3, 5)), 0, 10)
    assert stored(table, spark) == [("a", 1, 5), ("b", 2, HOUR_NS)]
    replacing.finish_replacing(spark, table.path, table.SCHEMA, table.KEYS)
    assert stored(table, spark) == [("a", 3, 5), ("b", 2, HOUR_NS)]


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch_dir):
    table = PointTable(os.path.join(scratch_dir, "points"))
    table.write(points(spark, ("a", 1, 5)), 0)
    with pytest.raises(AnalysisException):
        table.replace(points(spark, ("a", 3, 5)).drop("field"), 0, 10)
    failing = points(spark, ("a", 3, 5)).selectExpr(
        "measurement", "tags", "field", "CAST(raise_error('no value') AS bigint) AS value", "time_ns"
    )
    with pytest.raises(Exception, match="no value"):
        table.replace(failing, 0, 10)
    assert stored(table, spark) == [("a", 1, 5)]


def test_the_database_deletes_before_it_writes(spark, scratch_dir):
    log = os.path.join(scratch_dir, "requests")

    def transport(url, body):
        # stands in for the database: requests end up in one file
        with open(log, "a", encoding="utf-8") as file:
            file.write(f"{url} {unquote_plus(body.decode())}\n")
        return b'{"results":[{"statement_id":0}]}'

    HttpLineSink("http://tsdb.invalid:8086", transport=transport).replace(points(spark, ("a", 3, 5)).coalesce(1), 0, 10)
    with open(log, encoding="utf-8") as file:
        *deletes, write = file.read().splitlines()
    assert len(deletes) == 6
    assert 'http://tsdb.invalid:8086/query?db=reddit_stats q=DELETE FROM "comment_rate" WHERE time >= 0 AND time < 10' in deletes
    assert write.endswith(" comment_rate,subreddit=a count=3i 5")


def test_a_refused_deletion_fails_the_repair(spark):
    refusing = HttpLineSink("http://tsdb.invalid:8086", transport=lambda url, body: b'{"results":[{"error":"not allowed"}]}')
    with pytest.raises(OSError, match="not allowed"):
        refusing.replace(points(spark, ("a", 3, 5)), 0, 10)
