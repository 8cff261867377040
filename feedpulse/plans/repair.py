"""Repair the stored metric points of a time range, such as an outage.

While a consumer is down, messages pile up and are then timed by their late arrival, so the
points of that time are wrong. The repair recomputes them from the stored logs by creation
time and puts them in place of everything the sink holds in the range.

    python -m feedpulse.plans.repair /data/feed 2026-05-02T15:15 2026-05-02T15:30
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import metrics
from feedpulse.operators.points import metric_tags
from feedpulse.operators.windows import duration_us
from feedpulse.plans import points as P
from feedpulse.streaming.checkpoints import checkpoint_root
from feedpulse.streaming.sinks import HttpLineSink, PointTable, database_sink

#: No metric's window is longer.
LONGEST_WINDOW = "30 minutes"


def moment_ns(moment: dt.datetime) -> int:
    """Nanoseconds since 1970; a time without a zone is UTC."""
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return round((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1)) * 1000


def points_created_between(spark: SparkSession, root: str, start_ns: int, end_ns: int) -> DataFrame:
    """Points of all metrics in ``[start_ns, end_ns)``, with messages timed by their creation.

    Messages that no window of the range holds are left out before anything is shuffled.
    """
    first = start_ns // 1000 - duration_us(LONGEST_WINDOW)
    feeds = [
        P.created_time(feed).where(F.unix_micros("ts").between(first, end_ns // 1000)) for feed in P.metric_feeds(spark, root)
    ]
    found = P.points_of_metrics(metrics.all_metrics(*feeds, added=metric_tags))
    return found.where((F.col("time_ns") >= start_ns) & (F.col("time_ns") < end_ns))


def repair_range(
    spark: SparkSession, root: str, sink: HttpLineSink | PointTable, start: dt.datetime, end: dt.datetime
) -> None:
    """Replace the sink's points from ``start`` up to ``end`` by ones recomputed from the logs."""
    span = moment_ns(start), moment_ns(end)
    sink.replace(points_created_between(spark, root, *span), *span)


def repair_metric_range(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2026, 5, 2, 15, 15),
    end: dt.datetime = dt.datetime(2026, 5, 2, 15, 30),
) -> DataFrame:
    """What a table of the streamed points holds after a repair: points timed by creation from
    ``start`` up to ``end``, and by arrival elsewhere."""
    table = PointTable(f"{checkpoint_root(spark)}/points-{uuid.uuid4().hex}")
    table.write(P.all_metrics_stream(spark, root), 0, gather=False)
    repair_range(spark, root, table, start, end)
    return table.read(spark)


REPAIR_METRIC_RANGE_SQL = f"""SELECT * FROM ({P.ALL_METRICS_STREAM_SQL})
WHERE time_ns < 1777734900000000000 OR time_ns >= 1777735800000000000
UNION ALL
SELECT * FROM ({P.BACKFILL_METRICS_EVENT_TIME_SQL})
WHERE time_ns >= 1777734900000000000 AND time_ns < 1777735800000000000"""


def main() -> None:
    parser = argparse.ArgumentParser(prog="feedpulse.plans.repair", description=__doc__.splitlines()[0])
    parser.add_argument("logs", help="folder of the stored topic logs")
    parser.add_argument("start", type=dt.datetime.fromisoformat, help="first moment to repair, UTC")
    parser.add_argument("end", type=dt.datetime.fromisoformat, help="first moment to leave alone, UTC")
    parser.add_argument("--database-url")
    parser.add_argument("--database", default="reddit_stats")
    parser.add_argument("--points", help="repair the table of points in this folder instead of the database")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("feedpulse-repair").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    sink = PointTable(args.points) if args.points else database_sink(args.database_url, args.database)
    repair_range(spark, args.logs, sink, args.start, args.end)


if __name__ == "__main__":
    main()
