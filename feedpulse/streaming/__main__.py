"""Start the continuous job: both topics in, metric points out.

    python -m feedpulse.streaming /data/decoded --checkpoints /shared/checkpoints
    python -m feedpulse.streaming /data/decoded --logs /data/feed --points /data/points --once

Brokers are those of ``KAFKA_URL`` and the database that of ``INFLUXDB_HOST`` and
``INFLUXDB_PORT``, unless options name others. The database login comes from
``INFLUXDB_USERNAME`` and ``INFLUXDB_PASSWORD`` only, so no command line shows it.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.streaming.pipeline import start_feed_job
from feedpulse.streaming.sinks import LineFileSink, database_sink
from feedpulse.streaming.sources import file_log_stream, kafka_log_stream

LOG_FILES = {COMMENTS: "comment_log*", POSTS: "post_log*"}


def launch(argv: list[str] | None = None) -> list[StreamingQuery]:
    """Start all queries as the arguments say."""
    parser = argparse.ArgumentParser(prog="feedpulse.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("decoded", help="folder for the decoded messages")
    parser.add_argument("--brokers", default=os.environ.get("KAFKA_URL", "localhost:9092"))
    parser.add_argument("--logs", help="replay log files of this folder instead of reading brokers")
    parser.add_argument("--database-url")
    parser.add_argument("--database", default="reddit_stats")
    parser.add_argument("--points", help="write line files to this folder instead of the database")
    parser.add_argument("--once", action="store_true", help="stop after what is there now")
    parser.add_argument("--checkpoints", help="shared folder for the queries' progress")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("feedpulse-streaming")
    if args.checkpoints:
        builder = builder.config("spark.checkpoint.dir", args.checkpoints)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    logs = {
        topic: file_log_stream(spark, f"{args.logs}/{files}") if args.logs else kafka_log_stream(spark, args.brokers, topic)
        for topic, files in LOG_FILES.items()
    }
    sink = LineFileSink(args.points) if args.points else database_sink(args.database_url, args.database)
    trigger = {"availableNow": True} if args.once else None
    return start_feed_job(spark, logs, args.decoded, sink.write, trigger=trigger)


if __name__ == "__main__":
    for query in launch():
        query.awaitTermination()
