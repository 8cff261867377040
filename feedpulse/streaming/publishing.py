"""Publish polled items continuously: each as one JSON message on its topic.

    python -m feedpulse.streaming.publishing /data/polled --checkpoints /shared/checkpoints

One query for each topic follows the poller's files. Its checkpoint records what has been
read, so a restart neither loses a message nor, in files, repeats one; a broker may get the
messages of the batch that was cut off twice. Brokers are those of ``KAFKA_URL``, and adult
items are dropped if ``NSFW_FILTER`` is 1.
"""

from __future__ import annotations

import argparse
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.plans.publish import kafka_producer_options, publish_items
from feedpulse.schemas import TOPICS, item_schema
from feedpulse.sources.tables import ITEM_TABLES, stream_path
from feedpulse.streaming.checkpoints import checkpoint_for, checkpoint_root


def item_stream(spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Polled items of one topic from Parquet files arriving at ``path``."""
    reader = spark.readStream.schema(item_schema(topic))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_publishing(
    spark: SparkSession,
    items: DataFrame,
    topic: str,
    *,
    brokers: str | None = None,
    folder: str | None = None,
    nsfw_filter: bool | None = None,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Send the messages of an item stream to ``brokers``, or write them below ``folder``.

    Without either, the brokers are those of ``KAFKA_URL``.
    """
    writer = (
        publish_items(items, topic, nsfw_filter)
        .writeStream.queryName(f"publish_{topic}")
        .option("checkpointLocation", checkpoint or checkpoint_for(spark, "publish", topic))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if folder:
        return writer.format("text").partitionBy("topic").start(f"{folder}/{topic}")
    return writer.format("kafka").options(**kafka_producer_options(brokers or os.environ["KAFKA_URL"])).start()


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages written below ``folder``: ``topic, value``."""
    parts = [spark.read.text(f"{folder}/{topic}").select(F.lit(topic).alias("topic"), "value") for topic in TOPICS]
    return reduce(DataFrame.unionByName, parts)


def publish_items_stream(spark: SparkSession, root: str) -> DataFrame:
    """The messages of both topics after the polled items have been read as streams."""
    work = f"{checkpoint_root(spark)}/publish-{uuid.uuid4().hex}"
    for topic in TOPICS:
        items = item_stream(spark, stream_path(root, ITEM_TABLES[topic]), topic)
        start_publishing(
            spark, items, topic, folder=f"{work}/messages", trigger={"availableNow": True}, checkpoint=f"{work}/{topic}"
        ).awaitTermination()
    return read_messages(spark, f"{work}/messages")


def launch(argv: list[str] | None = None) -> list[StreamingQuery]:
    """Start both publishers as the arguments say."""
    parser = argparse.ArgumentParser(prog="feedpulse.streaming.publishing", description=__doc__.splitlines()[0])
    parser.add_argument("items", help="folder of the polled items")
    parser.add_argument("--brokers", help="brokers other than those of KAFKA_URL")
    parser.add_argument("--messages", help="write messages to this folder instead of sending them")
    parser.add_argument("--once", action="store_true", help="stop after what is there now")
    parser.add_argument("--checkpoints", help="shared folder for the queries' progress")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("feedpulse-publishing")
    if args.checkpoints:
        builder = builder.config("spark.checkpoint.dir", args.checkpoints)
    spark = builder.getOrCreate()
    trigger = {"availableNow": True} if args.once else None
    return [
        start_publishing(
            spark, item_stream(spark, stream_path(args.items, ITEM_TABLES[topic]), topic), topic,
            brokers=args.brokers, folder=args.messages, trigger=trigger,
        )
        for topic in TOPICS
    ]


if __name__ == "__main__":
    for query in launch():
        query.awaitTermination()
