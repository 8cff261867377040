"""Streaming readers of the topic logs: Kafka live, or a folder of exported log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.schemas import LOG_SCHEMA

# Consumer group of each topic's metric job.
CONSUMER_GROUPS = {"comments": "comment-stream", "posts": "post-stream"}


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    Offsets live in the query's checkpoint, not in the broker's group commits,
    so each query gets its own group prefix and restarts exactly where it stopped.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": CONSUMER_GROUPS.get(topic, topic),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """A topic as a stream of log rows (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **options)).load()
    return raw.select(
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def file_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log rows from Parquet files arriving in a folder (replay and tests)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
