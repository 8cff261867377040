"""Stored tables of the feed: topic logs, raw polled items and offset commits.

Every reader declares its schema, so no footer sampling or inference happens and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.schemas import COMMENTS, LOG_SCHEMA, OFFSETS_SCHEMA, POSTS

COMMENT_LOG = "comment_log"
POST_LOG = "post_log"
COMMENT_ITEMS = "comment_items"
POST_ITEMS = "post_items"
CONSUMER_OFFSETS = "consumer_offsets"
COMMENT_ARCHIVE = "comment_archive"

ITEM_TABLES = {COMMENTS: COMMENT_ITEMS, POSTS: POST_ITEMS}
LOG_TABLES = {COMMENTS: COMMENT_LOG, POSTS: POST_LOG}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The same location for a stream, which reads single files through a pattern only."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_log(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """A topic log: ``value, topic, partition, offset, timestamp``, read as it is stored.

    ``spread`` deals the rows round-robin over so many partitions first. That ships every
    message, and helps only where a log of few row groups meets many idle cores.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    return log.repartition(spread) if spread else log


def read_topic_log(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The log of topic ``comments`` or ``posts`` in a folder of tables."""
    return read_log(spark, table_path(root, LOG_TABLES[topic]))


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Offset commits: ``group_id, topic, partition, offset, commit_ts``."""
    return spark.read.schema(OFFSETS_SCHEMA).parquet(path)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Raw polled items (comments or posts) as the poller stored them."""
    return spark.read.parquet(path)
