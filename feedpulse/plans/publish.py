"""Publishing polled items as feed messages: project, flatten the author, encode JSON."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.schemas import COMMENTS, FIELDS, POSTS
from feedpulse.sources.tables import COMMENT_ITEMS, POST_ITEMS, read_items, table_path

_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def adult_filter_is_on() -> bool:
    """Whether the setting ``NSFW_FILTER`` of the environment is exactly 1."""
    return os.environ.get("NSFW_FILTER") == "1"


def without_adult(items: DataFrame) -> DataFrame:
    """Drop items whose ``over_18`` is true; false and null stay."""
    return items.where(~F.coalesce(F.col("over_18"), F.lit(False)))


def project_item(items: DataFrame, topic: str) -> list[Column]:
    """The published attributes of an item, in order; an absent column is a typed null
    and a user object is replaced by its name."""
    present = {f.name: f.dataType for f in items.schema.fields}
    cols = []
    for name, kind in FIELDS[topic]:
        if name not in present:
            cols.append(F.lit(None).cast(_TYPES[kind]).alias(name))
        elif isinstance(present[name], T.StructType):
            cols.append(F.col(f"{name}.name").alias(name))
        else:
            cols.append(F.col(name))
    return cols


def publish_items(items: DataFrame, topic: str, nsfw_filter: bool | None = None) -> DataFrame:
    """``topic, value``: one JSON message per item, nulls written as JSON null.

    Adult items are dropped with ``nsfw_filter``, which defaults to the environment's setting.
    """
    if adult_filter_is_on() if nsfw_filter is None else nsfw_filter:
        items = without_adult(items)
    value = F.to_json(F.struct(*project_item(items, topic)), {"ignoreNullFields": "false"})
    return items.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish_comment_items(spark: SparkSession, root: str, nsfw_filter: bool | None = None) -> DataFrame:
    """Polled comments as messages of topic comments with the nine published keys."""
    return publish_items(read_items(spark, table_path(root, COMMENT_ITEMS)), COMMENTS, nsfw_filter)


def publish_post_items(spark: SparkSession, root: str, nsfw_filter: bool | None = None) -> DataFrame:
    """Polled posts as messages of topic posts with the 23 published keys."""
    return publish_items(read_items(spark, table_path(root, POST_ITEMS)), POSTS, nsfw_filter)


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages as UTF-8 text files, one folder per topic."""
    messages.write.mode("append").partitionBy("topic").text(path)


def kafka_producer_options(bootstrap_servers: str) -> dict[str, str]:
    """Options of Spark's Kafka sink; rows carry ``topic`` and ``value`` and no key."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def send_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send each message keyless to its topic (needs the Kafka connector on the classpath)."""
    messages.write.format("kafka").options(**kafka_producer_options(bootstrap_servers)).save()


def project_items(items: DataFrame, topic: str, nsfw_filter: bool = False) -> DataFrame:
    """Items reduced to the published attributes as typed columns, before encoding."""
    if nsfw_filter:
        items = without_adult(items)
    return items.select(*project_item(items, topic))


def project_comment_items(spark: SparkSession, root: str) -> DataFrame:
    """Polled comments as the nine published attributes, the author flattened to its name."""
    return project_items(read_items(spark, table_path(root, COMMENT_ITEMS)), COMMENTS)


def project_post_items(spark: SparkSession, root: str) -> DataFrame:
    """Polled posts as the 23 published attributes, the author flattened to its name."""
    return project_items(read_items(spark, table_path(root, POST_ITEMS)), POSTS)


def publish_all_items(spark: SparkSession, root: str, nsfw_filter: bool | None = None) -> DataFrame:
    """Messages of both topics, ``topic, value``, ready for the Kafka sink or ``write_messages``."""
    return publish_comment_items(spark, root, nsfw_filter).unionByName(
        publish_post_items(spark, root, nsfw_filter)
    )


def publish_items_without_adult(spark: SparkSession, root: str) -> DataFrame:
    """Messages of both topics with adult items left out (the publisher's adult filter on)."""
    return publish_all_items(spark, root, nsfw_filter=True)
