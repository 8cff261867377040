"""Publishing polled items as streams: same messages as in batch, also after a stop."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from feedpulse.plans import publish
from feedpulse.schemas import FIELDS, TOPICS, item_schema
from feedpulse.sources.tables import ITEM_TABLES, read_items, table_path
from feedpulse.streaming import publishing
from feedpulse.streaming.sources import kafka_options

ONCE = {"availableNow": True}


def messages(rows) -> Counter:
    return Counter((row.topic, json.dumps(json.loads(row.value), sort_keys=True)) for row in rows.collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_streamed_messages_equal_those_of_a_batch(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    found = messages(publishing.publish_items_stream(spark, root))
    assert found == messages(publish.publish_all_items(spark, root, nsfw_filter=False))


@pytest.mark.parametrize("topic", TOPICS)
def test_each_message_holds_the_published_attributes(spark, data_dir, topic):
    root = os.path.join(data_dir, "sf0.001")
    items = read_items(spark, table_path(root, ITEM_TABLES[topic]))
    names = [name for name, _ in FIELDS[topic]]
    wanted = Counter()
    for row in items.collect():
        wanted[json.dumps({name: row[name].name if name == "author" and row[name] else row[name] for name in names}, sort_keys=True)] += 1
    found = messages(publish.publish_items(items, topic))
    assert {value: n for (_, value), n in found.items()} == wanted
    typed = publish.project_items(items, topic)
    assert typed.columns == names
    assert Counter(json.dumps(row.asDict(), sort_keys=True) for row in typed.collect()) == wanted


def test_a_stop_loses_and_repeats_no_message(spark, data_dir, scratch_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    items = read_items(spark, table_path(root, ITEM_TABLES["posts"]))
    arriving, folder = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    monkeypatch.setenv("NSFW_FILTER", "1")
    for part in items.randomSplit([1.0, 1.0, 1.0], seed=4):
        part.coalesce(1).write.mode("append").parquet(arriving)
        stream = publishing.item_stream(spark, arriving, "posts", max_files_per_trigger=1)
        publishing.start_publishing(
            spark, stream, "posts", folder=folder, trigger=ONCE, checkpoint=os.path.join(scratch_dir, "progress")
        ).awaitTermination()
    kept = publish.without_adult(items)
    assert 0 < kept.count() < items.count()
    written = spark.read.text(os.path.join(folder, "posts")).select("topic", "value")
    assert messages(written) == messages(publish.publish_items(kept, "posts"))


@pytest.mark.parametrize("setting, dropped", [("1", True), ("0", False), ("true", False), ("", False), (None, False)])
def test_only_the_setting_1_drops_adult_items(spark, monkeypatch, setting, dropped):
    monkeypatch.delenv("NSFW_FILTER", raising=False)
    if setting is not None:
        monkeypatch.setenv("NSFW_FILTER", setting)
    items = spark.createDataFrame([(True,), (False,), (None,)], "over_18 boolean")
    assert publish.publish_items(items, "comments").count() == (2 if dropped else 3)


def test_messages_written_in_batch_lie_in_one_folder_a_topic(spark, scratch_dir):
    rows = spark.createDataFrame([("comments", '{"a":"é\\\\n"}'), ("posts", "{}")], "topic string, value string")
    publish.write_messages(rows, os.path.join(scratch_dir, "messages"))
    assert messages(spark.read.text(os.path.join(scratch_dir, "messages"))) == messages(rows)


def test_items_are_read_as_they_are_stored(spark, data_dir):
    for topic in TOPICS:
        stored = read_items(spark, table_path(os.path.join(data_dir, "sf0.001"), ITEM_TABLES[topic])).schema
        assert {f.name: f.dataType for f in item_schema(topic)} == {f.name: f.dataType for f in stored}


def test_each_topic_has_its_own_consumer_group():
    comments = kafka_options("broker:9092", "comments")
    assert comments == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "comments",
        "startingOffsets": "latest",
        "groupIdPrefix": "comment-stream",
        "failOnDataLoss": "true",
    }
    posts = kafka_options("broker:9092", "posts", starting_offsets="earliest", max_offsets_per_trigger=5)
    assert (posts["groupIdPrefix"], posts["startingOffsets"], posts["maxOffsetsPerTrigger"]) == ("post-stream", "earliest", "5")
