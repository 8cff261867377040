"""Decoding the topic logs: typed feeds, rejects, content types, words and key drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.classify import post_type
from feedpulse.functions.text import occurrences, tokens
from feedpulse.operators.decode import (
    MESSAGE_KEY,
    activity,
    decode_messages,
    rejected_messages,
    valid_messages,
)
from feedpulse.operators.windows import windowed_agg
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS, FIELDS, POSTS, TOPICS
from feedpulse.sources.tables import read_topic_log


# Column order of the typed feeds: the text first, then the published attributes.
FEED_COLUMNS = {
    COMMENTS: ["body", "body_html", "subreddit_name_prefixed", "permalink", "link_permalink",
               "link_author", "created_utc", "author", "over_18"],
    POSTS: [n for n, _ in FIELDS[POSTS]],
}


def _feed(spark: SparkSession, root: str, topic: str) -> DataFrame:
    names = FEED_COLUMNS[topic]
    feed = valid_messages(read_topic_log(spark, root, topic), topic, names)
    return feed.select("partition", "offset", "ts", *names)


def ingest_comment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed comments, one row per valid message (distinct partition and offset)."""
    return _feed(spark, root, COMMENTS)


def ingest_post_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts, one row per valid message (distinct partition and offset)."""
    return _feed(spark, root, POSTS)


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid message of both topics with its first reject reason and stored value."""
    parts = [rejected_messages(read_topic_log(spark, root, t), t) for t in TOPICS]
    return parts[0].unionByName(parts[1])


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    parts = []
    for topic in TOPICS:
        decoded = decode_messages(read_topic_log(spark, root, topic), topic, fields=[])
        parts.append(
            decoded.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason")
            .distinct()
        )
    rejects = parts[0].unionByName(parts[1])
    return rejects.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def classify_post_type(spark: SparkSession, root: str) -> DataFrame:
    """The content type of every valid post message, as the type metric derives it."""
    posts = valid_messages(
        read_topic_log(spark, root, POSTS), POSTS, ["permalink", "post_hint", "is_self", "is_video"]
    )
    return posts.select("partition", "offset", "permalink", post_type().alias("type"))


def tokenize_feed_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct word of every valid message with its occurrences in that message.

    Words are counted within their message, so the one shuffle carries texts, and no
    task holds a row for each word of its messages.
    """
    logs = [read_topic_log(spark, root, topic) for topic in (COMMENTS, POSTS)]
    texts = activity(*logs, [], with_text=True, distinct=False)
    messages = texts.groupBy(*MESSAGE_KEY).agg(F.collect_set(F.struct("ts", "text")).alias("sent"))
    words = F.flatten(F.transform("sent", lambda row: tokens(row["text"])))
    counted = messages.select(*MESSAGE_KEY, F.explode(occurrences(words)).alias("found"))
    return counted.select(*MESSAGE_KEY, "found.word", "found.occurrences")


def unknown_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys outside each topic's field list, with the number of messages holding them."""
    parts = []
    for topic in TOPICS:
        known = [n for n, _ in FIELDS[topic]]
        decoded = decode_messages(read_topic_log(spark, root, topic), topic, fields=[], keep_value=True)
        objects = decoded.where(F.coalesce(F.col("reason") != F.lit("malformed"), F.lit(True)))
        unknown = F.array_distinct(
            F.filter(F.json_object_keys("value"), lambda k: ~k.isin(*known))
        )
        per_message = (
            objects.select("topic", "partition", "offset", unknown.alias("fields"))
            .where(F.size("fields") > 0)
            .distinct()
        )
        parts.append(per_message.select("topic", F.explode("fields").alias("field")))
    keys = parts[0].unionByName(parts[1])
    return keys.groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages"))


def sliding_count_by_key(
    spark: SparkSession,
    root: str,
    feed: str = POSTS,
    key: str = "domain",
    length: str = "10 minutes",
    slide: str = "1 minute",
) -> DataFrame:
    """Valid messages per value of one top-level JSON key and sliding window.

    The value is the JSON string, or a number's JSON text; absent, null and
    other JSON types form one null group.
    """
    decoded = decode_messages(read_topic_log(spark, root, feed), feed, fields=[], extra_keys=[key])
    rows = (
        decoded.where(F.col("reason").isNull())
        .select("partition", "offset", "ts", F.col("_key_0").alias("value"))
        .distinct()
    )
    return windowed_agg(rows, "ts", ["value"], length, slide, count_name="count")


INGEST_COMMENT_FEED_SQL = f"""WITH {R.VALID_COMMENTS}
SELECT "partition", "offset", ts, {', '.join(FEED_COLUMNS[COMMENTS])} FROM valid_comments"""

INGEST_POST_FEED_SQL = f"""WITH {R.VALID_POSTS}
SELECT "partition", "offset", ts, {', '.join(FEED_COLUMNS[POSTS])} FROM valid_posts"""

QUARANTINE_REJECTS_SQL = f"""WITH {R.messages_cte(COMMENTS, 'comment_log')},
{R.messages_cte(POSTS, 'post_log')},
tagged AS (
  SELECT topic, "partition", "offset", {R.reason_sql(COMMENTS)} AS reason, value FROM comments_msgs
  UNION ALL
  SELECT topic, "partition", "offset", {R.reason_sql(POSTS)} AS reason, value FROM posts_msgs
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

REJECT_SUMMARY_SQL = f"""SELECT topic, reason, count(*) AS messages
FROM ({QUARANTINE_REJECTS_SQL})
GROUP BY ALL"""

CLASSIFY_POST_TYPE_SQL = f"""WITH {R.VALID_POSTS}
SELECT "partition", "offset", permalink, {R.POST_TYPE_SQL} AS type FROM valid_posts"""

TOKENIZE_FEED_TEXT_SQL = f"""WITH {R.VALID_BOTH},
words AS (SELECT topic, "partition", "offset", {R.words_sql('text')} AS word FROM activity)
SELECT topic, "partition", "offset", word, count(*) AS occurrences FROM words GROUP BY ALL"""

UNKNOWN_FIELD_REPORT_SQL = f"""WITH {R.messages_cte(COMMENTS, 'comment_log')},
{R.messages_cte(POSTS, 'post_log')},
msgs AS (
  SELECT topic, "partition", "offset", value FROM comments_msgs WHERE is_object
  UNION ALL
  SELECT topic, "partition", "offset", value FROM posts_msgs WHERE is_object
),
keyed AS (
  SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(value)) AS field FROM msgs
)
SELECT topic, field, count(*) AS messages FROM keyed
WHERE NOT (topic = 'comments' AND field IN {tuple(n for n, _ in FIELDS[COMMENTS])})
  AND NOT (topic = 'posts' AND field IN {tuple(n for n, _ in FIELDS[POSTS])})
GROUP BY ALL"""

SLIDING_COUNT_BY_KEY_SQL = f"""WITH {R.VALID_POSTS},
keyed AS (
  SELECT v.ts, CASE WHEN json_type(m.value, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                    THEN json_extract_string(m.value, '$.domain') END AS value
  FROM valid_posts v JOIN posts_msgs m USING ("partition", "offset")
)
SELECT make_timestamp(window_start_us) AS window_start, make_timestamp(window_end_us) AS window_end,
       key AS value, count(*) AS count
FROM {R.sliding('keyed', 'value', 600, 60)}
GROUP BY ALL"""


def decode_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every message of both topics, decoded: ``topic, partition, offset, ts, reason``
    and the attributes both feeds share; ``reason`` is null for a valid message."""
    shared = ["subreddit_name_prefixed", "permalink", "created_utc", "author", "over_18"]
    parts = [
        decode_messages(read_topic_log(spark, root, t), t, shared)
        .select("topic", "partition", "offset", "ts", "reason", *shared)
        .distinct()
        for t in TOPICS
    ]
    return parts[0].unionByName(parts[1])


DECODE_FEEDS_SQL = f"""WITH {R.messages_cte(COMMENTS, 'comment_log')},
{R.messages_cte(POSTS, 'post_log')},
tagged AS (
  SELECT topic, "partition", "offset", ts, {R.reason_sql(COMMENTS)} AS reason, value, is_object FROM comments_msgs
  UNION ALL
  SELECT topic, "partition", "offset", ts, {R.reason_sql(POSTS)} AS reason, value, is_object FROM posts_msgs
)
SELECT topic, "partition", "offset", ts, reason,
  {R.typed_sql('subreddit_name_prefixed', 'string')},
  {R.typed_sql('permalink', 'string')},
  {R.typed_sql('created_utc', 'double')},
  {R.typed_sql('author', 'string')},
  {R.typed_sql('over_18', 'boolean')}
FROM tagged"""
