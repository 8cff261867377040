"""The six windowed metrics over stored topic logs, timed by arrival.

Each function takes a session and a folder of tables and returns the metric as
a DataFrame: valid messages only, each distinct (partition, offset) once, time
the log timestamp, epoch-aligned ``[start, end)`` windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import metrics
from feedpulse.plans import reference_sql as R
from feedpulse.operators.decode import MESSAGE_KEY, activity, valid_messages, valid_rows
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import read_topic_log


def comments(spark: SparkSession, root: str, fields: list[str], distinct: bool = True) -> DataFrame:
    pick = valid_messages if distinct else valid_rows
    return pick(read_topic_log(spark, root, COMMENTS), COMMENTS, fields)


def posts(spark: SparkSession, root: str, fields: list[str], distinct: bool = True) -> DataFrame:
    pick = valid_messages if distinct else valid_rows
    return pick(read_topic_log(spark, root, POSTS), POSTS, fields)


def both(
    spark: SparkSession, root: str, columns: list[str], with_text: bool = False, distinct: bool = True
) -> DataFrame:
    return activity(
        read_topic_log(spark, root, COMMENTS),
        read_topic_log(spark, root, POSTS),
        columns,
        with_text=with_text,
        distinct=distinct,
    )


# The window metrics drop copies of a message inside their pane shuffle.


def trending_post(spark: SparkSession, root: str) -> DataFrame:
    """Comments per commented post, 30-minute windows every 30 seconds."""
    rows = comments(spark, root, ["link_permalink", "subreddit_name_prefixed"], distinct=False)
    return metrics.trending_post(rows, message_keys=MESSAGE_KEY)


def active_user(spark: SparkSession, root: str) -> DataFrame:
    """Posts plus comments per author, 30-minute windows every 10 seconds."""
    return metrics.active_user(both(spark, root, ["author"], distinct=False), message_keys=MESSAGE_KEY)


def comment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Comments per community, one-minute windows every 30 seconds."""
    rows = comments(spark, root, ["subreddit_name_prefixed"], distinct=False)
    return metrics.rate(rows, message_keys=MESSAGE_KEY)


def post_rate(spark: SparkSession, root: str) -> DataFrame:
    """Posts per community, one-minute windows every 30 seconds."""
    rows = posts(spark, root, ["subreddit_name_prefixed"], distinct=False)
    return metrics.rate(rows, message_keys=MESSAGE_KEY)


def type_count(spark: SparkSession, root: str) -> DataFrame:
    """Posts per content type, one-minute windows every 10 seconds."""
    rows = posts(spark, root, ["post_hint", "is_self", "is_video"], distinct=False)
    return metrics.type_count(rows, message_keys=MESSAGE_KEY)


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Words seen more than five times per 10-second window, over both feeds."""
    return metrics.word_frequency(both(spark, root, [], with_text=True))


TRENDING_POST_SQL = f"WITH {R.VALID_COMMENTS}\n" + R.metric_sql("trending_post")
ACTIVE_USER_SQL = f"WITH {R.VALID_BOTH}\n" + R.metric_sql("active_user")
COMMENT_RATE_SQL = f"WITH {R.VALID_COMMENTS}\n" + R.metric_sql("comment_rate")
POST_RATE_SQL = f"WITH {R.VALID_POSTS}\n" + R.metric_sql("post_rate")
TYPE_COUNT_SQL = f"WITH {R.VALID_POSTS}\n" + R.metric_sql("type_count")
WORD_FREQUENCY_SQL = f"WITH {R.VALID_BOTH}\n" + R.metric_sql("word_frequency")
