"""Metric rows as time-series points, their line protocol, rollups and recomputation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import metrics
from feedpulse.operators import points as P
from feedpulse.operators.decode import valid_messages
from feedpulse.operators.windows import windowed_agg
from feedpulse.plans import feed_metrics
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import POST_ITEMS, read_items, read_topic_log, table_path

COMMENT_COLUMNS = ["link_permalink", "subreddit_name_prefixed", "author", "body", "created_utc"]
POST_COLUMNS = [
    "subreddit_name_prefixed", "author", "title", "selftext", "post_hint", "is_self", "is_video",
    "created_utc",
]


#: Nanoseconds since 1970 fit a long up to here, the longest window's end included.
LAST_POINT_SECOND = 9_223_370_000


def metric_feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Valid comments and posts with every column the six metrics read."""
    comments = valid_messages(read_topic_log(spark, root, COMMENTS), COMMENTS, COMMENT_COLUMNS)
    posts = valid_messages(read_topic_log(spark, root, POSTS), POSTS, POST_COLUMNS)
    return comments, posts


def points_of_metrics(rows: dict[str, DataFrame]) -> DataFrame:
    """Long points of several metrics: ``measurement, tags, field, value, time_ns``."""
    parts = [P.metric_point_rows(name, df) for name, df in rows.items()]
    return reduce(DataFrame.unionByName, parts)


def all_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """The points the streaming job writes after reading both whole logs (arrival time)."""
    comments, posts = metric_feeds(spark, root)
    return points_of_metrics(metrics.all_metrics(comments, posts, added=P.metric_tags))


def created_time(feed: DataFrame) -> DataFrame:
    """Messages timed by ``created_utc`` rounded down to whole seconds.

    Messages without a creation time, or with one whose windows no point time can hold,
    are left out here and listed by :func:`unplaced_messages`.
    """
    seconds = F.floor(F.col("created_utc"))
    return feed.where(_has_point_time()).withColumn("ts", F.timestamp_seconds(seconds))


def _has_point_time() -> Column:
    return F.coalesce(F.col("created_utc").between(-LAST_POINT_SECOND, LAST_POINT_SECOND), F.lit(False))


def unplaced_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages that a backfill by creation time cannot place: ``topic, created_utc, n``."""
    feeds = zip(("comments", "posts"), metric_feeds(spark, root))
    parts = [
        feed.where(~_has_point_time()).groupBy(F.lit(topic).alias("topic"), "created_utc").agg(F.count("*").alias("n"))
        for topic, feed in feeds
    ]
    return reduce(DataFrame.unionByName, parts)


def backfill_metrics_event_time(spark: SparkSession, root: str) -> DataFrame:
    """All six metrics recomputed over the stored logs by each item's creation time."""
    comments, posts = metric_feeds(spark, root)
    return points_of_metrics(metrics.all_metrics(created_time(comments), created_time(posts), added=P.metric_tags))


def sink_timeseries(spark: SparkSession, root: str, precision: str = "ns") -> DataFrame:
    """Line protocol of every metric point, at the given time precision."""
    comments, posts = metric_feeds(spark, root)
    rows = metrics.all_metrics(comments, posts, added=P.line_start)
    return reduce(DataFrame.unionByName, [P.metric_lines(m, df, precision) for m, df in rows.items()])


def downsample_points_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup of the metric points per measurement, tag set and field.

    A map cannot be a grouping key, so tags are grouped as their entries sorted
    by key, which compares whole maps regardless of key order.
    """

    def sorted_tags(metric: str) -> dict[str, Column]:
        return {"tags": F.array_sort(F.map_entries(P.metric_tags(metric)["tags"]))}

    comments, posts = metric_feeds(spark, root)
    pts = points_of_metrics(metrics.all_metrics(comments, posts, added=sorted_tags))
    hour_ns = 3_600_000_000_000
    keyed = pts.select(
        "measurement",
        F.col("tags").alias("_tags"),
        "field",
        "value",
        "time_ns",
        (F.col("time_ns") - F.pmod(F.col("time_ns"), F.lit(hour_ns))).alias("_hour_ns"),
    )
    rolled = keyed.groupBy("measurement", "_tags", "field", "_hour_ns").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.max_by("value", "time_ns").alias("last_value"),
    )
    return rolled.select(
        "measurement",
        F.map_from_entries("_tags").alias("tags"),
        "field",
        F.timestamp_micros(F.expr("_hour_ns div 1000")).alias("hour_start"),
        "points",
        "max_value",
        F.col("sum_value").cast("bigint").alias("sum_value"),
        "last_value",
    )


def points_trending_post(spark: SparkSession, root: str) -> DataFrame:
    """trending_post rows as points tagged by post and community."""
    return P.metric_points("trending_post", feed_metrics.trending_post(spark, root))


def points_active_user(spark: SparkSession, root: str) -> DataFrame:
    """active_user rows as points tagged by username."""
    return P.metric_points("active_user", feed_metrics.active_user(spark, root))


def points_rate(spark: SparkSession, root: str) -> DataFrame:
    """comment_rate and post_rate rows as points tagged by community."""
    return P.metric_points("comment_rate", feed_metrics.comment_rate(spark, root)).unionByName(
        P.metric_points("post_rate", feed_metrics.post_rate(spark, root))
    )


def points_type_count(spark: SparkSession, root: str) -> DataFrame:
    """type_count rows as points tagged by content type."""
    return P.metric_points("type_count", feed_metrics.type_count(spark, root))


def points_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """word_frequency rows as points tagged by word."""
    return P.metric_points("word_frequency", feed_metrics.word_frequency(spark, root))


def points_scalar(spark: SparkSession, root: str, measurement: str = "m") -> DataFrame:
    """A plain value stream as tagless points: valid comments per 10-second window."""
    comments = valid_messages(read_topic_log(spark, root, COMMENTS), COMMENTS, [])
    counts = windowed_agg(comments, "ts", [], "10 seconds", count_name="value")
    return P.scalar_points(counts, "value", "window_end", measurement)


def points_rename(
    spark: SparkSession, root: str, source: str = "comment_rate", new_name: str = "comment_rate_v2"
) -> DataFrame:
    """Ready-made points of one measurement passed on under a new name.

    Only the columns of that metric are decoded and shuffled.
    """
    rows = {
        "trending_post": feed_metrics.trending_post,
        "active_user": feed_metrics.active_user,
        "comment_rate": feed_metrics.comment_rate,
        "post_rate": feed_metrics.post_rate,
        "type_count": feed_metrics.type_count,
        "word_frequency": feed_metrics.word_frequency,
    }[source](spark, root)
    return P.rename_points(points_of_metrics({source: rows}), source, new_name)


def points_custom(
    spark: SparkSession,
    root: str,
    measurement: str = "post_score",
    tags: dict[str, str] | None = None,
    fields: list[str] | None = None,
    time_col: str = "retrieved_at",
) -> DataFrame:
    """Points from any table with a caller's measurement, tags, fields and time column.

    The default instance reads polled posts: community and domain as tags,
    score, upvote ratio and comment count as fields, timed at retrieval.
    """
    items = read_items(spark, table_path(root, POST_ITEMS))
    tags = tags or {"subreddit": "subreddit_name_prefixed", "domain": "domain"}
    fields = fields or ["score", "upvote_ratio", "num_comments"]
    return P.to_points(items, measurement, tags, fields, time_col)


# --- DuckDB reference SQL -------------------------------------------------------

_ALL_SOURCES = f"WITH {R.VALID_BOTH}"

ALL_METRICS_STREAM_SQL = f"""{_ALL_SOURCES}
""" + "\nUNION ALL\n".join(R.long_points_sql(m, R.metric_sql(m)) for m in R.METRICS)

_EVENT_TIME = f"""{R.VALID_BOTH},
ev_comments AS (
  SELECT * REPLACE (make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS ts)
  FROM valid_comments WHERE created_utc BETWEEN -9223370000 AND 9223370000
),
ev_posts AS (
  SELECT * REPLACE (make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS ts)
  FROM valid_posts WHERE created_utc BETWEEN -9223370000 AND 9223370000
),
ev_activity AS (
  SELECT * REPLACE (make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS ts)
  FROM activity WHERE created_utc BETWEEN -9223370000 AND 9223370000
)"""

BACKFILL_METRICS_EVENT_TIME_SQL = f"""WITH {_EVENT_TIME}
""" + "\nUNION ALL\n".join(
    R.long_points_sql(m, R.metric_sql(m, "ev_comments", "ev_posts", "ev_activity")) for m in R.METRICS
)

SINK_TIMESERIES_SQL = f"""{_ALL_SOURCES}
""" + "\nUNION ALL\n".join(R.line_sql(m, R.metric_sql(m)) for m in R.METRICS)

DOWNSAMPLE_POINTS_HOURLY_SQL = f"""SELECT measurement, tags, field,
       make_timestamp((time_ns - time_ns % 3600000000000) // 1000) AS hour_start,
       count(*) AS points, max(value) AS max_value, sum(value)::BIGINT AS sum_value,
       arg_max(value, time_ns) AS last_value
FROM ({ALL_METRICS_STREAM_SQL})
GROUP BY ALL"""


def _wide_sql(name: str, valid: str) -> str:
    tags, field = R.METRIC_TAGS[name]
    return f"""WITH {valid}
SELECT '{name}' AS measurement, {R.tags_sql(tags)} AS tags, {{'{field}': {field}}} AS fields,
       epoch_us(window_end) * 1000 AS time_ns
FROM ({R.metric_sql(name)})"""


POINTS_TRENDING_POST_SQL = _wide_sql("trending_post", R.VALID_COMMENTS)
POINTS_ACTIVE_USER_SQL = _wide_sql("active_user", R.VALID_BOTH)
POINTS_TYPE_COUNT_SQL = _wide_sql("type_count", R.VALID_POSTS)
POINTS_WORD_FREQUENCY_SQL = _wide_sql("word_frequency", R.VALID_BOTH)
POINTS_RATE_SQL = f"""SELECT * FROM ({_wide_sql("comment_rate", R.VALID_COMMENTS)})
UNION ALL
SELECT * FROM ({_wide_sql("post_rate", R.VALID_POSTS)})"""

POINTS_SCALAR_SQL = f"""WITH {R.VALID_COMMENTS},
counts AS (
  SELECT epoch_us(ts) - epoch_us(ts) % 10000000 + 10000000 AS end_us, count(*) AS value
  FROM valid_comments GROUP BY ALL
)
SELECT 'm' AS measurement, MAP {{}} AS tags, value, end_us * 1000 AS time_ns,
       'm value=' || value || 'i ' || (end_us * 1000) AS line
FROM counts"""

POINTS_RENAME_SQL = f"""WITH {R.VALID_COMMENTS}
SELECT * REPLACE ('comment_rate_v2' AS measurement)
FROM ({R.long_points_sql("comment_rate", R.metric_sql("comment_rate"))})"""

POINTS_CUSTOM_SQL = f"""SELECT 'post_score' AS measurement,
       {R.tags_sql(["subreddit", "domain"]).replace("'value': subreddit", "'value': subreddit_name_prefixed")} AS tags,
       {{'score': score, 'upvote_ratio': upvote_ratio, 'num_comments': num_comments}} AS fields,
       epoch_us(retrieved_at) * 1000 AS time_ns
FROM post_items"""
