"""Feed quality: how much of the log is copies or re-sends, and what edits change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators.decode import activity, unsent, valid_messages
from feedpulse.operators.windows import floor_time
from feedpulse.plans import reference_sql as R
from feedpulse.plans.log_health import log_rows
from feedpulse.schemas import COMMENTS, POSTS, TOPICS
from feedpulse.sources.tables import read_topic_log

HOUR_US = 3_600_000_000

# Attributes whose change marks an edit, per topic.
EDITED_FIELDS = {COMMENTS: ["body", "over_18"], POSTS: ["title", "selftext", "over_18"]}


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and arrival hour: log rows, distinct messages, whole-row copies and re-sends.

    A re-send is a valid message whose permalink already arrived in an earlier
    message of the topic (earlier by time, then partition, then offset), as a
    producer restart or an edit sends it again under a new offset.
    """
    hour = floor_time(F.col("timestamp"), HOUR_US).alias("hour_start")
    logs = log_rows(spark, root)
    rows = logs.groupBy("topic", hour).agg(F.count(F.lit(1)).alias("rows"))
    messages = (
        logs.select("topic", "partition", "offset", "timestamp")
        .distinct()
        .groupBy("topic", hour)
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    resent = None
    for topic in TOPICS:
        feed = valid_messages(read_topic_log(spark, root, topic), topic, ["permalink"]).where(
            F.col("permalink").isNotNull()
        )
        order = F.struct("ts", "partition", "offset")
        first = feed.groupBy("permalink").agg(F.min(order).alias("_first"))
        later = feed.join(unsent(first), "permalink").where(order != F.col("_first"))
        part = later.groupBy(
            F.lit(topic).alias("topic"), floor_time(F.col("ts"), HOUR_US).alias("hour_start")
        ).agg(F.count(F.lit(1)).alias("resent"))
        resent = part if resent is None else resent.unionByName(part)
    out = rows.join(messages, ["topic", "hour_start"], "left").join(resent, ["topic", "hour_start"], "left")
    return out.select(
        "topic",
        "hour_start",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("copies"),
        F.coalesce("resent", F.lit(0)).alias("resent"),
    )


def edit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every re-sent version whose text or adult flag differs from the version before it.

    Versions of a permalink are ordered by time, partition and offset. One row
    per changed version: ``topic, permalink, ts, partition, offset, previous_ts``
    and ``changed``, the names of the attributes that differ (nulls compared as
    values).
    """
    parts = []
    for topic in TOPICS:
        fields = EDITED_FIELDS[topic]
        feed = valid_messages(read_topic_log(spark, root, topic), topic, ["permalink", *fields]).where(
            F.col("permalink").isNotNull()
        )
        w = Window.partitionBy("permalink").orderBy("ts", "partition", "offset")
        prev = {f: F.lag(f).over(w) for f in fields}
        changed = F.filter(
            F.array(*[F.when(~F.col(f).eqNullSafe(prev[f]), F.lit(f)) for f in fields]),
            lambda x: x.isNotNull(),
        )
        versions = feed.select(
            F.lit(topic).alias("topic"),
            "permalink",
            "ts",
            "partition",
            "offset",
            F.lag("ts").over(w).alias("previous_ts"),
            changed.alias("changed"),
        )
        parts.append(versions.where(F.col("previous_ts").isNotNull() & (F.size("changed") > 0)))
    return parts[0].unionByName(parts[1])


DUPLICATE_MESSAGE_REPORT_SQL = f"""WITH {R.VALID_COMMENTS},
{R.VALID_POSTS},
raw AS (
  SELECT 'comments' AS topic, "partition", "offset", timezone('UTC', "timestamp") AS ts FROM comment_log
  UNION ALL
  SELECT 'posts' AS topic, "partition", "offset", timezone('UTC', "timestamp") AS ts FROM post_log
),
hourly AS (
  SELECT topic, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour_start,
         count(*) AS rows, count(DISTINCT ("partition", "offset")) AS messages
  FROM raw GROUP BY ALL
),
feed AS (
  SELECT topic, "partition", "offset", ts, permalink FROM valid_comments WHERE permalink IS NOT NULL
  UNION ALL
  SELECT topic, "partition", "offset", ts, permalink FROM valid_posts WHERE permalink IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, permalink ORDER BY ts, "partition", "offset") AS rn FROM feed
),
resent AS (
  SELECT topic, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour_start, count(*) AS resent
  FROM ranked WHERE rn > 1 GROUP BY ALL
)
SELECT h.topic, h.hour_start, rows, messages, rows - messages AS copies, coalesce(resent, 0) AS resent
FROM hourly h LEFT JOIN resent r USING (topic, hour_start)"""


def _edit_sql(topic: str, fields: list[str]) -> str:
    prev = ", ".join(f"lag({f}) OVER w AS prev_{f}" for f in fields)
    changed = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM prev_{f} THEN '{f}' END" for f in fields)
    return f"""SELECT topic, permalink, ts, "partition", "offset", previous_ts,
       list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
FROM (
  SELECT *, lag(ts) OVER w AS previous_ts, {prev}
  FROM valid_{topic} WHERE permalink IS NOT NULL
  WINDOW w AS (PARTITION BY permalink ORDER BY ts, "partition", "offset")
)
WHERE previous_ts IS NOT NULL AND len(list_filter([{changed}], lambda x: x IS NOT NULL)) > 0"""


EDIT_HISTORY_SQL = f"""WITH {R.VALID_COMMENTS},
{R.VALID_POSTS}
{_edit_sql(COMMENTS, EDITED_FIELDS[COMMENTS])}
UNION ALL
{_edit_sql(POSTS, EDITED_FIELDS[POSTS])}"""


def post_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Per commented post: first and last comment, the span between them, and the
    arrival hour with the most comments (earliest hour on ties).

    Comments are counted per post and hour first (partial aggregation keeps a hot
    thread spread out); each post then holds one row per hour with comments.
    """
    comments = valid_messages(read_topic_log(spark, root, COMMENTS), COMMENTS, ["link_permalink"]).where(
        F.col("link_permalink").isNotNull()
    )
    hourly = comments.groupBy("link_permalink", floor_time(F.col("ts"), HOUR_US).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    peak_order = F.struct(F.col("n"), -F.unix_micros("hour"))
    out = hourly.groupBy("link_permalink").agg(
        F.sum("n").alias("comments"),
        F.min("first").alias("first_comment_ts"),
        F.max("last").alias("last_comment_ts"),
        F.max_by(F.struct("hour", "n"), peak_order).alias("_peak"),
    )
    span = (F.unix_micros("last_comment_ts") - F.unix_micros("first_comment_ts")) / F.lit(1e6)
    return out.select(
        "link_permalink",
        F.col("comments").cast("bigint").alias("comments"),
        "first_comment_ts",
        "last_comment_ts",
        span.cast("double").alias("span_seconds"),
        F.col("_peak.hour").alias("peak_hour"),
        F.col("_peak.n").alias("peak_comments"),
    )


def community_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per community and arrival hour: active authors, how many of them are new to the
    community (their first message there falls in the hour) and how many return."""
    feed = (
        activity(read_topic_log(spark, root, COMMENTS), read_topic_log(spark, root, POSTS),
                 ["author", "subreddit_name_prefixed"])
        .where(F.col("author").isNotNull() & F.col("subreddit_name_prefixed").isNotNull())
        .select(F.col("subreddit_name_prefixed").alias("subreddit"), "author",
                floor_time(F.col("ts"), HOUR_US).alias("hour_start"))
    )
    active = feed.distinct()
    firsts = feed.groupBy("subreddit", "author").agg(F.min("hour_start").alias("hour_start"))
    counts = active.groupBy("subreddit", "hour_start").agg(F.count(F.lit(1)).alias("active_authors"))
    new = firsts.groupBy("subreddit", "hour_start").agg(F.count(F.lit(1)).alias("new_authors"))
    out = counts.join(new, ["subreddit", "hour_start"], "left")
    return out.select(
        "hour_start",
        "subreddit",
        "active_authors",
        F.coalesce("new_authors", F.lit(0)).alias("new_authors"),
        (F.col("active_authors") - F.coalesce("new_authors", F.lit(0))).alias("returning_authors"),
    )


POST_LIFETIME_SQL = f"""WITH {R.VALID_COMMENTS},
hourly AS (
  SELECT link_permalink, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, count(*) AS n,
         min(ts) AS first, max(ts) AS last
  FROM valid_comments WHERE link_permalink IS NOT NULL GROUP BY ALL
),
peaks AS (
  SELECT link_permalink, hour AS peak_hour, n AS peak_comments FROM hourly
  QUALIFY row_number() OVER (PARTITION BY link_permalink ORDER BY n DESC, hour) = 1
)
SELECT h.link_permalink, sum(n)::BIGINT AS comments, min(first) AS first_comment_ts, max(last) AS last_comment_ts,
       (epoch_us(max(last)) - epoch_us(min(first))) / 1e6 AS span_seconds, any_value(peak_hour) AS peak_hour,
       any_value(peak_comments) AS peak_comments
FROM hourly h JOIN peaks p USING (link_permalink)
GROUP BY h.link_permalink"""

COMMUNITY_GROWTH_SQL = f"""WITH {R.VALID_BOTH},
feed AS (
  SELECT DISTINCT subreddit_name_prefixed AS subreddit, author,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour_start
  FROM activity WHERE author IS NOT NULL AND subreddit_name_prefixed IS NOT NULL
),
firsts AS (SELECT subreddit, author, min(hour_start) AS hour_start FROM feed GROUP BY ALL),
new AS (SELECT subreddit, hour_start, count(*) AS new_authors FROM firsts GROUP BY ALL),
active AS (SELECT subreddit, hour_start, count(*) AS active_authors FROM feed GROUP BY ALL)
SELECT hour_start, subreddit, active_authors, coalesce(new_authors, 0) AS new_authors,
       active_authors - coalesce(new_authors, 0) AS returning_authors
FROM active LEFT JOIN new USING (subreddit, hour_start)"""


def thread_reply_velocity(spark: SparkSession, root: str, shares: int = 16) -> DataFrame:
    """Per commented post: comments in the first 10, 30 and 60 minutes after its first comment.

    Each thread's comments are dealt out to ``shares`` parts, and each part meets its own
    copy of the thread's first time, so a hot thread is counted by many tasks; the parts'
    counts are added up last.
    """
    comments = (
        valid_messages(read_topic_log(spark, root, COMMENTS), COMMENTS, ["link_permalink"])
        .where(F.col("link_permalink").isNotNull())
        .withColumn("_share", F.pmod(F.xxhash64("partition", "offset"), F.lit(shares)).cast("int"))
    )
    firsts = comments.groupBy("link_permalink").agg(F.min("ts").alias("first_comment_ts"))
    firsts = firsts.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    since = (F.unix_micros("ts") - F.unix_micros("first_comment_ts")) / F.lit(60_000_000)
    thread = ["link_permalink", "first_comment_ts"]
    joined = comments.join(unsent(firsts), ["link_permalink", "_share"]).select(*thread, "_share", since.alias("_m"))

    def within(minutes: int):
        return F.count(F.when(F.col("_m") < minutes, True)).alias(f"first_{minutes}m")

    parts = joined.groupBy(*thread, "_share").agg(
        within(10), within(30), within(60), F.count(F.lit(1)).alias("comments")
    )
    counts = ["first_10m", "first_30m", "first_60m", "comments"]
    return parts.groupBy(*thread).agg(*[F.sum(n).alias(n) for n in counts])


THREAD_REPLY_VELOCITY_SQL = f"""WITH {R.VALID_COMMENTS},
c AS (SELECT link_permalink, ts FROM valid_comments WHERE link_permalink IS NOT NULL),
f AS (SELECT link_permalink, min(ts) AS first_comment_ts FROM c GROUP BY ALL)
SELECT link_permalink, first_comment_ts,
       count(*) FILTER (WHERE epoch_us(ts) - epoch_us(first_comment_ts) < 600000000) AS first_10m,
       count(*) FILTER (WHERE epoch_us(ts) - epoch_us(first_comment_ts) < 1800000000) AS first_30m,
       count(*) FILTER (WHERE epoch_us(ts) - epoch_us(first_comment_ts) < 3600000000) AS first_60m,
       count(*) AS comments
FROM c JOIN f USING (link_permalink) GROUP BY ALL"""
