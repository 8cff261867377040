"""Summaries of the feed for dashboards, profiles and moderation.

All read valid messages only (each distinct message once) and are built from
grouping, joins on unique keys, windows and the two-round top-k; none gathers a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.classify import post_type
from feedpulse.functions.text import tokens
from feedpulse.functions.urls import url_path
from feedpulse.operators.coverage import sliding_distinct_counts
from feedpulse.operators.decode import MESSAGE_KEY, activity, unsent, valid_messages
from feedpulse.operators.sessions import sessions
from feedpulse.operators.topk import top_k
from feedpulse.operators.windows import add_us, duration_us, floor_time, windowed_agg
from feedpulse.plans import feed_metrics
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import read_topic_log

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

# Bodies of deleted and removed comments.
DELETED_BODIES = ("[deleted]", "[removed]")


def _comments(spark, root, fields):
    return valid_messages(read_topic_log(spark, root, COMMENTS), COMMENTS, fields)


def _posts(spark, root, fields):
    return valid_messages(read_topic_log(spark, root, POSTS), POSTS, fields)


def _both(spark, root, columns, with_text=False, distinct=True):
    return activity(
        read_topic_log(spark, root, COMMENTS),
        read_topic_log(spark, root, POSTS),
        columns,
        with_text=with_text,
        distinct=distinct,
    )


def latest(cols: list[str]) -> F.Column:
    """The struct of ``cols`` from the version with the greatest (ts, partition, offset)."""
    return F.max_by(F.struct(*cols), F.struct("ts", "partition", "offset"))


# --- posts and their comments -------------------------------------------------


def post_comment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Comments, commenters and time range per commented post, with the post when in the feed."""
    comments = _comments(spark, root, ["link_permalink", "author"]).where(F.col("link_permalink").isNotNull())
    per_post = comments.groupBy("link_permalink").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("commenters"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    posts = _posts(spark, root, ["permalink", "title", "author", "subreddit_name_prefixed"]).where(
        F.col("permalink").isNotNull()
    )
    post_latest = posts.groupBy("permalink").agg(
        latest(["title", "author", "subreddit_name_prefixed"]).alias("_p")
    )
    joined = per_post.join(
        unsent(post_latest), url_path(per_post["link_permalink"]) == post_latest["permalink"], "left"
    )
    return joined.select(
        "link_permalink",
        "comments",
        "commenters",
        "first_ts",
        "last_ts",
        F.col("_p.title").alias("title"),
        F.col("_p.author").alias("post_author"),
        F.col("_p.subreddit_name_prefixed").alias("post_subreddit"),
    )


def first_comment_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per post in the feed: first arrival, comments on it and delay to the first comment."""
    posts = (
        _posts(spark, root, ["permalink"])
        .where(F.col("permalink").isNotNull())
        .groupBy("permalink")
        .agg(F.min("ts").alias("post_ts"))
    )
    comments = (
        _comments(spark, root, ["link_permalink"])
        .where(F.col("link_permalink").isNotNull())
        .groupBy(url_path(F.col("link_permalink")).alias("path"))
        .agg(F.count(F.lit(1)).alias("comments"), F.min("ts").alias("first_comment_ts"))
    )
    out = posts.join(unsent(comments), posts["permalink"] == comments["path"], "left")
    delay = (F.unix_micros("first_comment_ts") - F.unix_micros("post_ts")) / F.lit(1e6)
    return out.select(
        "permalink",
        "post_ts",
        F.coalesce("comments", F.lit(0)).alias("comments"),
        "first_comment_ts",
        delay.cast("double").alias("delay_seconds"),
    )


def crosspost_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crossposts, messages and communities per crossposted parent."""
    posts = _posts(spark, root, ["crosspost_parent", "permalink", "subreddit_name_prefixed"]).where(
        F.col("crosspost_parent").isNotNull() & (F.col("crosspost_parent") != "")
    )
    return posts.groupBy("crosspost_parent").agg(
        F.count_distinct("permalink").alias("crossposts"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("subreddit_name_prefixed").alias("communities"),
    )


# --- communities ----------------------------------------------------------------


def subreddit_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly posts, comments, distinct authors and adult-flagged items per community."""
    feed = _both(spark, root, ["author", "subreddit_name_prefixed", "over_18"])
    rows = feed.select(
        floor_time(F.col("ts"), HOUR_US).alias("hour_start"),
        F.col("subreddit_name_prefixed").alias("subreddit"),
        "topic",
        "author",
        "over_18",
    )
    return rows.groupBy("hour_start", "subreddit").agg(
        F.count(F.when(F.col("topic") == POSTS, True)).alias("posts"),
        F.count(F.when(F.col("topic") == COMMENTS, True)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.count(F.when(F.col("over_18"), True)).alias("adult_items"),
    )


def deleted_content_share(spark: SparkSession, root: str) -> DataFrame:
    """Hourly share of deleted or removed comments per community."""
    comments = _comments(spark, root, ["subreddit_name_prefixed", "body"])
    out = comments.groupBy(
        floor_time(F.col("ts"), HOUR_US).alias("hour_start"),
        F.col("subreddit_name_prefixed").alias("subreddit"),
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("body").isin(*DELETED_BODIES), True)).alias("deleted"),
    )
    return out.withColumn("share", (F.col("deleted") / F.col("comments")).cast("double"))


def type_count_by_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """Posts per community and content type over the whole feed."""
    posts = _posts(spark, root, ["subreddit_name_prefixed", "post_hint", "is_self", "is_video"])
    return posts.groupBy(F.col("subreddit_name_prefixed").alias("subreddit"), post_type().alias("type")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def type_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each content type per one-minute window sliding every 10 seconds.

    A window holds one row per type present, so the per-window total is a
    window function over a handful of rows.
    """
    counts = feed_metrics.type_count(spark, root)
    total = F.sum("count").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", (F.col("count") / total).cast("double"))


def comment_rate_change(spark: SparkSession, root: str) -> DataFrame:
    """Comment rate per community with the previous slide's rate and the change."""
    rates = feed_metrics.comment_rate(spark, root)
    prev = rates.select(
        add_us(F.col("window_end"), 30_000_000).alias("_end"),
        F.col("subreddit").alias("_sub"),
        F.col("count").alias("previous_count"),
    )
    cond = (rates["window_end"] == prev["_end"]) & rates["subreddit"].eqNullSafe(prev["_sub"])
    out = rates.join(unsent(prev), cond, "left")
    return out.select(
        "window_start",
        "window_end",
        "subreddit",
        "count",
        F.coalesce("previous_count", F.lit(0)).alias("previous_count"),
        (F.col("count") - F.coalesce("previous_count", F.lit(0))).alias("change"),
    )


def comment_post_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Comments, posts and comments per post per community, one-minute windows every 30 seconds."""
    c = feed_metrics.comment_rate(spark, root).select(
        "window_start", "window_end", "subreddit", F.col("count").alias("comments"), F.lit(0).cast("bigint").alias("posts")
    )
    p = feed_metrics.post_rate(spark, root).select(
        "window_start", "window_end", "subreddit", F.lit(0).cast("bigint").alias("comments"), F.col("count").alias("posts")
    )
    out = c.unionByName(p).groupBy("window_start", "window_end", "subreddit").agg(
        F.sum("comments").alias("comments"), F.sum("posts").alias("posts")
    )
    ratio = F.when(F.col("posts") > 0, F.col("comments") / F.col("posts")).cast("double")
    return out.select(
        "window_start",
        "window_end",
        "subreddit",
        F.col("comments").cast("bigint").alias("comments"),
        F.col("posts").cast("bigint").alias("posts"),
        ratio.alias("comments_per_post"),
    )


# --- authors ------------------------------------------------------------------


def author_community_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts, comments and active period of each author in each community."""
    feed = _both(spark, root, ["author", "subreddit_name_prefixed"]).where(F.col("author").isNotNull())
    return feed.groupBy("author", F.col("subreddit_name_prefixed").alias("subreddit")).agg(
        F.count(F.when(F.col("topic") == POSTS, True)).alias("posts"),
        F.count(F.when(F.col("topic") == COMMENTS, True)).alias("comments"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def user_session_windows(spark: SparkSession, root: str, gap: str = "10 minutes") -> DataFrame:
    """Activity sessions per author: messages less than ``gap`` apart form one session.

    Sessions are found per author and time bucket first and merged across
    bucket edges after, so a prolific author is spread over many tasks.
    """
    feed = _both(spark, root, ["author"]).where(F.col("author").isNotNull())
    return sessions(feed, ["author"], "ts", duration_us(gap))


def distinct_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors and valid messages per 30-minute window sliding every 10 seconds.

    Each author's active panes are merged into runs and counted through a
    difference array (see :mod:`feedpulse.operators.coverage`), so the work
    grows with author-panes and windows, not with their product.
    """
    feed = _both(spark, root, ["author"], distinct=False)
    out = sliding_distinct_counts(
        feed, "author", "ts", duration_us("30 minutes"), duration_us("10 seconds"), MESSAGE_KEY
    )
    return out.select(
        "window_start", "window_end", F.col("keys").alias("users"), F.col("rows").alias("messages")
    )


def new_author_count(spark: SparkSession, root: str) -> DataFrame:
    """Authors seen for the first time, per minute."""
    first = (
        _both(spark, root, ["author"])
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.min("ts").alias("first_ts"))
    )
    return windowed_agg(first, "first_ts", [], MINUTE_US, count_name="new_authors")


def top_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most active authors of each 30-minute window sliding every 10 seconds."""
    rows = feed_metrics.active_user(spark, root).where(F.col("username").isNotNull())
    ranked = top_k(
        rows, ["window_start"], [F.desc("activity_count"), F.asc("username")], k, ["username"]
    )
    return ranked.select("window_start", "window_end", "rank", "username", "activity_count")


def top_trending_posts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most commented posts of each 30-minute window sliding every 30 seconds."""
    rows = feed_metrics.trending_post(spark, root).where(F.col("permalink").isNotNull())
    ranked = top_k(
        rows, ["window_start"], [F.desc("comment_count"), F.asc("permalink")], k, ["permalink"]
    )
    return ranked.select("window_start", "window_end", "rank", "permalink", "subreddit", "comment_count")


# --- words --------------------------------------------------------------------


def _words(spark: SparkSession, root: str) -> DataFrame:
    feed = _both(spark, root, ["subreddit_name_prefixed"], with_text=True)
    return feed.select(
        "ts", F.col("subreddit_name_prefixed").alias("subreddit"), F.explode(tokens("text")).alias("word")
    )


def word_frequency_by_subreddit(
    spark: SparkSession, root: str, window: str = "10 minutes", min_count: int = 5
) -> DataFrame:
    """Word occurrences per community and 10-minute window, above five."""
    counts = windowed_agg(_words(spark, root), "ts", ["subreddit", "word"], window, count_name="count")
    return counts.where(F.col("count") > min_count)


def subreddit_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty most used words of each community over the whole feed."""
    counts = (
        _words(spark, root)
        .where(F.col("subreddit").isNotNull())
        .groupBy("subreddit", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k(counts, ["subreddit"], [F.desc("count"), F.asc("word")], k, ["word"])
    return ranked.select("subreddit", "rank", "word", "count")


# --- latest state ---------------------------------------------------------------


def _state(feed: DataFrame, cols: list[str]) -> DataFrame:
    agg = feed.where(F.col("permalink").isNotNull()).groupBy("permalink").agg(
        latest(cols).alias("_l"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select("permalink", *[F.col(f"_l.{c}").alias(c) for c in cols], "first_ts", "last_ts", "versions")


COMMENT_STATE_COLUMNS = ["author", "subreddit_name_prefixed", "link_permalink", "body", "over_18", "created_utc"]
POST_STATE_COLUMNS = [
    "author", "subreddit_name_prefixed", "title", "selftext", "url", "domain", "over_18", "created_utc",
]


def comment_state(comments: DataFrame) -> DataFrame:
    """Latest version of every comment by permalink, with its first/last time and versions."""
    return _state(comments, COMMENT_STATE_COLUMNS)


def post_state(posts: DataFrame) -> DataFrame:
    """Latest version of every post by permalink, with its first/last time and versions."""
    return _state(posts, POST_STATE_COLUMNS)


def upsert_comment_state(spark: SparkSession, root: str) -> DataFrame:
    """The comment state table after merging every valid comment of the log."""
    return comment_state(_comments(spark, root, ["permalink", *COMMENT_STATE_COLUMNS]))


def upsert_post_state(spark: SparkSession, root: str) -> DataFrame:
    """The post state table after merging every valid post of the log."""
    return post_state(_posts(spark, root, ["permalink", *POST_STATE_COLUMNS]))



# --- DuckDB reference SQL -------------------------------------------------------

_HOUR = "make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000)"
_PATH = r"regexp_replace(link_permalink, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', '')"

POST_COMMENT_TOTALS_SQL = f"""WITH {R.VALID_COMMENTS},
{R.VALID_POSTS},
per_post AS (
  SELECT link_permalink, count(*) AS comments, count(DISTINCT author) AS commenters,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM valid_comments WHERE link_permalink IS NOT NULL GROUP BY link_permalink
),
latest_post AS (
  SELECT permalink, title, author, subreddit_name_prefixed FROM valid_posts
  WHERE permalink IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT c.link_permalink, comments, commenters, first_ts, last_ts, p.title,
       p.author AS post_author, p.subreddit_name_prefixed AS post_subreddit
FROM per_post c LEFT JOIN latest_post p
  ON regexp_replace(c.link_permalink, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', '') = p.permalink"""

FIRST_COMMENT_DELAY_SQL = f"""WITH {R.VALID_COMMENTS},
{R.VALID_POSTS},
posts AS (SELECT permalink, min(ts) AS post_ts FROM valid_posts WHERE permalink IS NOT NULL GROUP BY ALL),
c AS (
  SELECT {_PATH} AS path, count(*) AS comments, min(ts) AS first_comment_ts
  FROM valid_comments WHERE link_permalink IS NOT NULL GROUP BY ALL
)
SELECT permalink, post_ts, coalesce(comments, 0) AS comments, first_comment_ts,
       (epoch_us(first_comment_ts) - epoch_us(post_ts)) / 1e6 AS delay_seconds
FROM posts LEFT JOIN c ON posts.permalink = c.path"""

CROSSPOST_COUNTS_SQL = f"""WITH {R.VALID_POSTS}
SELECT crosspost_parent, count(DISTINCT permalink) AS crossposts, count(*) AS messages,
       count(DISTINCT subreddit_name_prefixed) AS communities
FROM valid_posts WHERE crosspost_parent IS NOT NULL AND crosspost_parent <> ''
GROUP BY ALL"""

SUBREDDIT_ACTIVITY_SUMMARY_SQL = f"""WITH {R.VALID_BOTH}
SELECT {_HOUR} AS hour_start, subreddit_name_prefixed AS subreddit,
       count(*) FILTER (WHERE topic = 'posts') AS posts,
       count(*) FILTER (WHERE topic = 'comments') AS comments,
       count(DISTINCT author) AS authors,
       count(*) FILTER (WHERE over_18) AS adult_items
FROM activity GROUP BY ALL"""

DELETED_CONTENT_SHARE_SQL = f"""WITH {R.VALID_COMMENTS}
SELECT {_HOUR} AS hour_start, subreddit_name_prefixed AS subreddit, count(*) AS comments,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS deleted,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) / count(*) AS share
FROM valid_comments GROUP BY ALL"""

TYPE_COUNT_BY_SUBREDDIT_SQL = f"""WITH {R.VALID_POSTS}
SELECT subreddit_name_prefixed AS subreddit, {R.POST_TYPE_SQL} AS type, count(*) AS posts
FROM valid_posts GROUP BY ALL"""

TYPE_SHARE_SQL = f"""SELECT *, count / sum(count) OVER (PARTITION BY window_start) AS share
FROM ({feed_metrics.TYPE_COUNT_SQL})"""

COMMENT_RATE_CHANGE_SQL = f"""WITH r AS ({feed_metrics.COMMENT_RATE_SQL})
SELECT a.window_start, a.window_end, a.subreddit, a.count,
       coalesce(b.count, 0) AS previous_count, a.count - coalesce(b.count, 0) AS change
FROM r a LEFT JOIN r b
  ON b.window_end = a.window_end - INTERVAL 30 SECOND AND b.subreddit IS NOT DISTINCT FROM a.subreddit"""

COMMENT_POST_RATIO_SQL = f"""WITH c AS ({feed_metrics.COMMENT_RATE_SQL}), p AS ({feed_metrics.POST_RATE_SQL}),
u AS (
  SELECT window_start, window_end, subreddit, count AS comments, 0 AS posts FROM c
  UNION ALL
  SELECT window_start, window_end, subreddit, 0 AS comments, count AS posts FROM p
)
SELECT window_start, window_end, subreddit, sum(comments)::BIGINT AS comments, sum(posts)::BIGINT AS posts,
       CASE WHEN sum(posts) > 0 THEN sum(comments) / sum(posts) END AS comments_per_post
FROM u GROUP BY ALL"""

AUTHOR_COMMUNITY_ACTIVITY_SQL = f"""WITH {R.VALID_BOTH}
SELECT author, subreddit_name_prefixed AS subreddit,
       count(*) FILTER (WHERE topic = 'posts') AS posts,
       count(*) FILTER (WHERE topic = 'comments') AS comments,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM activity WHERE author IS NOT NULL GROUP BY ALL"""

USER_SESSION_WINDOWS_SQL = f"""WITH {R.VALID_BOTH},
marked AS (
  SELECT author, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts
  FROM activity WHERE author IS NOT NULL
  WINDOW w AS (PARTITION BY author ORDER BY ts)
),
numbered AS (
  SELECT author, ts, sum(starts) OVER (PARTITION BY author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s
  FROM marked
)
SELECT author, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTE AS session_end, count(*) AS items
FROM numbered GROUP BY author, s"""

DISTINCT_ACTIVE_USERS_SQL = f"""WITH {R.VALID_BOTH}
SELECT make_timestamp(window_start_us) AS window_start, make_timestamp(window_end_us) AS window_end,
       count(DISTINCT author) AS users, count(*) AS messages
FROM {R.sliding('activity', 'author', 1800, 10)}
GROUP BY ALL"""

NEW_AUTHOR_COUNT_SQL = f"""WITH {R.VALID_BOTH},
firsts AS (SELECT author, epoch_us(min(ts)) AS us FROM activity WHERE author IS NOT NULL GROUP BY author)
SELECT make_timestamp(us - us % 60000000) AS window_start, make_timestamp(us - us % 60000000 + 60000000) AS window_end,
       count(*) AS new_authors
FROM firsts GROUP BY ALL"""

TOP_ACTIVE_USERS_SQL = f"""SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY activity_count DESC, username) AS rank,
       username, activity_count
FROM ({feed_metrics.ACTIVE_USER_SQL}) WHERE username IS NOT NULL
QUALIFY rank <= 10"""

TOP_TRENDING_POSTS_SQL = f"""SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY comment_count DESC, permalink) AS rank,
       permalink, subreddit, comment_count
FROM ({feed_metrics.TRENDING_POST_SQL}) WHERE permalink IS NOT NULL
QUALIFY rank <= 10"""

_WORDS_BY_COMMUNITY = f"""{R.VALID_BOTH},
words AS (SELECT ts, subreddit_name_prefixed AS subreddit, {R.words_sql('text')} AS word FROM activity)"""

WORD_FREQUENCY_BY_SUBREDDIT_SQL = f"""WITH {_WORDS_BY_COMMUNITY}
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS window_start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000 + 600000000) AS window_end,
       subreddit, word, count(*) AS count
FROM words GROUP BY ALL HAVING count(*) > 5"""

SUBREDDIT_TOP_WORDS_SQL = f"""WITH {_WORDS_BY_COMMUNITY},
counts AS (SELECT subreddit, word, count(*) AS count FROM words WHERE subreddit IS NOT NULL GROUP BY ALL)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY count DESC, word) AS rank, word, count
FROM counts QUALIFY rank <= 20"""


def _state_sql(valid: str, table: str, cols: list[str]) -> str:
    picked = ", ".join(cols)
    return f"""WITH {valid},
ranked AS (
  SELECT permalink, {picked},
         min(ts) OVER (PARTITION BY permalink) AS first_ts, max(ts) OVER (PARTITION BY permalink) AS last_ts,
         count(*) OVER (PARTITION BY permalink) AS versions,
         row_number() OVER (PARTITION BY permalink ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM {table} WHERE permalink IS NOT NULL
)
SELECT permalink, {picked}, first_ts, last_ts, versions FROM ranked WHERE rn = 1"""


UPSERT_COMMENT_STATE_SQL = _state_sql(R.VALID_COMMENTS, "valid_comments", COMMENT_STATE_COLUMNS)
UPSERT_POST_STATE_SQL = _state_sql(R.VALID_POSTS, "valid_posts", POST_STATE_COLUMNS)
