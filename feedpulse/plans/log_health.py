"""Health of the topic logs and consumers: gaps, lag, restarts, lateness, archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.decode import activity
from feedpulse.operators.windows import floor_time
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS, POSTS, TOPICS
from feedpulse.sources.tables import CONSUMER_OFFSETS, read_offsets, read_topic_log, table_path

HOUR_US = 3_600_000_000


def log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both logs as ``topic, partition, offset, timestamp, value``, topic from the log's name."""
    parts = [
        read_topic_log(spark, root, t).select(
            F.lit(t).alias("topic"), "partition", "offset", "timestamp", "value"
        )
        for t in TOPICS
    ]
    return parts[0].unionByName(parts[1])


def message_positions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``topic, partition, offset, timestamp`` of both logs (values not read)."""
    return log_rows(spark, root).select("topic", "partition", "offset", "timestamp").distinct()


def archive_topic_log(spark: SparkSession, root: str) -> DataFrame:
    """Both topics as one raw archive, each message once, valid or not."""
    return log_rows(spark, root).distinct()


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Offset range, message count and missing offsets of each topic partition."""
    pos = message_positions(spark, root)
    agg = pos.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        "first_ts",
        "last_ts",
    )


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every consumer group on every partition of its topic at the end of the log.

    One pass over each log gives its partitions and their ends.
    """
    commits = read_offsets(spark, table_path(root, CONSUMER_OFFSETS))
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", "commit_ts").alias("committed_offset"),
        F.max("commit_ts").alias("last_commit_ts"),
    )
    ends = log_rows(spark, root).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    rows = commits.select("group_id", "topic").distinct().join(ends, "topic")
    rows = rows.join(latest, ["group_id", "topic", "partition"], "left")
    return rows.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        "last_commit_ts",
    )


def resume_after_stop(
    spark: SparkSession,
    root: str,
    stop_ts: dt.datetime = dt.datetime(2026, 5, 2, 15, 15, tzinfo=dt.timezone.utc),
    restart_ts: dt.datetime = dt.datetime(2026, 5, 2, 15, 30, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """What each consumer group reads per partition when restarted after a stop.

    A partition resumes at the group's last commit made by ``stop_ts``; without
    one the group starts at the latest offset and reads only what arrives from
    ``restart_ts``. One pass over each log does: every message meets the groups of
    its topic and their resume offsets, short lists that Spark broadcasts once it knows
    their size, and partial aggregates count it, so a hot partition never lands in one task.
    """
    stop = F.lit(stop_ts).cast("timestamp")
    restart = F.lit(restart_ts).cast("timestamp")
    commits = read_offsets(spark, table_path(root, CONSUMER_OFFSETS))
    resumed = (
        commits.where(F.col("commit_ts") <= stop)
        .groupBy("group_id", "topic", "partition")
        .agg(F.max_by("offset", "commit_ts").alias("committed_offset"))
    )
    groups = commits.select("group_id", "topic").distinct()
    rows = message_positions(spark, root).join(groups, "topic")
    rows = rows.join(resumed, ["group_id", "topic", "partition"], "left")
    is_read = F.when(
        F.col("committed_offset").isNotNull(), F.col("offset") >= F.col("committed_offset")
    ).otherwise(F.col("timestamp") >= restart)
    return rows.groupBy("group_id", "topic", "partition", "committed_offset").agg(
        F.min(F.when(is_read, F.col("offset"))).alias("first_offset"),
        F.count(F.when(is_read, True)).alias("messages_read"),
        F.count(F.when(is_read & (F.col("timestamp") < restart), True)).alias("backlog"),
    )


def _lags(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages with ``hour_start`` of arrival and ``lag`` in seconds (null without a time)."""
    feed = activity(read_topic_log(spark, root, COMMENTS), read_topic_log(spark, root, POSTS), ["created_utc"])
    lag = F.unix_micros("ts") / F.lit(1e6) - F.col("created_utc")
    return feed.select("topic", floor_time(F.col("ts"), HOUR_US).alias("hour_start"), lag.alias("lag"))


def late_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages per topic and arrival hour, by how far arrival trails creation."""
    lags = _lags(spark, root)

    def n(cond):
        return F.count(F.when(cond, True))

    return lags.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        n(F.col("lag").isNull()).alias("no_time"),
        n(F.col("lag") < 0).alias("early"),
        n(F.col("lag") > 10).alias("over_10s"),
        n(F.col("lag") > 60).alias("over_60s"),
        n(F.col("lag") > 3600).alias("over_1h"),
    )


def arrival_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival lag per topic and hour.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error
    at most 1/accuracy of the group's size) and merges summaries across tasks.
    """
    lags = _lags(spark, root).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = lags.groupBy("topic", "hour_start").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return out.select(
        "topic",
        "hour_start",
        "messages",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# --- DuckDB reference SQL -------------------------------------------------------

_POSITIONS = """positions AS (
  SELECT DISTINCT 'comments' AS topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
  FROM comment_log
  UNION
  SELECT DISTINCT 'posts' AS topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
  FROM post_log
)"""

ARCHIVE_TOPIC_LOG_SQL = """SELECT DISTINCT 'comments' AS topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", value FROM comment_log
UNION
SELECT DISTINCT 'posts' AS topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", value FROM post_log"""

OFFSET_GAP_REPORT_SQL = f"""WITH {_POSITIONS}
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM positions GROUP BY ALL"""

_GROUP_PARTITIONS = f"""{_POSITIONS},
gp AS (
  SELECT g.group_id, g.topic, p."partition"
  FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets) g
  JOIN (SELECT DISTINCT topic, "partition" FROM positions) p USING (topic)
)"""

CONSUMER_LAG_SQL = f"""WITH {_GROUP_PARTITIONS},
latest AS (
  SELECT group_id, topic, "partition", arg_max("offset", commit_ts) AS committed_offset,
         timezone('UTC', max(commit_ts)) AS last_commit_ts
  FROM consumer_offsets GROUP BY ALL
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM positions GROUP BY ALL)
SELECT gp.group_id, gp.topic, gp."partition", l.committed_offset, e.end_offset,
       e.end_offset - l.committed_offset AS lag, l.last_commit_ts
FROM gp JOIN ends e USING (topic, "partition")
LEFT JOIN latest l USING (group_id, topic, "partition")"""

RESUME_AFTER_STOP_SQL = f"""WITH {_GROUP_PARTITIONS},
resumed AS (
  SELECT group_id, topic, "partition", arg_max("offset", commit_ts) AS committed_offset
  FROM consumer_offsets WHERE commit_ts <= TIMESTAMPTZ '2026-05-02 15:15:00+00' GROUP BY ALL
),
plan AS (SELECT * FROM gp LEFT JOIN resumed USING (group_id, topic, "partition")),
reads AS (
  SELECT plan.group_id, plan.topic, plan."partition", min(m."offset") AS first_offset, count(*) AS messages_read,
         count(*) FILTER (WHERE m."timestamp" < TIMESTAMP '2026-05-02 15:30:00') AS backlog
  FROM plan JOIN positions m ON m.topic = plan.topic AND m."partition" = plan."partition"
  WHERE CASE WHEN plan.committed_offset IS NOT NULL THEN m."offset" >= plan.committed_offset
             ELSE m."timestamp" >= TIMESTAMP '2026-05-02 15:30:00' END
  GROUP BY ALL
)
SELECT plan.group_id, plan.topic, plan."partition", plan.committed_offset, reads.first_offset,
       coalesce(reads.messages_read, 0) AS messages_read, coalesce(reads.backlog, 0) AS backlog
FROM plan LEFT JOIN reads USING (group_id, topic, "partition")"""

LATE_MESSAGE_COUNTS_SQL = f"""WITH {R.VALID_BOTH},
lags AS (
  SELECT topic, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour_start,
         epoch_us(ts) / 1e6 - created_utc AS lag
  FROM activity
)
SELECT topic, hour_start, count(*) AS messages, count(*) FILTER (WHERE lag IS NULL) AS no_time,
       count(*) FILTER (WHERE lag < 0) AS early, count(*) FILTER (WHERE lag > 10) AS over_10s,
       count(*) FILTER (WHERE lag > 60) AS over_60s, count(*) FILTER (WHERE lag > 3600) AS over_1h
FROM lags GROUP BY ALL"""
