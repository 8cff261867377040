"""Comments with the post they answer, joined as both arrive and without a time limit.

Every comment is written at once, without a post. Whenever a comment and its post have both
arrived, in whatever order and however far apart, the comment is written again with the post.
Readers take the best version of each comment, so a later post completes earlier comments.

The join has to remember all comments and posts. Spark keeps them in its state store, for
long-running jobs best in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.classify import post_type
from feedpulse.functions.urls import url_path
from feedpulse.operators.decode import valid_rows
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import COMMENTS, POSTS
from feedpulse.sources.tables import LOG_TABLES, stream_path
from feedpulse.streaming.checkpoints import checkpoint_for, checkpoint_root
from feedpulse.streaming.replacing import overwrite_partitions
from feedpulse.streaming.sources import file_log_stream

COMMENT = ["partition", "offset", "ts", "author", "link_permalink"]
POST = ["post_title", "post_author", "post_type", "post_flair"]
#: Of a post that was sent several times, the first in this order counts.
SENT = ["post_ts", "post_partition", "post_offset"]


def comment_versions(comment_log: DataFrame, post_log: DataFrame) -> DataFrame:
    """Each comment without its post, and once more for each message of its post."""
    comments = valid_rows(comment_log, COMMENTS, ["author", "link_permalink"]).select(*COMMENT)
    fields = ["permalink", "title", "author", "link_flair_text", "post_hint", "is_self", "is_video"]
    posts = valid_rows(post_log, POSTS, fields).select(
        "permalink",
        F.col("title").alias("post_title"),
        F.col("author").alias("post_author"),
        post_type().alias("post_type"),
        F.col("link_flair_text").alias("post_flair"),
        *[F.col(name.removeprefix("post_")).alias(name) for name in SENT],
    )
    answered = comments.withColumn("permalink", url_path("link_permalink")).join(posts, "permalink").drop("permalink")
    return comments.unionByName(answered, allowMissingColumns=True)


def start_comment_join(
    spark: SparkSession,
    comment_log: DataFrame,
    post_log: DataFrame,
    path: str,
    *,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Join two log streams into the table at ``path``; a repeated batch replaces itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    return (
        comment_versions(comment_log, post_log)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint or checkpoint_for(spark, "joined", "comments"))
        .queryName("comments_with_posts")
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def read_joined(spark: SparkSession, path: str) -> DataFrame:
    """Every comment of the table once, with its post if that has arrived."""
    first = F.struct(F.isnull("post_ts"), *SENT)
    best = F.min_by(F.struct(*COMMENT[2:], *POST), first).alias("best")
    return spark.read.parquet(path).groupBy(*COMMENT[:2]).agg(best).select(*COMMENT[:2], "best.*")


def comments_with_posts(spark: SparkSession, root: str) -> DataFrame:
    """All valid comments with title, author, type and flair of the post they answer."""
    work = f"{checkpoint_root(spark)}/joined-{uuid.uuid4().hex}"
    logs = [file_log_stream(spark, stream_path(root, LOG_TABLES[topic])) for topic in (COMMENTS, POSTS)]
    start_comment_join(
        spark, *logs, f"{work}/table", trigger={"availableNow": True}, checkpoint=f"{work}/progress"
    ).awaitTermination()
    return read_joined(spark, f"{work}/table")


COMMENTS_WITH_POSTS_SQL = f"""WITH {R.VALID_COMMENTS},
{R.VALID_POSTS},
first_post AS (
  SELECT permalink, title, author, link_flair_text, {R.POST_TYPE_SQL} AS type FROM valid_posts
  WHERE permalink IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY ts, "partition", "offset") = 1
)
SELECT c."partition", c."offset", c.ts, c.author, c.link_permalink, p.title AS post_title,
       p.author AS post_author, p.type AS post_type, p.link_flair_text AS post_flair
FROM valid_comments c LEFT JOIN first_post p
  ON regexp_replace(c.link_permalink, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', '') = p.permalink"""
