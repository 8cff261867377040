"""Per-key state kept from a stream, merged batch by batch (latest versions, sessions).

Each micro-batch of decoded messages is merged into two Parquet tables, both
partitioned by ``bucket``, a hash of the permalink:

1. ``history``: one row per message. Messages already there (same partition and
   offset) are removed with an anti-join over the touched buckets only, so a
   replayed or re-run batch adds nothing.
2. ``state``: for every touched bucket, the latest version, first and last time
   and number of versions of each permalink, recomputed from that bucket's
   history and written with dynamic partition overwrite.

Because the state is a function of the history, a batch that fails between the
two writes is repaired by its retry, and re-running the same input leaves both
tables unchanged. A batch rewrites only the buckets it touches; choose the
number of buckets so that one bucket's history is a comfortable task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.streaming.checkpoints import checkpoint_for, path_exists

DEFAULT_BUCKETS = 64
MESSAGE = ["partition", "offset"]


def bucket_of(permalink: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(permalink), F.lit(buckets)).cast("int")


def merge_versions(
    batch: DataFrame,
    history_path: str,
    state_path: str,
    state_of: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
    key: str = "permalink",
    message: Sequence[str] = MESSAGE,
) -> None:
    """Merge one batch of decoded messages into history and state.

    ``key`` groups the state (a permalink, an author); ``message`` identifies a
    message, so that a message already in the history is not added again.
    """
    spark = batch.sparkSession
    message = list(message)
    rows = (
        batch.where(F.col(key).isNotNull())
        .dropDuplicates(message)
        .withColumn("bucket", bucket_of(F.col(key), buckets))
    )
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, history_path):
        known = spark.read.parquet(history_path).where(F.col("bucket").isin(touched)).select("bucket", *message)
        rows = rows.join(known, ["bucket", *message], "left_anti")
    rows.write.mode("append").partitionBy("bucket").parquet(history_path)
    history = spark.read.parquet(history_path).where(F.col("bucket").isin(touched))
    state = state_of(history).withColumn("bucket", bucket_of(F.col(key), buckets))
    (
        state.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(state_path)
    )


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.parquet(state_path).drop("bucket")


def start_state_merge(
    spark: SparkSession,
    feed_stream: DataFrame,
    history_path: str,
    state_path: str,
    state_of: Callable[[DataFrame], DataFrame],
    *,
    name: str,
    buckets: int = DEFAULT_BUCKETS,
    key: str = "permalink",
    message: Sequence[str] = MESSAGE,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Merge a stream of decoded messages into history and state tables."""
    return (
        feed_stream.writeStream.foreachBatch(
            lambda df, _id: merge_versions(df, history_path, state_path, state_of, buckets, key, message)
        )
        .option("checkpointLocation", checkpoint or checkpoint_for(spark, "state", name))
        .queryName(f"state_{name}")
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def start_session_merge(
    spark: SparkSession,
    comments: DataFrame,
    posts: DataFrame,
    history_path: str,
    sessions_path: str,
    gap_us: int = 600_000_000,
    *,
    buckets: int = DEFAULT_BUCKETS,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Keep the activity sessions of every author from the typed comment and post streams.

    Each batch's messages join the author's history, and the sessions of the
    touched author buckets are recomputed, so the table always equals the
    sessions over everything read so far, including the still-open ones.
    """
    from feedpulse.operators.sessions import sessions

    feed = comments.select(F.lit("comments").alias("topic"), "partition", "offset", "ts", "author").unionByName(
        posts.select(F.lit("posts").alias("topic"), "partition", "offset", "ts", "author")
    )
    return start_state_merge(
        spark,
        feed,
        history_path,
        sessions_path,
        lambda history: sessions(history, ["author"], "ts", gap_us),
        name="sessions",
        buckets=buckets,
        key="author",
        message=["topic", "partition", "offset"],
        trigger=trigger,
        checkpoint=checkpoint,
    )
