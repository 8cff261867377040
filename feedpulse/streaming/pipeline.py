"""The continuous job: decode each topic once, then run the six metrics as streams.

Stage 1 (one query per topic): log stream -> decode -> merge into a Parquet
table partitioned by ``status`` and ``hour`` (``valid`` rows are the typed feed,
``rejected`` rows the quarantine with their reason and value). The merge keeps
each ``(partition, offset)`` once however late or often it arrives.

Stage 2 (one query per metric, each with its own checkpoint): decoded feed
stream -> counts by key and pane, added to a table (:mod:`feedpulse.streaming.panes`)
-> windows that changed -> points -> a time-series sink. A point is keyed by
measurement, tags and time, so a window updated by later batches, or a batch
replayed after a failure, overwrites the point it wrote before.

Time is the log timestamp (arrival). No window is ever closed: a partition that
lags behind the others still corrects the points of its messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.classify import post_type
from feedpulse.functions.text import tokens
from feedpulse.operators import metrics
from feedpulse.operators.decode import decode_messages, post_text
from feedpulse.operators.points import metric_point_rows
from feedpulse.operators.windows import floor_time
from feedpulse.schemas import COMMENTS, FIELDS, POSTS, feed_schema
from feedpulse.streaming.checkpoints import checkpoint_for, make_folder, path_exists
from feedpulse.streaming.panes import Counted, add_batch

HOUR_US = 3_600_000_000

DEFAULT_TRIGGER = "10 seconds"
JOB = "feed_metrics"


# --- stage 1: decode ------------------------------------------------------------


def decoded_rows(log: DataFrame, topic: str) -> DataFrame:
    """Decoded log rows in the layout of the decoded table (copies not removed)."""
    decoded = decode_messages(log, topic, keep_value=True)
    return decoded.select(
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        F.date_format(floor_time(F.col("ts"), HOUR_US), "yyyy-MM-dd'T'HH").alias("hour"),
        "partition",
        "offset",
        "ts",
        "reason",
        *[n for n, _ in FIELDS[topic]],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )


def merge_decoded(batch: DataFrame, topic: str, out_path: str) -> None:
    """Decode one micro-batch and append the messages the table does not hold yet.

    Copies of a log row share its timestamp and therefore its hour, so the
    anti-join against existing rows reads only the hours the batch touches.
    A replayed batch, a restart or a second run over the same log adds nothing,
    and no message is dropped for arriving late.
    """
    spark = batch.sparkSession
    rows = decoded_rows(batch, topic).distinct().persist()
    try:
        _append_new(spark, rows, topic, out_path)
    finally:
        rows.unpersist()


def _append_new(spark: SparkSession, rows: DataFrame, topic: str, out_path: str) -> None:
    if path_exists(spark, out_path):
        hours = [r.hour for r in rows.select("hour").distinct().collect()]
        if not hours:
            return
        known = (
            spark.read.schema(decoded_schema(topic))
            .parquet(out_path)
            .where(F.col("hour").isin(hours))
            .select("hour", "partition", "offset")
        )
        rows = rows.join(known, ["hour", "partition", "offset"], "left_anti")
    rows.write.mode("append").partitionBy("status", "hour").parquet(out_path)


def start_decode(
    spark: SparkSession,
    log_stream: DataFrame,
    topic: str,
    out_path: str,
    *,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Decode a topic's log stream into ``out_path`` (partitioned by status and hour)."""
    return (
        log_stream.writeStream.foreachBatch(lambda df, _id: merge_decoded(df, topic, out_path))
        .option("checkpointLocation", checkpoint or checkpoint_for(spark, JOB, f"decode_{topic}"))
        .queryName(f"decode_{topic}")
        .trigger(**(trigger or {"processingTime": DEFAULT_TRIGGER}))
        .start()
    )


def decoded_schema(topic: str):
    schema = feed_schema(topic)
    for name in ("reason", "value", "status", "hour"):
        schema = schema.add(name, "string")
    return schema


def valid_feed_stream(spark: SparkSession, decoded_path: str, topic: str) -> DataFrame:
    """The typed feed of a decoded table, as a stream of committed files."""
    make_folder(spark, decoded_path)
    stream = spark.readStream.schema(decoded_schema(topic)).parquet(decoded_path)
    return stream.where(F.col("status") == "valid").drop("status", "hour", "reason", "value")


# --- stage 2: metrics -----------------------------------------------------------


def streamed_metrics(comments: DataFrame, posts: DataFrame) -> dict[str, Counted]:
    """What each of the six metrics counts in typed comment and post streams."""
    authors = comments.select("ts", F.col("author").alias("username")).unionByName(
        posts.select("ts", F.col("author").alias("username"))
    )
    texts = comments.select("ts", F.col("body").alias("text")).unionByName(
        posts.select("ts", post_text().alias("text"))
    )
    subreddit = F.col("subreddit_name_prefixed").alias("subreddit")
    trending = comments.select("ts", F.col("link_permalink").alias("permalink"), subreddit)
    return {
        "trending_post": Counted(trending, ["permalink"], metrics.TRENDING_WINDOW, "comment_count", ("subreddit",)),
        "active_user": Counted(authors, ["username"], metrics.ACTIVE_USER_WINDOW, "activity_count"),
        "comment_rate": Counted(comments.select("ts", subreddit), ["subreddit"], metrics.RATE_WINDOW),
        "post_rate": Counted(posts.select("ts", subreddit), ["subreddit"], metrics.RATE_WINDOW),
        "type_count": Counted(posts.select("ts", post_type().alias("type")), ["type"], metrics.TYPE_WINDOW),
        "word_frequency": Counted(
            texts.select("ts", F.explode(tokens("text")).alias("word")), ["word"], (metrics.WORD_WINDOW,)
        ),
    }


def start_metric_queries(
    spark: SparkSession,
    decoded_root: str,
    write_points: Callable[[DataFrame, int, str], None],
    *,
    trigger: dict | None = None,
    checkpoint_prefix: str | None = None,
) -> list[StreamingQuery]:
    """Start the six metric queries over ``<decoded_root>/<topic>`` folders.

    ``write_points(points, batch_id, metric)`` receives each batch's updated
    points in long form (measurement, tags, field, value, time_ns); a sink's
    ``write`` method fits. The panes of a metric lie beside its checkpoint and belong
    to it: keep or delete both.
    """
    comments = valid_feed_stream(spark, f"{decoded_root}/{COMMENTS}", COMMENTS)
    posts = valid_feed_stream(spark, f"{decoded_root}/{POSTS}", POSTS)
    queries = []
    for name, counted in streamed_metrics(comments, posts).items():
        ckpt = f"{checkpoint_prefix}/{name}" if checkpoint_prefix else checkpoint_for(spark, JOB, name)

        def sink(batch: DataFrame, batch_id: int, _name=name, _counted=counted, _panes=f"{ckpt}-panes") -> None:
            windows = add_batch(batch, _counted, _panes, batch_id)
            if windows is not None:
                # a count only grows, so words that are still rare have no point yet
                frequent = windows.where(F.col("count") > metrics.WORD_MIN_COUNT) if _name == "word_frequency" else windows
                write_points(metric_point_rows(_name, frequent), batch_id, _name)

        q = (
            counted.rows.writeStream.foreachBatch(sink)
            .option("checkpointLocation", ckpt)
            .queryName(f"metric_{name}")
            .trigger(**(trigger or {"processingTime": DEFAULT_TRIGGER}))
            .start()
        )
        queries.append(q)
    return queries


def start_feed_job(
    spark: SparkSession,
    log_streams: dict[str, DataFrame],
    decoded_root: str,
    write_points: Callable[[DataFrame, int, str], None],
    *,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the whole job: one decode query per topic, then the six metric queries.

    ``log_streams`` maps ``comments`` and ``posts`` to their log streams (Kafka or
    files); each query keeps its own checkpoint under ``spark.checkpoint.dir``.
    """
    decoders = [
        start_decode(spark, log_streams[t], t, f"{decoded_root}/{t}", trigger=trigger)
        for t in (COMMENTS, POSTS)
    ]
    return decoders + start_metric_queries(spark, decoded_root, write_points, trigger=trigger)
