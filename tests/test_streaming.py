"""The streaming job ends with the same points as the batch computation, across a restart."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from feedpulse.plans import points
from feedpulse.schemas import TOPICS
from feedpulse.sources.tables import read_topic_log
from feedpulse.streaming.__main__ import launch
from feedpulse.streaming.panes import Counted, add_batch
from feedpulse.streaming.pipeline import start_decode, start_metric_queries
from feedpulse.streaming.sinks import HttpLineSink, LineFileSink, read_line_files, write_request
from feedpulse.streaming.sources import file_log_stream

ONCE = {"availableNow": True}


def time_chunks(spark, root, topic):
    """A topic's log cut into half-hour slices of arrival time, oldest first."""
    log = read_topic_log(spark, root, topic)
    bucket = F.floor(F.unix_seconds("timestamp") / 1800)
    keys = sorted(r[0] for r in log.select(bucket).distinct().collect())
    return [log.where(bucket == k) for k in keys]


def run_job(spark, inputs, work):
    for topic in TOPICS:
        q = start_decode(
            spark,
            file_log_stream(spark, inputs[topic], max_files_per_trigger=1),
            topic,
            os.path.join(work, "decoded", topic),
            trigger=ONCE,
            checkpoint=os.path.join(work, "ckpt", f"decode_{topic}"),
        )
        q.awaitTermination()
    sink = LineFileSink(os.path.join(work, "points"))
    for q in start_metric_queries(
        spark,
        os.path.join(work, "decoded"),
        sink.write,
        trigger=ONCE,
        checkpoint_prefix=os.path.join(work, "ckpt", "metrics"),
    ):
        q.awaitTermination()


def test_stream_equals_batch_across_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    chunks = {t: time_chunks(spark, root, t) for t in TOPICS}
    inputs = {t: os.path.join(scratch_dir, "in", t) for t in TOPICS}
    work = os.path.join(scratch_dir, "job")

    def arrive(topic, parts):
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(inputs[topic])

    for t in TOPICS:
        arrive(t, chunks[t][:2])
    run_job(spark, inputs, work)
    for t in TOPICS:
        arrive(t, chunks[t][2:])
    run_job(spark, inputs, work)

    got = Counter(r.line for r in read_line_files(spark, os.path.join(work, "points")).collect())
    want = Counter(r.line for r in points.sink_timeseries(spark, root).collect())
    assert got == want


def test_a_partition_that_lags_an_hour_corrects_stored_windows(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    inputs = {t: os.path.join(scratch_dir, "in", t) for t in TOPICS}
    work = os.path.join(scratch_dir, "job")
    late = F.expr("partition = 0 AND timestamp < '2026-05-02 15:00'")
    for rows_of in (lambda log: log.where(~late), lambda log: log.where(late)):
        for t in TOPICS:
            rows_of(read_topic_log(spark, root, t)).coalesce(1).write.mode("append").parquet(inputs[t])
        run_job(spark, inputs, work)
    assert read_topic_log(spark, root, "comments").where(late).count() > 0
    got = Counter(r.line for r in read_line_files(spark, os.path.join(work, "points")).collect())
    want = Counter(r.line for r in points.sink_timeseries(spark, root).collect())
    assert got == want


def test_a_repeated_batch_counts_once(spark, scratch_dir):
    rows = spark.createDataFrame([(5, "a"), (5, None), (70, "a"), (4000, "b")], "s long, name string")
    rows = rows.select(F.timestamp_seconds("s").alias("ts"), "name")
    counted, panes = Counted(rows, ["name"], ("60 seconds", "30 seconds")), os.path.join(scratch_dir, "panes")

    def changed(batch, batch_id):
        found = add_batch(batch, counted, panes, batch_id).select("name", F.unix_seconds("window_end"), "count")
        return sorted((name or "", end, count) for name, end, count in found.collect())

    first = [("", 30, 1), ("", 60, 1), ("a", 30, 1), ("a", 60, 1), ("a", 90, 1), ("a", 120, 1), ("b", 4020, 1), ("b", 4050, 1)]
    assert changed(rows, 0) == first
    assert changed(rows, 0) == first
    assert changed(rows.where("name = 'a'").limit(1), 1) == [("a", 30, 2), ("a", 60, 2)]
    assert add_batch(rows.limit(0), counted, panes, 2) is None


def test_http_sink_chunks_and_fails_loudly(spark, scratch_dir):
    record = os.path.join(scratch_dir, "requests")
    os.makedirs(record)

    def fake_transport(url, body):
        # stands in for the database: each request body lands in a file
        name = os.path.join(record, f"{len(os.listdir(record)):04d}")
        with open(name, "wb") as f:
            f.write(url.encode() + b"\n" + body)

    rows = [("comment_rate", {"subreddit": f"r/{i}"}, "count", i, 1704067230000000000) for i in range(7)]
    pts = spark.createDataFrame(
        rows, "measurement string, tags map<string,string>, field string, value bigint, time_ns bigint"
    ).coalesce(1)
    sink = HttpLineSink("http://tsdb.invalid:8086", chunk_lines=3, retention_policy="week", transport=fake_transport)
    sink.write(pts, 0)
    bodies = []
    for name in sorted(os.listdir(record)):
        with open(os.path.join(record, name), encoding="utf-8") as f:
            bodies.append(f.read().split("\n"))
    assert [len(b) - 1 for b in bodies] == [3, 3, 1]
    assert bodies[0][0].endswith("/write?db=reddit_stats&precision=ns&rp=week")
    assert bodies[0][1] == "comment_rate,subreddit=r/0 count=0i 1704067230000000000"

    def failing(url, body):
        raise OSError("write refused")

    bad = HttpLineSink("http://tsdb.invalid:8086", transport=failing)
    try:
        bad.write(pts, 1)
    except Exception as e:
        assert "write refused" in str(e)
    else:
        raise AssertionError("a failed write must fail the batch")


def test_archive_keeps_each_message_once_across_restarts_and_reruns(spark, data_dir, scratch_dir):
    from feedpulse.plans.log_health import archive_topic_log
    from feedpulse.streaming.archive import read_archive, start_archive

    root = os.path.join(data_dir, "odd")
    inputs = {t: os.path.join(scratch_dir, "in", t) for t in TOPICS}
    chunks = {t: time_chunks(spark, root, t) for t in TOPICS}
    archive = os.path.join(scratch_dir, "archive")

    def run(checkpoint):
        logs = [file_log_stream(spark, inputs[t], max_files_per_trigger=2) for t in TOPICS]
        start_archive(spark, logs, archive, trigger=ONCE, checkpoint=checkpoint).awaitTermination()

    for t in TOPICS:
        for part in chunks[t][:2]:
            part.coalesce(1).write.mode("append").parquet(inputs[t])
    run(os.path.join(scratch_dir, "ckpt-a"))
    for t in TOPICS:
        for part in chunks[t][2:]:
            part.coalesce(1).write.mode("append").parquet(inputs[t])
    run(os.path.join(scratch_dir, "ckpt-a"))
    # a second job over the same input, from scratch, adds nothing
    run(os.path.join(scratch_dir, "ckpt-b"))

    cols = ["topic", "partition", "offset", "timestamp", "value"]
    got = Counter(tuple(r) for r in read_archive(spark, archive).select(*cols).collect())
    want = Counter(tuple(r) for r in archive_topic_log(spark, root).select(*cols).collect())
    assert got == want


def test_comment_state_merge_is_idempotent(spark, data_dir, scratch_dir):
    from feedpulse.plans.analytics import COMMENT_STATE_COLUMNS, comment_state, upsert_comment_state
    from feedpulse.streaming.pipeline import valid_feed_stream
    from feedpulse.streaming.state import read_state, start_state_merge

    root = os.path.join(data_dir, "odd")
    inputs = {t: os.path.join(scratch_dir, "in", t) for t in TOPICS}
    work = os.path.join(scratch_dir, "job")
    history, state = os.path.join(scratch_dir, "history"), os.path.join(scratch_dir, "state")
    for t in TOPICS:
        for part in time_chunks(spark, root, t):
            part.coalesce(1).write.mode("append").parquet(inputs[t])
    q = start_decode(
        spark, file_log_stream(spark, inputs["comments"], max_files_per_trigger=1), "comments",
        os.path.join(work, "decoded", "comments"), trigger=ONCE,
        checkpoint=os.path.join(work, "ckpt", "decode"),
    )
    q.awaitTermination()

    def merge(checkpoint):
        feed = valid_feed_stream(spark, os.path.join(work, "decoded", "comments"), "comments")
        start_state_merge(
            spark, feed, history, state, comment_state, name="comments", buckets=8,
            trigger=ONCE, checkpoint=checkpoint,
        ).awaitTermination()

    merge(os.path.join(scratch_dir, "ckpt-a"))
    merge(os.path.join(scratch_dir, "ckpt-b"))  # the same input again, from scratch
    cols = ["permalink", *COMMENT_STATE_COLUMNS, "first_ts", "last_ts", "versions"]
    got = Counter(tuple(r) for r in read_state(spark, state).select(*cols).collect())
    want = Counter(tuple(r) for r in upsert_comment_state(spark, root).select(*cols).collect())
    assert got == want


def test_decoded_tables_hold_each_message_once(spark, data_dir, scratch_dir):
    from feedpulse.plans.ingest import ingest_comment_feed, quarantine_rejects
    from feedpulse.streaming.pipeline import decoded_schema

    root = os.path.join(data_dir, "odd")
    src = os.path.join(scratch_dir, "in")
    for part in time_chunks(spark, root, "comments"):
        part.coalesce(1).write.mode("append").parquet(src)
    out = os.path.join(scratch_dir, "decoded")
    for run in ("a", "b"):  # the second run starts from scratch over the same log
        start_decode(
            spark, file_log_stream(spark, src, max_files_per_trigger=1), "comments", out,
            trigger=ONCE, checkpoint=os.path.join(scratch_dir, f"ckpt-{run}"),
        ).awaitTermination()
    table = spark.read.schema(decoded_schema("comments")).parquet(out)
    feed_cols = ingest_comment_feed(spark, root).columns
    got = Counter(tuple(r) for r in table.where("status = 'valid'").select(*feed_cols).collect())
    want = Counter(tuple(r) for r in ingest_comment_feed(spark, root).collect())
    assert got == want
    rej_cols = ["partition", "offset", "reason", "value"]
    got = Counter(tuple(r) for r in table.where("status = 'rejected'").select(*rej_cols).collect())
    want = Counter(
        tuple(r) for r in quarantine_rejects(spark, root).where("topic = 'comments'").select(*rej_cols).collect()
    )
    assert got == want


def test_streamed_sessions_equal_batch(spark, data_dir, scratch_dir):
    from feedpulse.plans.analytics import user_session_windows
    from feedpulse.streaming.pipeline import valid_feed_stream
    from feedpulse.streaming.state import read_state, start_session_merge

    root = os.path.join(data_dir, "sf0.001")
    inputs = {t: os.path.join(scratch_dir, "in", t) for t in TOPICS}
    chunks = {t: time_chunks(spark, root, t) for t in TOPICS}
    work = os.path.join(scratch_dir, "job")

    def run(parts):
        for t in TOPICS:
            for part in parts[t]:
                part.coalesce(1).write.mode("append").parquet(inputs[t])
            start_decode(
                spark, file_log_stream(spark, inputs[t], max_files_per_trigger=1), t,
                os.path.join(work, "decoded", t), trigger=ONCE, checkpoint=os.path.join(work, "ckpt", t),
            ).awaitTermination()
        feeds = [valid_feed_stream(spark, os.path.join(work, "decoded", t), t) for t in TOPICS]
        start_session_merge(
            spark, *feeds, os.path.join(work, "history"), os.path.join(work, "sessions"), buckets=4,
            trigger=ONCE, checkpoint=os.path.join(work, "ckpt", "sessions"),
        ).awaitTermination()

    run({t: chunks[t][:2] for t in TOPICS})
    run({t: chunks[t][2:] for t in TOPICS})
    cols = ["author", "session_start", "session_end", "items"]
    got = Counter(tuple(r) for r in read_state(spark, os.path.join(work, "sessions")).select(*cols).collect())
    want = Counter(tuple(r) for r in user_session_windows(spark, root).select(*cols).collect())
    assert got == want


def test_whole_job_starts_on_empty_folders(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    written = os.path.join(scratch_dir, "points")
    decoded = os.path.join(scratch_dir, "decoded")
    for _ in range(2):  # the second start picks up what the first decoded
        queries = launch([decoded, "--logs", root, "--points", written, "--once"])
        for query in queries:
            query.awaitTermination()
    lines = {row.line for row in read_line_files(spark, written).collect()}
    assert lines == {row.line for row in points.sink_timeseries(spark, root).collect()}


def test_login_goes_into_the_header_only():
    # A made-up login for the test.
    request = write_request("http://tsdb.invalid/write?db=x", b"line", ("reader", "made-up"))
    assert request.get_header("Authorization") == "Basic cmVhZGVyOm1hZGUtdXA="
    assert "made-up" not in request.full_url
