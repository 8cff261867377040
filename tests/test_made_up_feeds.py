"""Queries over small made-up feeds that exercise rules the stored tables rarely hit."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feeds import T0, at, comment, post, write_logs
from feedpulse.operators.decode import decode_messages
from feedpulse.plans import analytics, feed_metrics, graph, points, publish
from feedpulse.schemas import LOG_SCHEMA


def test_trending_carries_smallest_community(spark, scratch_dir):
    root = write_logs(spark, scratch_dir, comments=[
        (comment(subreddit="r/b", link="/p/1"), at(5)),
        (comment(subreddit="r/a", link="/p/1"), at(6)),
        (comment(subreddit=None, link="/p/1"), at(7)),
    ])
    rows = feed_metrics.trending_post(spark, root).collect()
    assert len(rows) == 60
    assert {(r.permalink, r.subreddit, r.comment_count) for r in rows} == {("/p/1", "r/a", 3)}


def test_active_user_is_case_sensitive_and_counts_resends(spark, scratch_dir):
    root = write_logs(
        spark,
        scratch_dir,
        comments=[
            (comment(author="u1"), at(1), 0, 10),
            (comment(author="u1"), at(1), 0, 10),  # a copy of the row above
            (comment(author="u1"), at(2), 0, 11),  # the same comment sent again
            (comment(author="U1"), at(3), 0, 12),
            (comment(author=None), at(3), 0, 13),
        ],
        posts=[(post(author="u1"), at(4))],
    )
    out = feed_metrics.active_user(spark, root)
    last = out.where(F.col("window_start") == F.lit(T0).cast("timestamp"))
    got = {r.username: r.activity_count for r in last.collect()}
    assert got == {"u1": 3, "U1": 1, None: 1}
    assert out.agg(F.sum("activity_count")).collect()[0][0] == 5 * 180


def test_sessions_split_at_exactly_the_gap(spark, scratch_dir):
    root = write_logs(spark, scratch_dir, comments=[
        (comment(author="a"), at(0)),
        (comment(author="a"), at(600)),
        (comment(author="a"), at(1199.999)),
        (comment(author="b"), at(0)),
        (comment(author="b"), at(599.999)),
    ])
    got = sorted(
        (r.author, r.session_start, r.session_end, r.items)
        for r in analytics.user_session_windows(spark, root).collect()
    )
    ten = dt.timedelta(minutes=10)
    assert got == [
        ("a", at(0), at(0) + ten, 1),
        ("a", at(600), at(1199.999) + ten, 2),
        ("b", at(0), at(599.999) + ten, 2),
    ]


def test_posts_match_comments_by_url_path(spark, scratch_dir):
    root = write_logs(
        spark,
        scratch_dir,
        comments=[
            (comment(author="c1", link="https://forum.example/r/a/comments/1/x/"), at(30)),
            (comment(author="c2", link="https://forum.example/r/a/comments/1/x/"), at(40)),
            (comment(author="c2", link="https://forum.example/r/a/comments/9/old/"), at(50)),
        ],
        posts=[
            (post(title="old title", permalink="/r/a/comments/1/x/"), at(10), 0, 1),
            (post(title="edited", permalink="/r/a/comments/1/x/"), at(20), 0, 2),
        ],
    )
    totals = {r.link_permalink: r for r in analytics.post_comment_totals(spark, root).collect()}
    hit = totals["https://forum.example/r/a/comments/1/x/"]
    assert (hit.comments, hit.commenters, hit.title) == (2, 2, "edited")
    assert totals["https://forum.example/r/a/comments/9/old/"].title is None
    delay = analytics.first_comment_delay(spark, root).collect()
    assert [(r.comments, r.delay_seconds) for r in delay] == [(2, 20.0)]


def test_published_items_decode_back(spark):
    # made-up polled items, one of them adult and one with a deleted author
    items = spark.createDataFrame(
        [
            ("b1", "<p>b1</p>", "r/a", "/r/a/c/1", "https://x/r/a/1", "op", 1777730400.5, ("u1",), False, 3),
            ("[deleted]", "<p>[deleted]</p>", "r/a", "/r/a/c/2", "https://x/r/a/1", None, 1777730401.0, None, True, -1),
        ],
        "body string, body_html string, subreddit_name_prefixed string, permalink string, "
        "link_permalink string, link_author string, created_utc double, author struct<name: string>, "
        "over_18 boolean, score bigint",
    )
    msgs = publish.publish_items(items, "comments")
    values = [json.loads(r.value) for r in msgs.collect()]
    assert len(values[0]) == 9 and "score" not in values[0]
    assert values[0]["author"] == "u1" and values[1]["author"] is None
    log = msgs.select(
        "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(T0).cast("timestamp").alias("timestamp"),
    )
    decoded = decode_messages(spark.createDataFrame(log.rdd, LOG_SCHEMA), "comments").collect()
    assert [(r.reason, r.body, r.author, r.created_utc, r.over_18) for r in decoded] == [
        (None, "b1", "u1", 1777730400.5, False),
        (None, "[deleted]", None, 1777730401.0, True),
    ]
    assert publish.publish_items(items, "comments", nsfw_filter=True).count() == 1


def test_points_leave_out_null_and_empty_tags(spark):
    rows = spark.createDataFrame(
        [(T0, T0 + dt.timedelta(seconds=30), "a=b,c", 6), (T0, T0 + dt.timedelta(seconds=30), "", 2)],
        "window_start timestamp, window_end timestamp, word string, count bigint",
    )
    pts = points.P.metric_point_rows("word_frequency", rows)
    lines = sorted(r.line for r in points.P.encode_lines(pts).collect())
    ns = int((T0 + dt.timedelta(seconds=30)).replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9
    assert lines == [f"word_frequency count=2i {ns}", f"word_frequency,word=a\\=b\\,c count=6i {ns}"]
    assert [r.line for r in points.P.encode_lines(pts.limit(1), "s").collect()][0].endswith(str(ns // 10**9))


def test_scalar_point_lines(spark):
    df = spark.createDataFrame([(1.5, True, 'say "hi"', T0)], "d double, b boolean, s string, t timestamp")
    lines = [points.P.scalar_points(df, c, "t").collect()[0].line for c in ("d", "b", "s")]
    ns = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9
    assert lines == [f"m value=1.5 {ns}", f"m value=true {ns}", f'm value="say \\"hi\\"" {ns}']


def test_community_clusters_follow_shared_commenters(spark, scratch_dir):
    shared = [f"s{i}" for i in range(6)]
    msgs = []
    for sub in ("r/x1", "r/x2"):
        msgs += [(comment(author=a, subreddit=sub), at(len(msgs))) for a in shared]
    msgs += [(comment(author=f"y{i}", subreddit="r/y"), at(100 + i)) for i in range(6)]
    root = write_logs(spark, scratch_dir, comments=msgs)
    got = {r.subreddit: r.cluster for r in graph.community_clusters(spark, root).collect()}
    assert got == {"r/x1": "r/x1", "r/x2": "r/x1", "r/y": "r/y"}
