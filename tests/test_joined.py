"""The stream join of comments and posts: late posts, re-sent posts and restarts."""

from __future__ import annotations

import os

import pytest

from feedpulse.streaming import joined
from feedpulse.streaming.sources import file_log_stream
from feeds import at, comment, post, write_logs
from oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_all_comments_get_their_post(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    assert assert_same_rows(joined.comments_with_posts(spark, root), joined.COMMENTS_WITH_POSTS_SQL, root) > 0


def test_a_later_post_completes_earlier_comments_across_restarts(spark, scratch_dir):
    link = "https://forum.example/r/a/comments/{}/x/"
    steps = [  # made-up messages: comments first, then posts hours later, each step in a run of its own
        {"comments": [(comment(link=link.format(1)), at(0), 0, 1), (comment(link=link.format(2)), at(1), 0, 2), (comment(link=None), at(2), 0, 3)]},
        {"posts": [(post(title="sent again", permalink="/r/a/comments/1/x/"), at(9000), 0, 7)]},
        {"posts": [(post(title="first", permalink="/r/a/comments/1/x/", is_self=True), at(8000), 1, 5)]},
        {"comments": [(comment(link=link.format(1)), at(9999), 0, 4), (comment(link=link.format(1)), at(0), 0, 1)]},
    ]
    folder, table = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "table")
    seen = []
    for number, step in enumerate(steps):
        write_logs(spark, os.path.join(folder, f"step{number}"), **step)
        logs = [file_log_stream(spark, f"{folder}/*/{name}.parquet") for name in ("comment_log", "post_log")]
        joined.start_comment_join(
            spark, *logs, table, trigger={"availableNow": True}, checkpoint=os.path.join(scratch_dir, "progress")
        ).awaitTermination()
        rows = joined.read_joined(spark, table).orderBy("offset").collect()
        seen.append([(row.offset, row.post_title, row.post_type) for row in rows])
    assert seen == [
        [(1, None, None), (2, None, None), (3, None, None)],
        [(1, "sent again", "unknown"), (2, None, None), (3, None, None)],
        [(1, "first", "self"), (2, None, None), (3, None, None)],
        [(1, "first", "self"), (2, None, None), (3, None, None), (4, "first", "self")],
    ]
