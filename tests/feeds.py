"""Build small log tables from made-up messages, in a folder laid out like the real tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from feedpulse.schemas import LOG_SCHEMA

T0 = dt.datetime(2026, 5, 2, 14, 0, 0)


def comment(body="hi", author="u1", subreddit="r/a", link="https://forum.example/r/a/comments/1/x/", **extra):
    # a made-up comment message
    msg = {"body": body, "author": author, "subreddit_name_prefixed": subreddit, "link_permalink": link}
    msg.update(extra)
    return json.dumps(msg)


def post(title="t", selftext="", author="u1", subreddit="r/a", permalink="/r/a/comments/1/x/", **extra):
    # a made-up post message
    msg = {"title": title, "selftext": selftext, "author": author, "subreddit_name_prefixed": subreddit,
           "permalink": permalink}
    msg.update(extra)
    return json.dumps(msg)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_logs(spark, root: str, comments=(), posts=()):
    """Write ``comment_log`` and ``post_log`` tables; messages are ``(value, time)`` pairs
    or ``(value, time, partition, offset)`` tuples."""
    for name, topic, msgs in (("comment_log", "comments", comments), ("post_log", "posts", posts)):
        rows = []
        for i, m in enumerate(msgs):
            value, ts, *pos = m
            part, off = pos if pos else (0, i)
            rows.append((value, topic, part, off, ts))
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
