"""Tables with a row for each post or author are never sent through the driver."""

from __future__ import annotations

import pytest

from feedpulse.plans import accounts, analytics, feed_quality, graph
from feeds import at, comment, post, write_logs

PER_KEY = [
    accounts.coordinated_accounts,
    analytics.comment_rate_change,
    analytics.first_comment_delay,
    analytics.post_comment_totals,
    feed_quality.thread_reply_velocity,
    graph.author_reply_rank,
]


@pytest.fixture
def logs(spark, scratch_dir) -> str:
    comments = [(comment(author=f"u{i % 3}", link_author=f"u{i % 2}", permalink=f"/{i}"), at(i)) for i in range(9)]
    return write_logs(spark, scratch_dir, comments, [(post(), at(0))])


@pytest.mark.parametrize("query", PER_KEY, ids=lambda query: query.__name__)
def test_runs_where_nothing_may_be_broadcast(spark, logs, query):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        query(spark, logs).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_first_messages_of_each_permalink_are_not_broadcast(spark, logs):
    plan = feed_quality.duplicate_message_report(spark, logs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [permalink" in plan and "BroadcastHashJoin [permalink" not in plan
