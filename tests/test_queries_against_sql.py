"""Each query equals its DuckDB reference SQL over the sf0.01 and odd table sets."""

from __future__ import annotations

import os

import pytest

from feedpulse.plans import analytics, feed_metrics, feed_quality, ingest, log_health, points, sketches
from oracle import assert_same_rows

CASES = [
    (feed_metrics.trending_post, feed_metrics.TRENDING_POST_SQL),
    (feed_metrics.active_user, feed_metrics.ACTIVE_USER_SQL),
    (feed_metrics.comment_rate, feed_metrics.COMMENT_RATE_SQL),
    (feed_metrics.post_rate, feed_metrics.POST_RATE_SQL),
    (feed_metrics.type_count, feed_metrics.TYPE_COUNT_SQL),
    (feed_metrics.word_frequency, feed_metrics.WORD_FREQUENCY_SQL),
    (ingest.ingest_comment_feed, ingest.INGEST_COMMENT_FEED_SQL),
    (ingest.ingest_post_feed, ingest.INGEST_POST_FEED_SQL),
    (ingest.quarantine_rejects, ingest.QUARANTINE_REJECTS_SQL),
    (ingest.reject_summary, ingest.REJECT_SUMMARY_SQL),
    (ingest.classify_post_type, ingest.CLASSIFY_POST_TYPE_SQL),
    (ingest.tokenize_feed_text, ingest.TOKENIZE_FEED_TEXT_SQL),
    (ingest.unknown_field_report, ingest.UNKNOWN_FIELD_REPORT_SQL),
    (ingest.sliding_count_by_key, ingest.SLIDING_COUNT_BY_KEY_SQL),
    (ingest.decode_feeds, ingest.DECODE_FEEDS_SQL),
    (feed_quality.duplicate_message_report, feed_quality.DUPLICATE_MESSAGE_REPORT_SQL),
    (feed_quality.edit_history, feed_quality.EDIT_HISTORY_SQL),
    (feed_quality.post_lifetime, feed_quality.POST_LIFETIME_SQL),
    (feed_quality.community_growth, feed_quality.COMMUNITY_GROWTH_SQL),
    (feed_quality.thread_reply_velocity, feed_quality.THREAD_REPLY_VELOCITY_SQL),
    (log_health.archive_topic_log, log_health.ARCHIVE_TOPIC_LOG_SQL),
    (log_health.offset_gap_report, log_health.OFFSET_GAP_REPORT_SQL),
    (log_health.consumer_lag, log_health.CONSUMER_LAG_SQL),
    (log_health.resume_after_stop, log_health.RESUME_AFTER_STOP_SQL),
    (log_health.late_message_counts, log_health.LATE_MESSAGE_COUNTS_SQL),
    (analytics.post_comment_totals, analytics.POST_COMMENT_TOTALS_SQL),
    (analytics.first_comment_delay, analytics.FIRST_COMMENT_DELAY_SQL),
    (analytics.crosspost_counts, analytics.CROSSPOST_COUNTS_SQL),
    (analytics.subreddit_activity_summary, analytics.SUBREDDIT_ACTIVITY_SUMMARY_SQL),
    (analytics.deleted_content_share, analytics.DELETED_CONTENT_SHARE_SQL),
    (analytics.type_count_by_subreddit, analytics.TYPE_COUNT_BY_SUBREDDIT_SQL),
    (analytics.type_share, analytics.TYPE_SHARE_SQL),
    (analytics.comment_rate_change, analytics.COMMENT_RATE_CHANGE_SQL),
    (analytics.comment_post_ratio, analytics.COMMENT_POST_RATIO_SQL),
    (analytics.author_community_activity, analytics.AUTHOR_COMMUNITY_ACTIVITY_SQL),
    (analytics.user_session_windows, analytics.USER_SESSION_WINDOWS_SQL),
    (analytics.distinct_active_users, analytics.DISTINCT_ACTIVE_USERS_SQL),
    (analytics.new_author_count, analytics.NEW_AUTHOR_COUNT_SQL),
    (analytics.top_active_users, analytics.TOP_ACTIVE_USERS_SQL),
    (analytics.top_trending_posts, analytics.TOP_TRENDING_POSTS_SQL),
    (analytics.word_frequency_by_subreddit, analytics.WORD_FREQUENCY_BY_SUBREDDIT_SQL),
    (analytics.subreddit_top_words, analytics.SUBREDDIT_TOP_WORDS_SQL),
    (analytics.upsert_comment_state, analytics.UPSERT_COMMENT_STATE_SQL),
    (analytics.upsert_post_state, analytics.UPSERT_POST_STATE_SQL),
    (sketches.approx_top_words, sketches.APPROX_TOP_WORDS_SQL),
    (sketches.approx_author_heavy_hitters, sketches.APPROX_AUTHOR_HEAVY_HITTERS_SQL),
    (points.downsample_points_hourly, points.DOWNSAMPLE_POINTS_HOURLY_SQL),
    (points.points_trending_post, points.POINTS_TRENDING_POST_SQL),
    (points.points_rate, points.POINTS_RATE_SQL),
    (points.points_type_count, points.POINTS_TYPE_COUNT_SQL),
    (points.points_word_frequency, points.POINTS_WORD_FREQUENCY_SQL),
    (points.points_scalar, points.POINTS_SCALAR_SQL),
    (points.points_rename, points.POINTS_RENAME_SQL),
    (points.points_custom, points.POINTS_CUSTOM_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, tables, query, sql):
    root = os.path.join(data_dir, tables)
    n = assert_same_rows(query(spark, root), sql, root)
    assert n > 0


# Point sets of all six metrics (about 800,000 rows): compared on one table set.
LARGE = [
    (points.all_metrics_stream, points.ALL_METRICS_STREAM_SQL),
    (points.sink_timeseries, points.SINK_TIMESERIES_SQL),
    (points.backfill_metrics_event_time, points.BACKFILL_METRICS_EVENT_TIME_SQL),
    (points.points_active_user, points.POINTS_ACTIVE_USER_SQL),
]


@pytest.mark.parametrize("query, sql", LARGE, ids=[q.__name__ for q, _ in LARGE])
def test_large_point_sets_match_sql(spark, data_dir, query, sql):
    root = os.path.join(data_dir, "sf0.01")
    assert assert_same_rows(query(spark, root), sql, root) > 0
