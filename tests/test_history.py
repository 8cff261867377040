"""Queries over weeks of archived comments, and clearing deleted ones from the archive."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from feedpulse.plans import history
from feedpulse.plans import reference_sql as R
from feedpulse.schemas import LOG_SCHEMA
from feedpulse.streaming import purging, replacing
from feedpulse.streaming.archive import merge_into_archive, read_archive
from feeds import comment
from oracle import assert_same_rows

CASES = [
    (history.author_retention, history.AUTHOR_RETENTION_SQL),
    (history.subreddit_hourly_peaks, history.SUBREDDIT_HOURLY_PEAKS_SQL),
    (history.removal_delay, history.REMOVAL_DELAY_SQL),
    (purging.purge_deleted_comments, purging.PURGE_DELETED_COMMENTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, tables, query, sql):
    root = os.path.join(data_dir, tables)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def write_archive(spark, root: str, messages: list[tuple[str | None, dt.datetime]]) -> str:
    rows = [(value, "comments", 0, at, time) for at, (value, time) in enumerate(messages)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(os.path.join(root, "comment_archive.parquet"))
    return root


def test_retention_counts_weeks_without_comments_as_zero(spark, scratch_dir):
    monday = dt.datetime(2026, 3, 30)
    week = dt.timedelta(days=7)
    root = write_archive(spark, scratch_dir, [  # made-up comments
        (comment(author="early", permalink="/1"), monday),
        (comment(author="early", permalink="/1"), monday + week),  # sent again: still one comment
        (comment(author="early", permalink="/2"), monday + 3 * week),
        (comment(author="other"), monday - dt.timedelta(seconds=1) + week),
        (comment(author="late"), monday + 2 * week),
        (comment(author=None), monday + 4 * week),
    ])
    rows = history.author_retention(spark, root).orderBy("cohort_week", "weeks_later").collect()
    assert [(row.cohort_week.isoformat(), row.weeks_later, row.authors, row.active, row.retention) for row in rows] == [
        ("2026-03-30", 0, 2, 2, 1.0), ("2026-03-30", 1, 2, 0, 0.0), ("2026-03-30", 2, 2, 0, 0.0), ("2026-03-30", 3, 2, 1, 0.5),
        ("2026-04-13", 0, 1, 1, 1.0), ("2026-04-13", 1, 1, 0, 0.0),
    ]


def test_forecast_beats_a_flat_one(spark, data_dir):
    """Summed error by community and hour of the day, for communities with 100 comments and more."""
    root = os.path.join(data_dir, "sf0.1")
    forecast = history.comment_load_forecast(spark, root).toPandas()
    assert (forecast.expected_comments >= 0).all()
    assert (forecast.groupby("subreddit").size() == 168).all()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW comment_archive AS SELECT * FROM '{root}/comment_archive.parquet'")
    own, flat = con.execute(f"""WITH {R.valid_cte("comments", "comment_archive")},
    known AS (
      SELECT subreddit_name_prefixed AS subreddit, count(*) AS n FROM valid_comments
      WHERE ts < '2026-04-20' GROUP BY ALL HAVING n >= 100
    ),
    actual AS (
      SELECT subreddit_name_prefixed AS subreddit, hour(ts) AS hour, count(*) AS n FROM valid_comments
      WHERE ts >= '2026-04-20' AND ts < '2026-04-27' GROUP BY ALL
    ),
    expected AS (SELECT subreddit, hour(hour_start) AS hour, sum(expected_comments) AS n FROM forecast GROUP BY ALL)
    SELECT sum(abs(e.n - coalesce(a.n, 0))), sum(abs(k.n / 504 * 7 - coalesce(a.n, 0)))
    FROM known k JOIN expected e USING (subreddit) LEFT JOIN actual a USING (subreddit, hour)""").fetchone()
    assert own < 0.6 * flat


def test_forecast_of_a_single_comment_and_of_none(spark, scratch_dir):
    one = [(comment(subreddit="r/one"), dt.datetime(2026, 4, 19, 5)), (comment(subreddit="r/late"), dt.datetime(2026, 4, 20))]
    rows = history.comment_load_forecast(spark, write_archive(spark, f"{scratch_dir}/one", one)).collect()
    assert {row.subreddit for row in rows} == {"r/one"}
    assert sum(row.expected_comments for row in rows) == pytest.approx(7)
    assert history.comment_load_forecast(spark, write_archive(spark, f"{scratch_dir}/none", one[1:])).count() == 0


def test_purge_clears_gone_comments_only_and_changes_nothing_again(spark, scratch_dir, monkeypatch):
    day = [dt.datetime(2026, 4, 1) + dt.timedelta(days=at) for at in range(4)]
    messages = [  # made-up comments
        (comment("first text", permalink="/gone"), day[0]),
        (comment("[deleted]", permalink="/gone", author=None), day[2]),
        (comment("[removed]", permalink="/restored"), day[0]),
        (comment("back again", permalink="/restored"), day[1]),
        ('{"permalink": "/gone", "body": 5}', day[3]),
        ('{"permalink": "/gone"', day[0]),
        (comment("[deleted]", permalink=7), day[1]),
        (None, day[1]),
    ]
    rows = [(value, "comments", 0, at, time) for at, (value, time) in enumerate(messages)]
    path = os.path.join(scratch_dir, "archive")
    merge_into_archive(spark.createDataFrame(rows, LOG_SCHEMA), path)
    wanted = Counter((at, None if at in (0, 1, 4) else value) for at, (value, _) in enumerate(messages))

    def stored():
        return Counter((row.offset, row.value) for row in read_archive(spark, path).collect())

    def crash(*args):
        raise RuntimeError("the process ends here")

    with monkeypatch.context() as patch:
        patch.setattr(replacing, "overwrite_partitions", crash)
        with pytest.raises(RuntimeError):
            purging.purge_archive(spark, path)
    merge_into_archive(spark.createDataFrame(rows, LOG_SCHEMA), path)  # the archive goes on after the crash
    assert stored() == wanted
    purging.purge_archive(spark, path)
    assert stored() == wanted
    left = [open(os.path.join(folder, name), "rb").read() for folder, _, names in os.walk(scratch_dir) for name in names]
    assert not any(b"first text" in data for data in left)
