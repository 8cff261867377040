"""Pairs of accounts that meet at several posts."""

from __future__ import annotations

import os

import pytest

from feedpulse.plans import accounts
from feeds import at, comment, write_logs
from oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_pairs_match_sql(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    assert_same_rows(accounts.coordinated_accounts(spark, root), accounts.COORDINATED_ACCOUNTS_SQL, root)


def test_meetings_across_five_minutes_and_at_the_busiest_post(spark, scratch_dir):
    def said(author, post, seconds, **extra):  # a made-up comment
        return comment(author=author, link=f"https://forum.example/{post}", **extra), at(seconds)

    messages = [
        said("x", "busy", 10), said("y", "busy", 310), said("z", "busy", 310.001), said("x", "busy", 5000),
        said("x", "p", 299), said("y", "p", 1), said("z", "p", 300), said("x", "q", 0), said("w", "q", 1),
        said("w", "busy", 4700), said("w", "p", 9999, permalink="/w"), said("w", "p", 0, permalink="/w", body="earlier"),
        said(None, "busy", 10), said(None, "p", 1), said("alone", "busy", 10),
    ]
    root = write_logs(spark, scratch_dir, comments=messages)
    found = accounts.coordinated_accounts(spark, root).orderBy("author_a", "author_b").collect()
    assert [tuple(row) for row in found] == [("w", "x", 3, 3, 3), ("x", "y", 2, 3, 2), ("y", "z", 2, 2, 2)]


def test_an_empty_log_has_no_pairs(spark, scratch_dir):
    assert accounts.coordinated_accounts(spark, write_logs(spark, scratch_dir)).count() == 0
