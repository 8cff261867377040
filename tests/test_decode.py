"""Decoding rules on small hand-built messages, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse.functions.classify import post_type
from feedpulse.operators.decode import decode_messages, rejected_messages, valid_messages
from feedpulse.schemas import LOG_SCHEMA

T0 = dt.datetime(2026, 5, 2, 14, 0, 0)


def log(spark, topic, values):
    rows = [(v, topic, 0, i, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


COMMENT = '{"body": "hi", "author": "u1", "subreddit_name_prefixed": "r/a", "link_permalink": "/p/1"}'


@pytest.mark.parametrize(
    "value, reason",
    [
        (COMMENT, None),
        ("{bad", "malformed"),
        ("", "malformed"),
        ("   ", "malformed"),
        (None, "malformed"),
        ("null", "malformed"),
        ("[]", "malformed"),
        ("[" + COMMENT + "]", "malformed"),
        ("5", "malformed"),
        ('"text"', "malformed"),
        ("not json", "malformed"),
        (COMMENT + " trailing", "malformed"),
        (COMMENT + COMMENT, "malformed"),
        (COMMENT + "," + COMMENT, "malformed"),
        (COMMENT + "]", "malformed"),
        ("{'body': 'x'}", "malformed"),
        ('{"body": NaN, "author": "u", "subreddit_name_prefixed": "r", "link_permalink": "p"}', "malformed"),
        (" \n" + COMMENT + " \n\t", None),
        ('{"body": "hi", "subreddit_name_prefixed": "r/a", "link_permalink": "/p/1"}', "missing_field"),
        ('{"body": "hi", "author": null, "subreddit_name_prefixed": "r/a", "link_permalink": "/p/1"}', None),
        ('{"body": null, "author": "u", "subreddit_name_prefixed": "r/a", "link_permalink": "/p/1"}', "null_text"),
        ('{"body": 5, "author": "u", "subreddit_name_prefixed": "r/a", "link_permalink": "/p/1"}', "null_text"),
        ('{"author": "u", "subreddit_name_prefixed": "r/a", "body": null}', "missing_field"),
    ],
)
def test_comment_reasons(spark, value, reason):
    got = decode_messages(log(spark, "comments", [value]), "comments", []).collect()
    assert got[0]["reason"] == reason


def test_typed_attributes(spark):
    # made-up comment with mistyped values from another producer
    value = (
        '{"body": "caf\\u00e9 \\ud83d\\ude00", "author": 42, "subreddit_name_prefixed": {"x": 1},'
        ' "link_permalink": true, "created_utc": "1777730400.0", "over_18": "true",'
        ' "link_author": 1.5, "score": 3}'
    )
    row = decode_messages(log(spark, "comments", [value]), "comments").collect()[0]
    assert row["reason"] is None
    assert row["body"] == "café 😀"
    assert row["author"] == "42"
    assert row["subreddit_name_prefixed"] is None
    assert row["link_permalink"] is None
    assert row["created_utc"] is None
    assert row["over_18"] is None
    assert row["link_author"] is not None


def test_post_flags_and_numbers(spark):
    value = (
        '{"title": "t", "selftext": "", "author": "u", "subreddit_name_prefixed": "r/a",'
        ' "created_utc": 1777730400, "is_self": true, "is_video": 1, "over_18": false}'
    )
    row = decode_messages(log(spark, "posts", [value]), "posts").collect()[0]
    assert row["created_utc"] == 1777730400.0
    assert row["is_self"] is True and row["is_video"] is None and row["over_18"] is False


POST_BASE = '"title": "t", "selftext": "s", "author": "u", "subreddit_name_prefixed": "r/a"'


@pytest.mark.parametrize(
    "fields, expected",
    [
        ('"post_hint":"hosted:video"', "video"),
        ('"post_hint":"rich:video","is_self":true', "video"),
        ('"post_hint":"image","is_video":true', "image"),
        ('"post_hint":"Rich:Video"', "Rich:Video"),
        ('"post_hint":"","is_self":true', ""),
        ('"post_hint":5', "5"),
        ('"post_hint":{"x":1},"is_self":true', "self"),
        ('"is_self":true,"is_video":true', "self"),
        ('"post_hint":null,"is_video":true', "video"),
        ('"is_self":"true","is_video":true', "video"),
        ('"is_self":"true","is_video":1', "unknown"),
        ('"post_hint":true', "unknown"),
    ],
)
def test_post_type(spark, fields, expected):
    value = "{" + POST_BASE + ("," + fields if fields else "") + "}"
    posts = valid_messages(log(spark, "posts", [value]), "posts", ["post_hint", "is_self", "is_video"])
    assert posts.select(post_type().alias("t")).collect()[0]["t"] == expected


def test_copies_count_once_and_resends_stay(spark):
    rows = [
        (COMMENT, "comments", 0, 7, T0),
        (COMMENT, "comments", 0, 7, T0),
        (COMMENT, "comments", 1, 7, T0),
        ("{bad", "comments", 0, 8, T0),
        ("{bad", "comments", 0, 8, T0),
    ]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    assert valid_messages(df, "comments", ["author"]).count() == 2
    rejects = rejected_messages(df, "comments").collect()
    assert [(r["offset"], r["reason"], r["value"]) for r in rejects] == [(8, "malformed", "{bad")]


def test_parse_happens_once(spark):
    df = valid_messages(log(spark, "comments", [COMMENT]), "comments", ["author"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the parse of the whole message; the others run only for odd brackets and for numbers as text
    assert plan.count("from_json(ArrayType(") == 1


@pytest.mark.parametrize("number", ["5.0", "1.50", "1e3", "-1E+2", "0", "-0.0", "12345678901234567890123456789012345678901234"])
def test_numbers_keep_the_spelling_of_the_message(spark, number):
    # a made-up comment that names its author by number, and mentions other numbers under that name
    value = COMMENT.replace('"u1"', number).replace('"hi"', r'"\"author\": 7"')[:-1] + ', "edited": {"author": 8.00}}'
    row = decode_messages(log(spark, "comments", [value]), "comments", ["author", "body"], extra_keys=["author"]).first()
    assert (row.reason, row.author, row._key_0, row.body) == (None, number, number, '"author": 7')


@pytest.mark.parametrize(
    "extra, reason",
    [
        ('"x": [{"k": 1, "k": 2}]}', None),
        ('"x": {"k": 1, "k": 2}}', None),
        ('"x": [{"k": 1} ]}', None),
        ('"x": [{"k": 1}]}]{}', "malformed"),
        ('"x": 1} ],[{}', "malformed"),
    ],
)
def test_brackets_and_repeated_keys_inside_values(spark, extra, reason):
    row = decode_messages(log(spark, "comments", [f"{COMMENT[:-1]}, {extra}"]), "comments", []).first()
    assert row.reason == reason
