"""The six windowed feed metrics, as DataFrame -> DataFrame functions.

Each takes decoded, de-duplicated messages (see :mod:`feedpulse.operators.decode`)
with a time column and returns ``window_start, window_end`` plus its key and
count columns. Window lengths, slides, stop words and the word threshold are
parameters whose defaults are the production settings. ``added`` are further columns over
these (see :func:`feedpulse.operators.windows.windowed_agg`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.classify import post_type
from feedpulse.functions.text import tokens
from feedpulse.operators.windows import windowed_agg

TRENDING_WINDOW = ("30 minutes", "30 seconds")
ACTIVE_USER_WINDOW = ("30 minutes", "10 seconds")
RATE_WINDOW = ("60 seconds", "30 seconds")
TYPE_WINDOW = ("60 seconds", "10 seconds")
WORD_WINDOW = "10 seconds"
WORD_MIN_COUNT = 5


def _keys(df: DataFrame, message_keys) -> list[str]:
    return [c for c in (message_keys or []) if c in df.columns]


def trending_post(
    comments: DataFrame, time_col: str = "ts", window=TRENDING_WINDOW, message_keys=None, added: Mapping[str, Column] | None = None
) -> DataFrame:
    """Comments per commented post (``link_permalink``) and window.

    ``subreddit`` is the smallest non-null community among the comments, so the
    result does not depend on arrival order. With ``message_keys`` the input may
    hold copies of a message, removed on the way (see ``windowed_agg``).
    """
    mk = _keys(comments, message_keys)
    rows = comments.select(
        time_col, F.col("link_permalink").alias("permalink"), "subreddit_name_prefixed", *mk
    )
    out = windowed_agg(
        rows, time_col, ["permalink"], *window, count_name="comment_count",
        min_cols={"subreddit": "subreddit_name_prefixed"}, message_keys=mk, added=added,
    )
    return out.select("window_start", "window_end", "permalink", "subreddit", "comment_count", *(added or {}))


def active_user(
    messages: DataFrame, time_col: str = "ts", window=ACTIVE_USER_WINDOW, message_keys=None, added: Mapping[str, Column] | None = None
) -> DataFrame:
    """Posts plus comments per author and window; every author, null as one group."""
    mk = _keys(messages, message_keys)
    rows = messages.select(time_col, F.col("author").alias("username"), *mk)
    out = windowed_agg(
        rows, time_col, ["username"], *window, count_name="activity_count", message_keys=mk, added=added
    )
    return out.select("window_start", "window_end", "username", "activity_count", *(added or {}))


def rate(messages: DataFrame, time_col: str = "ts", window=RATE_WINDOW, message_keys=None, added: Mapping[str, Column] | None = None) -> DataFrame:
    """Messages per community and window: a plain count, not divided by time."""
    mk = _keys(messages, message_keys)
    rows = messages.select(time_col, F.col("subreddit_name_prefixed").alias("subreddit"), *mk)
    return windowed_agg(rows, time_col, ["subreddit"], *window, count_name="count", message_keys=mk, added=added)


def type_count(posts: DataFrame, time_col: str = "ts", window=TYPE_WINDOW, message_keys=None, added: Mapping[str, Column] | None = None) -> DataFrame:
    """Posts per content type and window."""
    mk = _keys(posts, message_keys)
    rows = posts.select(time_col, post_type().alias("type"), *mk)
    return windowed_agg(rows, time_col, ["type"], *window, count_name="count", message_keys=mk, added=added)


def word_frequency(
    texts: DataFrame,
    time_col: str = "ts",
    window: str = WORD_WINDOW,
    min_count: int = WORD_MIN_COUNT,
    text_col: str = "text",
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Word occurrences per tumbling window, keeping words seen more than ``min_count`` times.

    Tokens are exploded inside the scan stage and counted by a hash aggregate
    whose map-side step combines repeats before the shuffle, so frequent words
    never concentrate raw rows in one task.
    """
    words = texts.select(time_col, F.explode(tokens(text_col)).alias("word"))
    counts = windowed_agg(words, time_col, ["word"], window, count_name="count", added=added)
    return counts.where(F.col("count") > min_count)


def all_metrics(
    comments: DataFrame,
    posts: DataFrame,
    time_col: str = "ts",
    added: Callable[[str], Mapping[str, Column]] = lambda metric: {},
) -> dict[str, DataFrame]:
    """The six metrics from one decoded comment feed and one decoded post feed.

    ``comments`` needs link_permalink, subreddit_name_prefixed, author and body;
    ``posts`` needs subreddit_name_prefixed, author, title, selftext, post_hint,
    is_self and is_video. Built from the same two inputs, the six plans share
    their scans and de-duplication exchanges (Spark reuses identical exchanges). ``added``
    gives the further columns of each metric.
    """
    authors = comments.select(time_col, "author").unionByName(posts.select(time_col, "author"))
    texts = comments.select(time_col, F.col("body").alias("text")).unionByName(
        posts.select(time_col, F.concat_ws(" ", "title", "selftext").alias("text"))
    )
    return {
        "trending_post": trending_post(comments, time_col, added=added("trending_post")),
        "active_user": active_user(authors, time_col, added=added("active_user")),
        "comment_rate": rate(comments, time_col, added=added("comment_rate")),
        "post_rate": rate(posts, time_col, added=added("post_rate")),
        "type_count": type_count(posts, time_col, added=added("type_count")),
        "word_frequency": word_frequency(texts, time_col, added=added("word_frequency")),
    }
