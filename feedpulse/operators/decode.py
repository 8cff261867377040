"""Decode topic logs into typed comment and post rows, and sort out rejects.

A log row is ``(value, topic, partition, offset, timestamp)``. A *message* is a
distinct ``(topic, partition, offset)``; rows equal in those are whole-row
copies (a re-exported log overlaps), so they count once. A message re-sent under
a new offset is a new message.

A message is rejected with the first reason that applies:

* ``malformed``: the value is null or not exactly one JSON object;
* ``missing_field``: a required key is absent (a JSON null is present);
* ``null_text``: a text key (body; title, selftext) is not a JSON string.

Decoding is a narrow, per-row projection: it runs inside the scan's stage and
parses only the keys the caller asks for plus those the validity test needs.
De-duplication comes after the projection, so the shuffle it needs carries only
the projected columns and never the raw JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import jsonvalues as J
from feedpulse.schemas import (
    COMMENTS,
    FIELDS,
    MALFORMED,
    MISSING_FIELD,
    NULL_TEXT,
    POSTS,
    REQUIRED_KEYS,
    TEXT_KEYS,
)


def _unique(items: Sequence[str]) -> list[str]:
    seen: dict[str, None] = {}
    for i in items:
        seen.setdefault(i, None)
    return list(seen)


def decode_messages(
    log: DataFrame,
    topic: str,
    fields: Sequence[str] | None = None,
    *,
    keep_value: bool = False,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Decode every row of one topic's log (copies not yet removed).

    Returns ``topic, partition, offset, ts, reason`` and the requested attribute
    columns, typed as in :mod:`feedpulse.schemas`; ``reason`` is null for a valid
    message. String attributes keep JSON strings exactly and give numbers as their
    JSON text; objects, arrays and booleans give null. ``created_utc`` is a JSON
    number, flags a JSON boolean, else null. ``extra_keys`` are any other top-level
    keys, read as text like string attributes, in columns ``_key_<i>``.
    """
    types = dict(FIELDS[topic])
    fields = list(types) if fields is None else list(fields)
    unknown = [f for f in fields if f not in types]
    if unknown:
        raise ValueError(f"unknown {topic} fields: {unknown}")
    required, text_keys = REQUIRED_KEYS[topic], TEXT_KEYS[topic]
    extra_keys = list(extra_keys)
    keys = _unique(required + text_keys + fields + extra_keys)

    # The parse runs inside a generator over a one-element array: predicates on
    # its result (such as ``reason IS NULL``) cannot be pushed below a generator,
    # so Catalyst never inlines the parse into a filter and each message is
    # parsed exactly once.
    parsed = J.parse_object(F.col("value"), keys)
    base = log.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        "value",
        F.inline_outer(F.array(F.struct(parsed.alias("_parsed")))),
    )
    obj = F.get(F.col("_parsed"), 0)
    step = base.select(
        "partition",
        "offset",
        "ts",
        "value",
        J.is_single_object(F.col("value"), F.col("_parsed")).alias("_ok"),
        *[obj.getField(k).alias(f"_v_{i}") for i, k in enumerate(keys)],
    )
    step = step.select(
        "*", *[J.json_type(F.col(f"_v_{i}")).alias(f"_t_{i}") for i in range(len(keys))]
    )
    index = {k: i for i, k in enumerate(keys)}

    def v(k: str) -> Column:
        return F.col(f"_v_{index[k]}")

    def t(k: str) -> Column:
        return F.col(f"_t_{index[k]}")

    missing = _any([~J.is_present(v(k)) for k in required])
    bad_text = _any([~J.is_string(t(k)) for k in text_keys])
    reason = (
        F.when(~F.col("_ok"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(bad_text, F.lit(NULL_TEXT))
    )

    def typed(k: str) -> Column:
        kind = types[k]
        if kind == "string":
            return J.as_text(v(k), t(k), F.col("value"), k)
        if kind == "double":
            return J.as_double(v(k), t(k))
        return J.as_flag(v(k), t(k))

    out = [
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        "ts",
        reason.alias("reason"),
        *[typed(k).alias(k) for k in fields],
        *[J.as_text(v(k), t(k), F.col("value"), k).alias(f"_key_{i}") for i, k in enumerate(extra_keys)],
    ]
    if keep_value:
        out.append("value")
    return step.select(*out)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


MESSAGE_KEY = ["topic", "partition", "offset"]


def valid_rows(log: DataFrame, topic: str, fields: Sequence[str]) -> DataFrame:
    """Valid log rows of one topic, copies of a message not yet removed.

    Columns: ``topic, partition, offset, ts`` and ``fields``. For operators
    that remove copies themselves, inside a shuffle they need anyway.
    """
    decoded = decode_messages(log, topic, fields)
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_KEY, "ts", *fields)


def valid_messages(log: DataFrame, topic: str, fields: Sequence[str]) -> DataFrame:
    """Valid messages of one topic, one row per distinct (partition, offset).

    Columns: ``topic, partition, offset, ts`` and ``fields``. Copies of a log row
    are identical, so a ``distinct`` over the projection removes exactly them; it
    is a hash aggregate with a map-side partial step, shuffling only these columns.
    """
    return valid_rows(log, topic, fields).distinct()


def unsent(table: DataFrame) -> DataFrame:
    """``table`` as a side of a join that is shuffled, never broadcast.

    Catalyst takes a table made from decoded messages for a few hundred times smaller than
    it is, so that one with a row for each post or author would go through the driver.
    """
    return table.hint("merge")


def first_messages(comments: DataFrame, columns: list[str]) -> DataFrame:
    """``ts`` and ``columns`` of each comment's first message; one without a permalink is its own."""
    alone = F.when(F.isnull("permalink"), F.struct("partition", "offset"))
    sent = F.struct("ts", "partition", "offset")
    return comments.groupBy("permalink", alone).agg(F.min_by(F.struct("ts", *columns), sent).alias("first")).select("first.*")


def rejected_messages(log: DataFrame, topic: str) -> DataFrame:
    """Rejected messages of one topic: ``topic, partition, offset, reason, value``."""
    decoded = decode_messages(log, topic, fields=[], keep_value=True)
    return (
        decoded.where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason", "value")
        .distinct()
    )


def post_text(title: Column | str = "title", selftext: Column | str = "selftext") -> Column:
    """Text of a post: title, one space, self text."""
    return F.concat_ws(" ", title, selftext)


def feed_text(topic: str) -> Column:
    """Text of a valid message: the body of a comment, title and self text of a post."""
    return F.col("body") if topic == COMMENTS else post_text()


def text_fields(topic: str) -> list[str]:
    return ["body"] if topic == COMMENTS else ["title", "selftext"]


def activity(
    comment_log: DataFrame | None,
    post_log: DataFrame | None,
    columns: Sequence[str] = ("author",),
    *,
    with_text: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Valid comments and posts together, one row per distinct message.

    ``columns`` are attributes both feeds share (author, subreddit_name_prefixed,
    permalink, created_utc, over_18). With ``with_text`` a ``text`` column holds
    the comment body or the post's title and self text. Each feed is decoded and
    de-duplicated on its own, then the two are a bag union (no shuffle). With
    ``distinct=False`` copies stay, for operators that remove them later.
    """
    parts = []
    for topic, log in ((COMMENTS, comment_log), (POSTS, post_log)):
        if log is None:
            continue
        fields = list(columns) + (text_fields(topic) if with_text else [])
        pick = valid_messages if distinct else valid_rows
        feed = pick(log, topic, _unique(fields))
        cols = ["topic", "partition", "offset", "ts", *columns]
        if with_text:
            feed = feed.withColumn("text", feed_text(topic))
            cols.append("text")
        parts.append(feed.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
