"""Field lists and schemas of the two feeds.

A feed message is one JSON object. Producers ship only the attributes an item
has, so every key may be absent; the decoder turns each message into typed,
nullable columns in the order below.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENTS = "comments"
POSTS = "posts"
TOPICS = (COMMENTS, POSTS)

# The nine published comment attributes and their column types.
COMMENT_FIELDS: list[tuple[str, str]] = [
    ("body_html", "string"),
    ("body", "string"),
    ("subreddit_name_prefixed", "string"),
    ("permalink", "string"),
    ("link_permalink", "string"),
    ("link_author", "string"),
    ("created_utc", "double"),
    ("author", "string"),
    ("over_18", "boolean"),
]

# The 23 published post attributes and their column types.
POST_FIELDS: list[tuple[str, str]] = [
    ("title", "string"),
    ("selftext", "string"),
    ("selftext_html", "string"),
    ("subreddit_name_prefixed", "string"),
    ("permalink", "string"),
    ("url", "string"),
    ("created_utc", "double"),
    ("author", "string"),
    ("is_crosspostable", "boolean"),
    ("is_meta", "boolean"),
    ("is_original_content", "boolean"),
    ("is_reddit_media_domain", "boolean"),
    ("is_robot_indexable", "boolean"),
    ("is_self", "boolean"),
    ("is_video", "boolean"),
    ("over_18", "boolean"),
    ("link_flair_text", "string"),
    ("domain", "string"),
    ("category", "string"),
    ("author_flair_text", "string"),
    ("crosspost_parent", "string"),
    ("post_hint", "string"),
    ("parent_whitelist_status", "string"),
]

FIELDS: dict[str, list[tuple[str, str]]] = {COMMENTS: COMMENT_FIELDS, POSTS: POST_FIELDS}

# Keys a message must hold to be a valid comment or post.
REQUIRED_KEYS: dict[str, list[str]] = {
    COMMENTS: ["body", "author", "subreddit_name_prefixed", "link_permalink"],
    POSTS: ["title", "selftext", "author", "subreddit_name_prefixed"],
}

# Keys whose value must be a JSON string (the text that is tokenized).
TEXT_KEYS: dict[str, list[str]] = {
    COMMENTS: ["body"],
    POSTS: ["title", "selftext"],
}

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NULL_TEXT = "null_text"
REJECT_REASONS = (MALFORMED, MISSING_FIELD, NULL_TEXT)

# A topic log row as a broker export or a Kafka source delivers it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
    ]
)

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


# Attributes of a polled item that are not published.
_UNPUBLISHED = {
    COMMENTS: {"score": T.LongType(), "stickied": T.BooleanType(), "distinguished": T.StringType(),
               "edited": T.DoubleType(), "retrieved_at": T.TimestampType()},
    POSTS: {"score": T.LongType(), "stickied": T.BooleanType(), "distinguished": T.StringType(),
            "edited": T.DoubleType(), "num_comments": T.LongType(), "upvote_ratio": T.DoubleType(),
            "retrieved_at": T.TimestampType()},
}


def item_schema(topic: str) -> T.StructType:
    """Schema of a topic's polled items; the author is an object with a name."""
    kinds = {"id": T.StringType(), "name": T.StringType()}
    kinds |= {name: _SPARK_TYPES[kind] for name, kind in FIELDS[topic]} | _UNPUBLISHED[topic]
    kinds["author"] = T.StructType().add("name", T.StringType())
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def feed_schema(topic: str) -> T.StructType:
    """Schema of decoded messages of one topic: position, arrival time, attributes."""
    return T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ts", T.TimestampType()),
        ]
        + [T.StructField(name, _SPARK_TYPES[kind]) for name, kind in FIELDS[topic]]
    )


def field_type(topic: str, name: str) -> str:
    return dict(FIELDS[topic])[name]
