"""Building blocks of the DuckDB reference SQL that the test suite compares queries with.

The reference queries read the same Parquet tables, registered as views under
their table names, and restate each result declaratively in DuckDB's dialect:
a message is valid when ``json_valid`` accepts it as one object that holds the
required keys with string text keys. They are test oracles, independent of the
Spark code path.
"""

from __future__ import annotations

from feedpulse.schemas import COMMENTS, FIELDS, REQUIRED_KEYS, TEXT_KEYS

_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def typed_sql(key: str, kind: str) -> str:
    path = f"'$.{key}'"
    t = f"json_type(value, {path})"
    # every JSON function is guarded: DuckDB may evaluate it before the validity filter
    guard = "CASE WHEN NOT is_object THEN NULL"
    if kind == "string":
        return (
            f"{guard} WHEN {t} = 'VARCHAR' OR {t} IN {_NUMBER} "
            f"THEN json_extract_string(value, {path}) END AS {key}"
        )
    if kind == "double":
        return f"{guard} WHEN {t} IN {_NUMBER} THEN CAST(json_extract(value, {path}) AS DOUBLE) END AS {key}"
    return f"{guard} WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(value, {path}) AS BOOLEAN) END AS {key}"


def messages_cte(topic: str, table: str) -> str:
    """``<topic>_msgs``: distinct log rows with an ``is_object`` test; ``ts`` is naive UTC."""
    return f"""{topic}_msgs AS (
  SELECT DISTINCT '{topic}' AS topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value,
    coalesce(CASE WHEN try(json_valid(value)) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM {table}
)"""


def reason_sql(topic: str) -> str:
    """First reject reason of a ``<topic>_msgs`` row, NULL when valid."""
    missing = " OR ".join(f"NOT json_exists(value, '$.{k}')" for k in REQUIRED_KEYS[topic])
    bad_text = " OR ".join(
        f"coalesce(json_type(value, '$.{k}'), '') <> 'VARCHAR'" for k in TEXT_KEYS[topic]
    )
    return (
        "CASE WHEN NOT is_object THEN 'malformed' "
        f"WHEN {missing} THEN 'missing_field' "
        f"WHEN {bad_text} THEN 'null_text' END"
    )


def valid_cte(topic: str, table: str) -> str:
    """``<topic>_msgs`` and ``valid_<topic>``: decoded valid messages."""
    cols = ",\n    ".join(typed_sql(k, kind) for k, kind in FIELDS[topic])
    return f"""{messages_cte(topic, table)},
valid_{topic} AS (
  SELECT topic, "partition", "offset", ts,
    {cols}
  FROM {topic}_msgs
  WHERE ({reason_sql(topic)}) IS NULL
)"""


VALID_COMMENTS = valid_cte(COMMENTS, "comment_log")
VALID_POSTS = valid_cte("posts", "post_log")
VALID_BOTH = f"""{VALID_COMMENTS},
{VALID_POSTS},
activity AS (
  SELECT topic, "partition", "offset", ts, author, subreddit_name_prefixed, over_18, created_utc,
         permalink, body AS text
  FROM valid_comments
  UNION ALL
  SELECT topic, "partition", "offset", ts, author, subreddit_name_prefixed, over_18, created_utc,
         permalink, title || ' ' || selftext AS text
  FROM valid_posts
)"""

# Content type of a decoded post row.
POST_TYPE_SQL = """CASE WHEN post_hint IN ('hosted:video', 'rich:video') THEN 'video'
            WHEN post_hint IS NOT NULL THEN post_hint
            WHEN is_self THEN 'self' WHEN is_video THEN 'video' ELSE 'unknown' END"""


def sliding(source: str, key_sql: str, length_s: int, slide_s: int) -> str:
    """Rows of ``source`` copied into each window [start, start+length) holding them.

    Produces ``window_start_us``, ``window_end_us`` and ``key`` per row and window.
    """
    n = length_s // slide_s
    s_us, l_us = slide_s * 1_000_000, length_s * 1_000_000
    return f"""(
  SELECT (us - us % {s_us}) - j * {s_us} AS window_start_us,
         (us - us % {s_us}) - j * {s_us} + {l_us} AS window_end_us, *
  FROM (SELECT epoch_us(ts) AS us, {key_sql} AS key, * FROM {source}) s,
       (SELECT unnest(range(0, {n})) AS j) r
)"""


# Lower-cased tokens with Unicode final sigma applied: DuckDB's lower() maps every
# capital sigma to the medial form, so a capital sigma that ends a letter run is
# turned into the final form first.
def words_sql(text: str) -> str:
    return (
        "unnest(list_filter(regexp_split_to_array(lower(regexp_replace("
        f"{text}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g')), '[ \\t\\n\\x0B\\f\\r]+'), "
        "lambda w: w <> '' AND w NOT IN ('are', 'is', 'i', 'can', 'he', 'she', 'has')))"
    )


def metric_sql(
    name: str, comments: str = "valid_comments", posts: str = "valid_posts", both: str = "activity"
) -> str:
    """SELECT of one of the six metrics over decoded comment, post and combined sources."""
    head = (
        "SELECT make_timestamp(window_start_us) AS window_start, "
        "make_timestamp(window_end_us) AS window_end, "
    )
    if name == "trending_post":
        return head + f"""link_permalink AS permalink, min(subreddit_name_prefixed) AS subreddit,
       count(*) AS comment_count
FROM {sliding(comments, 'link_permalink', 1800, 30)}
GROUP BY ALL"""
    if name == "active_user":
        return head + f"""author AS username, count(*) AS activity_count
FROM {sliding(both, 'author', 1800, 10)}
GROUP BY ALL"""
    if name in ("comment_rate", "post_rate"):
        src = comments if name == "comment_rate" else posts
        return head + f"""subreddit_name_prefixed AS subreddit, count(*) AS count
FROM {sliding(src, 'subreddit_name_prefixed', 60, 30)}
GROUP BY ALL"""
    if name == "type_count":
        return head + f"""key AS type, count(*) AS count
FROM {sliding(posts, POST_TYPE_SQL, 60, 10)}
GROUP BY ALL"""
    if name == "word_frequency":
        return head + f"""word, count(*) AS count
FROM {sliding(f"(SELECT ts, {words_sql('text')} AS word FROM {both})", 'word', 10, 10)}
GROUP BY ALL
HAVING count(*) > 5"""
    raise ValueError(name)


# Tag columns and field of each metric, tags in key order.
METRIC_TAGS = {
    "trending_post": (["permalink", "subreddit"], "comment_count"),
    "active_user": (["username"], "activity_count"),
    "comment_rate": (["subreddit"], "count"),
    "post_rate": (["subreddit"], "count"),
    "type_count": (["type"], "count"),
    "word_frequency": (["word"], "count"),
}


def tags_sql(tags: list[str]) -> str:
    entries = ", ".join(f"{{'key': '{t}', 'value': {t}}}" for t in tags)
    return (
        f"map_from_entries(list_filter([{entries}], "
        "lambda e: e.value IS NOT NULL AND e.value <> ''))"
    )


def long_points_sql(name: str, rows_sql: str) -> str:
    """Long points (measurement, tags, field, value, time_ns) of one metric's rows."""
    tags, field = METRIC_TAGS[name]
    return f"""SELECT '{name}' AS measurement, {tags_sql(tags)} AS tags, '{field}' AS field,
       {field}::BIGINT AS value, epoch_us(window_end) * 1000 AS time_ns
FROM ({rows_sql})"""


def line_sql(name: str, rows_sql: str) -> str:
    """Line protocol of one metric's rows (tags in key order, null and empty left out)."""
    tags, field = METRIC_TAGS[name]
    esc = "regexp_replace({}, '([,= ])', '\\\\\\1', 'g')"
    parts = " || ".join(
        f"CASE WHEN {t} IS NULL OR {t} = '' THEN '' ELSE ',{t}=' || {esc.format(t)} END" for t in tags
    )
    return f"""SELECT '{name}' || {parts} || ' {field}=' || {field} || 'i ' || (epoch_us(window_end) * 1000) AS line
FROM ({rows_sql})"""


METRICS = list(METRIC_TAGS)
