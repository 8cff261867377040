"""Metric rows to time-series points, and points to line protocol.

A point is ``measurement, tags, fields, time_ns``: ``tags`` is a
``MAP<STRING, STRING>`` that leaves out null and empty values, ``fields`` a
struct of typed values and ``time_ns`` nanoseconds since the epoch. The long
form used by the metric job has one field per row: ``field`` and ``value``.

Everything here is a projection: no shuffle, all inside whole-stage code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measurement, tag columns (tag key -> column) and field column of each metric.
METRIC_POINTS: dict[str, tuple[dict[str, str], str]] = {
    "trending_post": ({"permalink": "permalink", "subreddit": "subreddit"}, "comment_count"),
    "active_user": ({"username": "username"}, "activity_count"),
    "comment_rate": ({"subreddit": "subreddit"}, "count"),
    "post_rate": ({"subreddit": "subreddit"}, "count"),
    "type_count": ({"type": "type"}, "count"),
    "word_frequency": ({"word": "word"}, "count"),
}

PRECISION_DIVISORS = {"ns": 1, "us": 1_000, "ms": 1_000_000, "s": 1_000_000_000}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _present(v: Column) -> Column:
    return v.isNotNull() & (v != F.lit(""))


def tag_map(tags: Mapping[str, Column | str]) -> Column:
    """``MAP<STRING, STRING>`` of tag key to value, without null or empty values.

    Up to two tags the map is picked with plain conditions (compiled code);
    more tags go through a filter over the entries.
    """
    empty = F.create_map().cast("map<string,string>")
    if not tags:
        return empty
    items = [(k, _c(c).cast("string")) for k, c in tags.items()]
    if len(items) == 1:
        (k, v), = items
        return F.when(_present(v), F.create_map(F.lit(k), v)).otherwise(empty)
    if len(items) == 2:
        (k1, v1), (k2, v2) = items
        return (
            F.when(_present(v1) & _present(v2), F.create_map(F.lit(k1), v1, F.lit(k2), v2))
            .when(_present(v1), F.create_map(F.lit(k1), v1))
            .when(_present(v2), F.create_map(F.lit(k2), v2))
            .otherwise(empty)
        )
    entries = F.array(
        *[F.struct(F.lit(k).alias("key"), _c(c).cast("string").alias("value")) for k, c in tags.items()]
    )
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != F.lit("")))
    return F.map_from_entries(kept)


def time_ns(ts: Column | str) -> Column:
    """Nanoseconds since the epoch of a timestamp."""
    return F.unix_micros(_c(ts)) * F.lit(1000)


def to_points(
    df: DataFrame,
    measurement: str,
    tags: Mapping[str, Column | str],
    fields: Sequence[str] | Mapping[str, Column | str],
    time_col: Column | str,
) -> DataFrame:
    """Wide points: ``measurement, tags, fields STRUCT<...>, time_ns``.

    ``fields`` are column names, or field name -> column; values and types stay
    as they are, nulls included. Any earlier timestamp is replaced by ``time_col``.
    """
    if not isinstance(fields, Mapping):
        fields = {f: f for f in fields}
    return df.select(
        F.lit(measurement).alias("measurement"),
        tag_map(tags).alias("tags"),
        F.struct(*[_c(c).alias(name) for name, c in fields.items()]).alias("fields"),
        time_ns(time_col).alias("time_ns"),
    )


def metric_points(metric: str, rows: DataFrame, time_col: str = "window_end") -> DataFrame:
    """Wide points of one metric's rows, timed by the window end."""
    tags, field = METRIC_POINTS[metric]
    return to_points(rows, metric, tags, [field], time_col)


def metric_tags(metric: str) -> dict[str, Column]:
    """The tags of one metric's rows, as a column that can be added to its windows."""
    return {"tags": tag_map(METRIC_POINTS[metric][0])}


def metric_point_rows(metric: str, rows: DataFrame, time_col: str = "window_end") -> DataFrame:
    """Long points of one metric: ``measurement, tags, field, value, time_ns``.

    Rows may bring their ``tags`` along (see :func:`metric_tags`).
    """
    tags, field = METRIC_POINTS[metric]
    return rows.select(
        F.lit(metric).alias("measurement"),
        F.col("tags") if "tags" in rows.columns else tag_map(tags).alias("tags"),
        F.lit(field).alias("field"),
        F.col(field).cast("bigint").alias("value"),
        time_ns(time_col).alias("time_ns"),
    )


def rename_points(points: DataFrame, source: str, new_name: str) -> DataFrame:
    """Points of measurement ``source`` under the name ``new_name``; others are dropped."""
    return points.where(F.col("measurement") == F.lit(source)).withColumn(
        "measurement", F.lit(new_name)
    )


def scalar_points(values: DataFrame, value_col: str, time_col: str, measurement: str = "m") -> DataFrame:
    """Tagless points with one field named ``value``, and their line protocol."""
    out = values.select(
        F.lit(measurement).alias("measurement"),
        tag_map({}).alias("tags"),
        F.col(value_col).alias("value"),
        time_ns(time_col).alias("time_ns"),
    )
    return out.withColumn(
        "line",
        F.concat(
            escape_measurement(F.col("measurement")),
            F.lit(" value="),
            field_value_text(F.col("value"), values.schema[value_col].dataType.simpleString()),
            F.lit(" "),
            F.col("time_ns").cast("string"),
        ),
    )


# --- line protocol -----------------------------------------------------------


def _escape(c: Column, chars: str) -> Column:
    # literal replacements (no regular expression); the backslash itself is not
    # escaped, so replacing one character after another is exact
    for ch in chars:
        c = F.replace(c, F.lit(ch), F.lit("\\" + ch))
    return c


def escape_measurement(c: Column) -> Column:
    """Backslash before commas and spaces."""
    return _escape(c, ", ")


def escape_tag(c: Column) -> Column:
    """Backslash before commas, equals signs and spaces (tag keys and values)."""
    return _escape(c, ",= ")


def field_value_text(c: Column, type_name: str) -> Column:
    """A field value as line protocol writes it: integers with 'i', doubles as
    decimal text, booleans as true/false, strings quoted with escapes."""
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return F.concat(c.cast("string"), F.lit("i"))
    if type_name in ("double", "float") or type_name.startswith("decimal"):
        return c.cast("double").cast("string")
    if type_name == "boolean":
        return F.when(c, F.lit("true")).otherwise(F.lit("false"))
    return F.concat(F.lit('"'), F.regexp_replace(c.cast("string"), r'(["\\])', r"\\$1"), F.lit('"'))


def encode_lines(points: DataFrame, precision: str = "ns") -> DataFrame:
    """Line protocol of long points, one ``line`` per point.

    Tags are written in code-point order of their keys; the time is ``time_ns``
    divided by the precision's unit and rounded down.
    """
    divisor = PRECISION_DIVISORS[precision]
    sorted_tags = F.array_sort(F.map_entries(F.col("tags")))
    tag_text = F.array_join(
        F.transform(
            sorted_tags,
            lambda e: F.concat(F.lit(","), escape_tag(e["key"]), F.lit("="), escape_tag(e["value"])),
        ),
        "",
    )
    # exact floor division on longs (a double would lose nanoseconds)
    stamp = F.expr(f"(time_ns - pmod(time_ns, {divisor})) div {divisor}")
    return points.select(
        F.concat(
            escape_measurement(F.col("measurement")),
            tag_text,
            F.lit(" "),
            escape_tag(F.col("field")),
            F.lit("="),
            F.col("value").cast("string"),
            F.lit("i "),
            stamp.cast("string"),
        ).alias("line")
    )


def line_start(metric: str) -> dict[str, Column]:
    """The line protocol of one metric's rows up to the time, to be added to its windows.

    The tag keys are known when the plan is built, so they are written in key
    order by plain string expressions, without building and sorting a map.
    """
    tags, field = METRIC_POINTS[metric]
    parts = [F.lit(metric.replace(",", "\\,").replace(" ", "\\ "))]
    for key in sorted(tags):
        v = F.col(tags[key]).cast("string")
        parts.append(
            F.when(_present(v), F.concat(F.lit("," + key + "="), escape_tag(v))).otherwise(F.lit(""))
        )
    return {"line_start": F.concat(*parts, F.lit(f" {field}="), F.col(field).cast("string"), F.lit("i "))}


def metric_lines(metric: str, rows: DataFrame, precision: str = "ns", time_col: str = "window_end") -> DataFrame:
    """Line protocol straight from one metric's rows (same text as :func:`encode_lines`).

    Rows may bring their ``line_start`` along.
    """
    start = F.col("line_start") if "line_start" in rows.columns else line_start(metric)["line_start"]
    divisor = PRECISION_DIVISORS[precision]
    ns = F.unix_micros(time_col) * F.lit(1000)
    stamp = F.call_function("div", ns - F.pmod(ns, F.lit(divisor)), F.lit(divisor))
    return rows.select(F.concat(start, stamp.cast("bigint").cast("string")).alias("line"))
