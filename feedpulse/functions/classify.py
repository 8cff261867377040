"""Content type of a post, from its hint and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hints that name a video player; both become the type 'video'.
VIDEO_HINTS = ("hosted:video", "rich:video")


def normalize_hint(hint: Column) -> Column:
    """'hosted:video' and 'rich:video' (exactly) become 'video'; other hints stay."""
    return F.when(hint.isin(*VIDEO_HINTS), F.lit("video")).otherwise(hint)


def post_type(
    hint: Column | str = "post_hint",
    is_self: Column | str = "is_self",
    is_video: Column | str = "is_video",
) -> Column:
    """First match wins: the hint if any, 'self', 'video', else 'unknown'.

    Inputs are decoded attributes: the hint is text (a JSON string or number) or
    null, the flags are JSON booleans or null; only a true flag counts.
    """
    hint, is_self, is_video = (F.col(c) if isinstance(c, str) else c for c in (hint, is_self, is_video))
    fallback = (
        F.when(F.coalesce(is_self, F.lit(False)), F.lit("self"))
        .when(F.coalesce(is_video, F.lit(False)), F.lit("video"))
        .otherwise(F.lit("unknown"))
    )
    return F.coalesce(normalize_hint(hint), fallback)
