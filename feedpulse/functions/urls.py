"""Column expressions that take URLs apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(url: Column | str) -> Column:
    """The URL without scheme and host."""
    return F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
