"""Top-k rows per group, in two rounds so a large group never sorts in one task.

A window function partitioned by the group alone would send a whole group to
one task (a busy window holds every active author). First rank inside
``(group, bucket)``, where the bucket is a hash of the row's own key, and keep
``k`` per bucket; then rank those at most ``k * buckets`` survivors per group.
Both rounds give the exact top ``k`` under a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    bucket_key: Sequence[str],
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), with their rank."""
    group_cols = list(group_cols)
    bucket = F.pmod(F.xxhash64(*bucket_key), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_bucket", "_r")
