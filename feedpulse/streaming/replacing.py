"""Replace partitions of a stored table so that a crash at any step loses no row.

Spark replaces partitions one by one: it deletes a folder, then moves the new one into its
place. A crash in between would lose what was there. The new partitions are therefore first
written to a table beside the stored one, ``<path>-pending``. Once that is complete they are
copied over, and the pending table is emptied. If the copying is cut off, the next call of
:func:`finish_replacing` repeats it; if the first step is cut off, nothing has changed.
Queries that read the table while it is being replaced may miss partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedpulse.streaming.checkpoints import path_exists


def overwrite_partitions(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write rows in place of the partitions they belong to; other partitions stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def replace_partitions(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """As :func:`overwrite_partitions`, but safe against crashes; rows may come from the table."""
    rows.write.mode("overwrite").partitionBy(*keys).parquet(_pending(path))
    finish_replacing(rows.sparkSession, path, rows.schema, keys)


def finish_replacing(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> None:
    """Complete a replacement that was cut off; without one, nothing happens."""
    pending = _pending(path)
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        return
    overwrite_partitions(spark.read.schema(schema).parquet(pending), path, keys)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(pending)


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}-pending"
