"""Raw archive of both topics: each message exactly once, safe to re-run and restart.

Every micro-batch is merged into a Parquet table partitioned by ``topic`` and
``hour`` (of the log timestamp): rows already archived under the same
``(topic, partition, offset)`` are removed with an anti-join that reads only the
partitions the batch touches, and the rest is appended. The merge makes replays
harmless, so a batch retried after a failure, a restart from the checkpoint, or
a second run over the same input adds nothing; the checkpoint makes a restart
resume where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators.windows import floor_time
from feedpulse.schemas import LOG_SCHEMA
from feedpulse.streaming.checkpoints import checkpoint_for, path_exists
from feedpulse.streaming.replacing import finish_replacing

ARCHIVE_KEY = ["topic", "partition", "offset"]
ARCHIVE_PARTS = ["topic", "hour"]
HOUR_US = 3_600_000_000


def archive_rows(log: DataFrame) -> DataFrame:
    """Log rows in archive layout: ``topic, partition, offset, timestamp, value, hour``."""
    return log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        F.date_format(floor_time(F.col("timestamp"), HOUR_US), "yyyy-MM-dd'T'HH").alias("hour"),
    )


def merge_into_archive(batch: DataFrame, path: str) -> None:
    """Append the batch's messages that the archive does not hold yet."""
    spark = batch.sparkSession
    rows = archive_rows(batch).dropDuplicates(ARCHIVE_KEY)
    if path_exists(spark, path):
        finish_replacing(spark, path, _archive_schema(), ARCHIVE_PARTS)
        hours = [row.hour for row in rows.select("hour").distinct().collect()]
        existing = read_archive(spark, path).where(F.col("hour").isin(hours))
        rows = rows.join(existing.select(*ARCHIVE_KEY, "hour"), [*ARCHIVE_KEY, "hour"], "left_anti")
    rows.write.mode("append").partitionBy(*ARCHIVE_PARTS).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_archive_schema()).parquet(path)


def _archive_schema() -> T.StructType:
    return T.StructType(LOG_SCHEMA.fields + [T.StructField("hour", T.StringType())])


def start_archive(
    spark: SparkSession,
    logs: list[DataFrame],
    path: str,
    *,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Archive one or more log streams (the topics' logs) into ``path``."""
    stream = logs[0]
    for other in logs[1:]:
        stream = stream.unionByName(other)
    return (
        stream.writeStream.foreachBatch(lambda df, _id: merge_into_archive(df, path))
        .option("checkpointLocation", checkpoint or checkpoint_for(spark, "archive", "topics"))
        .queryName("archive_topics")
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )
