"""Honour deletions in the stored archive: clear every version of comments that are gone.

    python -m feedpulse.streaming.purging /data/archive

A comment is gone when its latest version was deleted or removed. All its messages lose their
value then, older versions with the original text included; their positions stay, so no
message is lost. Only partitions that hold such a value are written anew, safely against
crashes, and no copy of a cleared value stays behind. Stop the job that writes the archive
meanwhile: messages it adds to a partition that is being replaced would be lost.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import jsonvalues as J
from feedpulse.plans.history import HIDDEN_BODIES
from feedpulse.sources.tables import COMMENT_ARCHIVE, read_log, table_path
from feedpulse.streaming.archive import ARCHIVE_PARTS, merge_into_archive, read_archive
from feedpulse.streaming.checkpoints import checkpoint_root
from feedpulse.streaming.replacing import finish_replacing, replace_partitions

TEXTS = ["permalink", "body"]


def with_texts(log: DataFrame) -> DataFrame:
    """Log rows with permalink and body where the value is one object that holds them as strings."""
    # inside a generator the parse is not repeated for each use of its result
    parsed = F.inline_outer(F.array(F.struct(J.parse_object("value", TEXTS).alias("_parsed"))))
    rows = log.select("*", parsed)
    whole = J.is_single_object("value", F.col("_parsed"))
    values = {name: F.get("_parsed", 0)[name] for name in TEXTS}
    texts = {name: F.when(whole & J.is_string(J.json_type(v)), F.variant_get(v, "$", "string")) for name, v in values.items()}
    return rows.withColumns(texts).drop("_parsed")


def gone_comments(messages: DataFrame) -> DataFrame:
    """Permalinks of comments whose latest message with a body shows none any more."""
    latest = F.max_by("body", F.struct("timestamp", "partition", "offset")).alias("body")
    versions = messages.where("permalink IS NOT NULL AND body IS NOT NULL").groupBy("permalink").agg(latest)
    return versions.where(F.col("body").isin(*HIDDEN_BODIES)).select("permalink")


def purge_archive(spark: SparkSession, path: str) -> None:
    """Clear the gone comments of the archive at ``path``; again, it changes nothing."""
    archive = read_archive(spark, path)
    finish_replacing(spark, path, archive.schema, ARCHIVE_PARTS)
    messages = with_texts(read_archive(spark, path))
    marked = messages.join(gone_comments(messages).withColumn("gone", F.lit(True)), "permalink", "left")
    parts = marked.where("gone").select(*ARCHIVE_PARTS).distinct()
    value = F.when(F.isnull("gone"), F.col("value")).alias("value")
    cleared = marked.join(F.broadcast(parts), ARCHIVE_PARTS, "left_semi")  # at most one row a topic and hour
    replace_partitions(
        cleared.select(*[value if name == "value" else name for name in archive.columns]), path, ARCHIVE_PARTS
    )


def purge_deleted_comments(spark: SparkSession, root: str) -> DataFrame:
    """What an archive of the stored comments holds after gone comments have been cleared."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    merge_into_archive(read_log(spark, table_path(root, COMMENT_ARCHIVE)), path)
    purge_archive(spark, path)
    return read_archive(spark, path).select("topic", "partition", "offset", "timestamp", "value")


PURGE_DELETED_COMMENTS_SQL = """WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value,
    coalesce(CASE WHEN try(json_valid(value)) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM comment_archive
),
texts AS (
  SELECT *,
    CASE WHEN is_object AND json_type(value, '$.permalink') = 'VARCHAR' THEN json_extract_string(value, '$.permalink') END AS permalink,
    CASE WHEN is_object AND json_type(value, '$.body') = 'VARCHAR' THEN json_extract_string(value, '$.body') END AS body
  FROM msgs
),
gone AS (
  SELECT permalink FROM (
    SELECT permalink, body FROM texts WHERE permalink IS NOT NULL AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
  ) WHERE body IN ('[deleted]', '[removed]')
)
SELECT topic, "partition", "offset", "timestamp", CASE WHEN gone.permalink IS NULL THEN value END AS value
FROM texts LEFT JOIN gone USING (permalink)"""


if __name__ == "__main__":
    purge_archive(
        SparkSession.builder.appName("feedpulse-purge").config("spark.sql.session.timeZone", "UTC").getOrCreate(), sys.argv[1]
    )
