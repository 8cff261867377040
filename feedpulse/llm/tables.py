"""Reading tables, adding columns made in Arrow batches, and tables in the shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Whether Spark deletes the shuffle files of a query when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bound what a task holds at once."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)
        pa.default_memory_pool().release_unused()


def map_rows(
    rows: DataFrame,
    make: Callable[[pa.RecordBatch], Iterator[list]],
    added: str,
    reads: list[str],
    keeps_read: bool = False,
    done: Callable[[], None] | None = None,
) -> DataFrame:
    """Add the columns ``added`` (a schema as text) that ``make`` yields for each Arrow batch.

    Columns in ``reads`` are dropped unless ``keeps_read``; columns named like an added one
    are replaced. ``done`` is called at the end of each partition.
    """
    new = StructType.fromDDL(added)
    gone = {name.lower() for name in new.names}
    if not keeps_read:
        gone |= {name.lower() for name in reads}
    kept = [field for field in rows.schema if field.name.lower() not in gone]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in make(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in names] + columns, names + new.names
                )
            pa.default_memory_pool().release_unused()
        if done:
            done()

    return rows.mapInArrow(run, StructType(kept + new.fields))


def smallest_hashed(docs: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows with the smallest hashed ``doc_id``: a sample that stays the same.

    Numbers are chosen first, so no text is sorted.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").limit(count)


def join_uneven(rows: DataFrame, table: DataFrame, key: str, heavy: str, spread: str, parts: int = 64) -> DataFrame:
    """Join rows with a table of one row a key, where a few keys may hold many of the rows.

    ``heavy`` is a flag of the table. It must be true for a bounded number of keys only, since
    these are broadcast. Their rows are spread over ``parts`` tasks by the column ``spread``.
    """
    often = table.where(heavy).select(key, F.lit(parts).alias("_parts"))
    part = F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(often), key, "left").withColumn("_part", part).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0), F.when(F.col(heavy), parts - 1).otherwise(0)))
    return dealt.join(table.withColumn("_part", copies).drop(heavy), [key, "_part"]).drop("_part")


def shared_folder(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``, which driver and executors share.

    Only where neither that setting nor a checkpoint folder is set does it lie in a
    temporary folder of this machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="feedpulse-")
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back: later steps start from there.

    What was shuffled for them is deleted at once, so a chain of steps takes the disk of its
    largest one, not of all.
    """
    path = shared_folder(rows.sparkSession)
    conf = rows.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES, "false")
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEAN_SHUFFLES, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
