"""Documents that contain passages of benchmark items, by DataFrame operations alone.

An item's windows are its runs of 13 consecutive words; a shorter item is one window. A
document contains a window only if it contains the window's rarest word, so only that word
is looked for (rarity by use in all documents). Where it stands, the window's place and
length must fit into the document, and then all words are compared.

The benchmark is taken in blocks of bounded size, and every block meets all documents; only
a block's windows are broadcast. Texts that are null or without words contain nothing, and
such items have no window. Repeated documents keep a row each; repeated items count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import read_documents

WINDOW_WORDS = 13
#: Words of benchmark items that one pass over the documents looks for, about.
BLOCK_WORDS = 200_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    """The text's words; only A to Z are lower-cased."""
    column = F.col(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(column) == F.char_length(column)
    lowered = F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, upper, upper.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id, window`` (array of words) of each item with words."""
    words = items.select(F.col("item_id").cast("string"), words_of().alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))
    starts = words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    return starts.select(
        "item_id", F.slice("words", F.col("start") + 1, F.lit(WINDOW_WORDS)).alias("window")
    ).distinct()


def _rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each window's ``word`` that documents use least, and its ``place`` in the window."""
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = placed.select("word").distinct()
    used = (
        documents.select(F.explode("words").alias("word"))
        .join(F.broadcast(vocabulary), "word")
        .groupBy("word")
        .count()
    )
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")
    return (
        placed.join(used, "word", "left")
        .groupBy("item_id", "window")
        .agg(F.min(rarity).alias("rarest"))
        .select("item_id", "window", "rarest.word", "rarest.place")
    )


def _occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``row, doc_id, n_words`` with ``start, length, item_id`` of each occurrence, or nulls."""
    anchors = [row.word for row in windows.select("word").distinct().collect()]  # of one block
    listed = ", ".join(f"'{word}'" for word in anchors) or "NULL"
    around = WINDOW_WORDS - 1
    spots = documents.select(
        "row",
        "doc_id",
        "words",
        F.expr(f"filter(transform(words, (w, i) -> IF(w IN ({listed}), i, NULL)), i -> i IS NOT NULL)").alias("spots"),
    )
    near = F.transform(
        "spots",
        lambda at: F.struct(
            at.alias("at"),
            F.element_at("words", at + 1).alias("word"),
            F.greatest(at - around, F.lit(0)).alias("from"),
            F.slice("words", F.greatest(at - around, F.lit(0)) + 1, F.lit(2 * around + 1)).alias("near"),
        ),
    )
    found = spots.select("row", "doc_id", F.size("words").alias("n_words"), F.explode_outer(near).alias("spot"))
    start, length = F.col("spot.at") - F.col("place"), F.size("window")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    equal = F.slice("spot.near", F.greatest(start - F.col("spot.from"), F.lit(0)) + 1, length) == F.col("window")
    return found.join(
        F.broadcast(windows), (F.col("spot.word") == F.col("word")) & fits & equal, "left"
    ).select("row", "doc_id", "n_words", start.alias("start"), length.alias("length"), "item_id")


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each ``doc_id, text`` row: ``n_words``, ``n_hit`` (words inside an occurrence) and ``items``."""
    documents = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words_of().alias("words")
    )
    size = items.select(F.sum(F.size(words_of()))).first()[0] or 0
    blocks = -(-size // BLOCK_WORDS) or 1
    parts = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(F.col("item_id").cast("string")), F.lit(blocks)) == block)
        parts.append(_occurrences(documents, _rarest_words(item_windows(part), documents).persist()))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    covered = F.aggregate(
        F.sort_array("runs"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda done, run: F.struct(
            (done["n"] + F.greatest(run["end"] - F.greatest(done["end"], run["start"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], run["end"]).alias("end"),
        ),
    )
    run = F.when(F.col("item_id").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    return (
        found.groupBy("row", "doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set(run).alias("runs"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
        .select("doc_id", "n_words", covered["n"].alias("n_hit"), "items")
    )


def is_contaminated() -> Column:
    """At least a twentieth of the words, and one at least, lie inside benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = find_contamination(
        read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
