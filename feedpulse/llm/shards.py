"""Shards of equal row counts that keep linked rows together: balanced label propagation.

Rows are linked if they share a value of a group column. Every row starts in the shard that
its key hashes to. In each round, linked rows wish to move to the shard where most of their
neighbours are. As many may go as come back the other way or as the quota leaves room for.
A shard that turns many away counts as full, so that groups larger than a shard fill one
after the other.

Rows of one group whose keys share a hash value out of ``HOMES`` move as one cell. The rounds
therefore work on a table of cells, and no group, however large, ends up in one task.

At the end the rows of each shard are numbered, linked ones first. Those beyond the quota fill
the free places of other shards, so the numbers of rows differ by one at most.

Rows with the same key are rows of their own, a null group or key is a value like any other,
and an empty table stays empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import read_documents, stored

#: Hash values of keys. More of them split large groups more finely.
HOMES = 256
#: Cells are let through by hash value, in this order, until a shard's quota is reached.
TURNS = 256
#: Ranges in which the rows of a shard are numbered side by side.
BLOCKS = 4096
#: A shard that turns away more than this share of those who wish to enter is full.
FULL = 0.1


def chosen(values: list[int], at: Column) -> Column:
    """The entry of a short list at a position."""
    return F.get(F.lit([int(x) for x in values]).cast("array<long>"), at)


def admitted(wishes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to which turn rows may move between two shards, and how many then do.

    ``wishes[a, b, t]`` is the number of rows that wish to go from a to b at turn t, and
    ``room`` what each shard can take beyond the rows that leave it for where others come from.
    """
    flow = wishes.sum(axis=2)
    quota = np.minimum(flow, flow.T)
    more = flow - quota
    before = np.cumsum(more, axis=0) - more
    quota = quota + np.clip(np.maximum(room, 0) - before, 0, more)
    through = np.cumsum(wishes, axis=2) <= quota[:, :, None]
    return through.sum(axis=2), (wishes * through).sum(axis=2)


def gather_linked(cells: DataFrame, quotas: np.ndarray, rounds: int) -> DataFrame:
    """Move cells (``group``, ``home``, ``rows``, ``shard``) until no move is let through."""
    shards = range(len(quotas))
    full = np.zeros(len(quotas), bool)
    held = cells.groupBy("group", "shard").agg(F.sum("rows").alias("rows"))
    loads = {row.shard: row.rows for row in held.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    loads = np.array([loads.get(shard, 0) for shard in shards])
    for _ in range(rounds):
        held = cells.groupBy("group", "shard").agg(F.sum("rows").alias("rows"))
        held = held.select("group", "shard", F.struct("rows", F.xxhash64("group", "shard"), "shard").alias("rank"))
        offered = F.when(~chosen(full, F.col("shard")).cast("boolean"), F.col("rank"))
        best = held.groupBy("group").agg(F.max(offered).alias("best"))
        wishing = held.join(best, "group").where("rank < best").select("group", "shard", F.col("best.shard").alias("wish"))
        turn = F.pmod(F.xxhash64("group", "home"), F.lit(TURNS)).cast("int")
        marked = cells.join(wishing, ["group", "shard"], "left").withColumn("turn", turn)
        wishes = np.zeros((len(quotas), len(quotas), TURNS), np.int64)
        flows = marked.where("wish IS NOT NULL").groupBy("shard", "wish", "turn").agg(F.sum("rows").alias("rows"))
        for row in flows.collect():  # at most shards * shards * TURNS rows
            wishes[row.shard, row.wish, row.turn] = row.rows
        limits, moved = admitted(wishes, quotas - loads)
        if not moved.any() and (full | ~wishes.any(axis=(0, 2))).all():
            break
        limit = chosen(limits.reshape(-1), F.col("shard") * len(quotas) + F.col("wish"))
        shard = F.when(F.col("turn") < limit, F.col("wish")).otherwise(F.col("shard"))
        cells = stored(marked.select("group", "home", "rows", shard.alias("shard")))
        loads += moved.sum(axis=0) - moved.sum(axis=1)
        asked = wishes.sum(axis=(0, 2))
        full |= asked - moved.sum(axis=0) > FULL * asked
    return cells


def balanced_shards(rows: DataFrame, key: str, group: str, shards: int = 8, rounds: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot``, a number without gaps in each shard, to rows.

    Columns of these names are replaced. The rows are read several times, so they should
    come from a table and not hold long texts.
    """
    made = {"shard", "slot"}
    rows = rows.select([name for name in rows.columns if name.lower() not in made])
    names = rows.columns
    rows = rows.select(
        F.struct(*names).alias("row"),
        F.xxhash64(group).alias("group"),
        F.pmod(F.xxhash64(key), F.lit(HOMES)).cast("int").alias("home"),
        F.xxhash64(key).alias("key"),
    )
    cells = rows.groupBy("group", "home").agg(F.count("*").alias("rows"))
    in_group = F.sum("rows").over(Window.partitionBy("group"))  # at most HOMES cells
    start = (F.col("home") % shards).alias("shard")
    linked = stored(cells.withColumn("in_group", in_group).where("in_group > 1").select("group", "home", "rows", start))
    total = rows.count()
    quotas = np.array([(total + shards - 1 - shard) // shards for shard in range(shards)])
    moved = gather_linked(linked, quotas, rounds).select("group", "home", F.col("shard").alias("moved"))

    block = F.pmod(F.xxhash64("group", "home"), F.lit(BLOCKS)).cast("int")
    placed = rows.join(moved, ["group", "home"], "left").select(
        "row", "group", "key", F.coalesce("moved", start).alias("shard"), F.isnull("moved").alias("single"), block.alias("block")
    )
    part = ["shard", "single", "block"]
    counts = stored(placed.groupBy(part).agg(F.count("*").alias("rows")))  # at most shards * 2 * BLOCKS rows
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("single", "block")) - F.col("rows")
    order = F.row_number().over(Window.partitionBy(part).orderBy("group", "key"))
    at = placed.withColumn("order", order).join(F.broadcast(counts.select(*part, before.alias("before"))), part)
    at = at.select("row", "shard", (F.col("before") + F.col("order") - 1).alias("slot"))

    held = {row.shard: row.rows for row in counts.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    held = np.array([held.get(shard, 0) for shard in range(shards)])
    extra, free = np.maximum(held - quotas, 0), np.maximum(quotas - held, 0)
    over = F.col("slot") - chosen(quotas, F.col("shard"))
    nth = F.when(over >= 0, over + chosen(np.cumsum(extra) - extra, F.col("shard")))
    ends = F.lit([int(x) for x in np.cumsum(free)]).cast("array<long>")
    other = F.size(F.filter(ends, lambda end: end <= F.col("nth")))
    at = at.withColumn("nth", nth).withColumn("other", F.when(F.col("nth").isNotNull(), other))
    return at.select(
        "row.*",
        F.coalesce("other", "shard").cast("int").alias("shard"),
        F.coalesce(F.col("nth") + chosen(held - np.cumsum(free) + free, F.col("other")), "slot").alias("slot"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts; equal texts are linked."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, tables).select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return balanced_shards(stored(docs), "doc_id", "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
