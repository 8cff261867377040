"""Token ids as compact files: canonical Huffman codes in blocks that decode on their own.

Code lengths follow from the counts of all ids and never pass 16 bits. A block holds the
ids of neighbouring documents as one run of bits, plus the bit offset of every 256th id
(a checkpoint), so a reader can start anywhere and decodes all stretches side by side with
one table of 65,536 entries. Blocks are rows of Parquet files; Spark's writers commit them
whole or not at all, whatever executors are lost. Files, blocks and documents follow the
ascending document number; rows without a number come first.

Null or empty texts keep only the end id. Repeated document numbers each keep their row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.bytepairs import encode_texts, read_tokenizer
from feedpulse.llm.tables import read_documents, shared_folder, slices, stored

LONGEST_CODE = 16
STRETCH = 256
BLOCK_IDS = 1 << 16
#: Blocks that are decoded side by side, unless they hold more ids than ``AT_ONCE``.
BLOCKS_AT_ONCE, AT_ONCE = 16, 1 << 21
BLOCKS = "part int, block int, before long, docs array<long>, sizes array<long>, checkpoints array<long>, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Best code length of each id with none above ``longest`` (package-merge); 0 if unused."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(longest):
        items = np.concatenate([leaves, packages])
        ranked = np.argsort(items, kind="stable")
        levels.append(ranked < len(leaves))
        pairs = items[ranked][: len(items) // 2 * 2]
        packages = pairs[::2] + pairs[1::2]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Codes:
    """Canonical codes of the given lengths: shorter first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.lexsort((ids, lengths[ids]))]
        span = np.int64(1) << (LONGEST_CODE - self.lengths[ids])
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[ids] = first  # left-aligned to 16 bits
        self.table = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.table[: span.sum()] = np.repeat(ids, span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and where each stretch of 256 begins."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        wide = self.codes[ids] << (LONGEST_CODE - (starts & 15))
        unit, count = starts >> 4, int(ends[-1] >> 4) + 2 if len(ids) else 0
        bits = np.bincount(unit, wide >> 16, count) + np.bincount(unit + 1, wide & 0xFFFF, count)
        return bits.astype(">u2").tobytes(), starts[::STRETCH]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All ``count`` ids of a block."""
        return self.decode_blocks([bits], [checkpoints], [count])

    def decode_blocks(self, bits: list[bytes], checkpoints: list[np.ndarray], counts: list[int]) -> np.ndarray:
        """All ids of several blocks in a row, one of each stretch at a time."""
        units = np.append(np.frombuffer(b"".join(bits), ">u2").astype(np.int64), [0, 0])
        pairs = units[:-1] << 16 | units[1:]
        before = np.cumsum([0, *map(len, bits)]) * 8
        at = np.concatenate([np.asarray(x, np.int64) + n for x, n in zip(checkpoints, before)])
        sizes = np.full(len(at), STRETCH)
        last = np.cumsum([len(x) for x in checkpoints]) - 1
        sizes[last] = [count - (len(x) - 1) * STRETCH for x, count in zip(checkpoints, counts)]
        order = np.argsort(-sizes, kind="stable")  # those that end early come last
        at, open_ones = at[order], len(at) - np.searchsorted(np.sort(sizes), np.arange(STRETCH), "right")
        out = np.zeros((STRETCH, len(at)), np.uint32)
        for step, n in enumerate(open_ones[: sizes.max()].tolist()):
            at = at[:n]
            out[step, :n] = found = self.table[(pairs[at >> 4] >> (16 - (at & 15))) & 0xFFFF]
            at = at + self.lengths[found]
        ids = np.empty((len(order), STRETCH), np.uint32)
        ids[order] = out.T
        return ids[np.arange(STRETCH) < sizes[:, None]]


def _id_counts(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in all rows (at most one row for each id comes back)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in slices(batches):
            ids = b"".join(batch.column("token_ids").to_pylist())
            total += np.bincount(np.frombuffer(ids, "<u2"), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = encoded.select("token_ids").mapInArrow(count, "id long, n long")
    found = rows.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy(int)] = found["n"]
    return counts


def write_id_files(docs: DataFrame, tokenizer: bytes, folder: str, end_id: int = 0) -> None:
    """Encode ``doc_id, text`` rows and write their ids, each row closed by ``end_id``.

    ``folder`` gets ``blocks`` and ``lengths`` (the code length of each id). Ids must be
    below 65,536.
    """
    spark = docs.sparkSession
    end = np.uint32(end_id).tobytes()

    def narrow(ids: bytes) -> bytes:
        return np.frombuffer(ids + end, "<u4").astype("<u2").tobytes()

    encoded = stored(encode_texts(docs.select("doc_id", "text"), tokenizer, finish=narrow))
    lengths = code_lengths(_id_counts(encoded, 1 << 16))
    shared = spark.sparkContext.broadcast(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = Codes(shared.value), TaskContext.get().partitionId()
        block = before = gathered = 0
        docs, parts = [], []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            bits, checkpoints = codes.encode(ids)
            row = (part, block, before, docs, [len(x) for x in parts], checkpoints.tolist(), bits)
            columns = [pa.array([x], kind) for x, kind in zip(row, kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids")):
                docs.append(doc)
                parts.append(np.frombuffer(ids.as_buffer(), "<u2"))
                gathered += len(parts[-1])
                if gathered >= BLOCK_IDS:
                    yield close()
                    block, before, gathered = block + 1, before + gathered, 0
                    docs, parts = [], []
        if parts:
            yield close()

    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), longs, longs, longs, pa.binary()]
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    ordered = encoded.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    ).sortWithinPartitions("doc_id", F.xxhash64("token_ids"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")
    rows = [(i, int(n)) for i, n in enumerate(lengths) if n]
    spark.createDataFrame(rows, "id int, length int").coalesce(1).write.parquet(f"{folder}/lengths")


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, token_ids`` of every document: ``start`` counts all ids before it."""
    lengths = np.zeros(1 << 16, np.uint8)
    for row in spark.read.parquet(f"{folder}/lengths").collect():  # at most one row an id
        lengths[row.id] = row.length
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(sizes).alias("ids"))
    # one row for each written partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(shared.value)
        def documents(rows: list[dict]) -> pa.RecordBatch:
            sizes = [np.array(row["sizes"]) for row in rows]
            ids = codes.decode_blocks(
                [row["bits"] for row in rows], [row["checkpoints"] for row in rows], [int(x.sum()) for x in sizes]
            )
            starts = [row["before"] + np.cumsum(x) - x for row, x in zip(rows, sizes)]
            cuts = np.split(ids.astype("<u4"), np.cumsum(np.concatenate(sizes))[:-1])
            columns = [
                pa.array([doc for row in rows for doc in row["docs"]], pa.int64()),
                pa.array(np.concatenate(starts), pa.int64()),
                pa.array([x.tobytes() for x in cuts], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "token_ids"])

        for batch in batches:
            batch, rows, held = batch.select(["before", "docs", "sizes", "checkpoints", "bits"]), [], 0
            for at in range(len(batch)):
                rows += batch.slice(at, 1).to_pylist()
                held += sum(rows[-1]["sizes"])
                if len(rows) == BLOCKS_AT_ONCE or held >= AT_ONCE:
                    yield documents(rows)
                    rows, held = [], 0
            if rows:
                yield documents(rows)

    return placed.mapInArrow(decode, "doc_id long, start long, token_ids binary")


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's ids, read them back, and tell where each document lies."""
    folder = shared_folder(spark)
    write_id_files(read_documents(spark, tables), read_tokenizer("byte_bpe_50k.json"), folder)
    return read_id_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
