"""Which tokens of two tokenizers cover the same bytes of a text, and how often they do.

Both tokenizers cut the same bytes, so their tokens are two rows of intervals. All intervals
of a slice of texts are sorted by start; wherever one starts at the furthest end so far, both
tokenizers have a boundary and a new group begins. Inside a group, tokens that overlap form
pairs, and those that also end together are links.

Links are counted over the whole corpus. Each block of texts then gets the counts of its own
distinct links through a join, so no table of all links has to fit anywhere.

A text that is null or empty, or that one of the tokenizers doesn't reproduce byte for byte
(a space in front included), has no tokens. Repeated rows are repeated in the result and in
the counts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from feedpulse.llm import bytepairs
from feedpulse.llm.tables import join_uneven, map_rows, read_documents, stored

#: Bytes of text after which a new block begins.
BLOCK_BYTES = 1 << 24
#: Bytes of text that are aligned at once (one longer text is a slice of its own).
SLICE_BYTES = 1 << 20
#: Links found in more than this share of all blocks' lists are spread over several tasks.
HEAVY_SHARE = 0.001


class Overlaps(NamedTuple):
    """Pairs of overlapping tokens as positions in A and B, and whether they end together.

    ``a_group`` and ``b_group`` number the group of every token.
    """

    a: np.ndarray
    b: np.ndarray
    together: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray


def overlapping(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Overlaps:
    """Align two rows of tokens, given by their sizes, that cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    starts = np.concatenate([a_ends - a_sizes, b_ends - b_sizes])
    ends = np.concatenate([a_ends, b_ends])
    of_b = np.repeat([False, True], [len(a_sizes), len(b_sizes)])
    order = np.lexsort((of_b, starts))
    starts, ends, of_b = starts[order], ends[order], of_b[order]
    furthest = np.maximum.accumulate(ends)
    group = np.cumsum(np.append(True, starts[1:] >= furthest[:-1])[: len(starts)]) - 1
    a_now, b_now = np.cumsum(~of_b) - 1, np.cumsum(of_b) - 1
    # where both start at one byte, the pair is complete with the second of them
    whole = np.append(starts[1:] != starts[:-1], True)[: len(starts)]
    a, b = a_now[whole], b_now[whole]
    return Overlaps(a, b, a_ends[a] == b_ends[b], group[~of_b], group[of_b])


@lru_cache(maxsize=2)
def digits(count: int) -> np.ndarray:
    """Decimal digits of the numbers below ``count``, zeros in front as the byte 0."""
    text = np.array([str(number).rjust(len(str(count)), "\0") for number in range(count)], f"S{len(str(count))}")
    return text.view(np.uint8).reshape(count, -1)


class Aligner:
    """Aligns texts between a byte-level BPE file and a sentence piece model, given as contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = bytepairs.load(byte_level)
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.b_sizes = np.array([len(x) for x in self.b_bytes], np.int64)
        self.links_as = np.int32 if len(self.a.token_bytes) * len(names) < 1 << 31 else np.int64

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers for a space and each text; none if one changes the text."""
        texts = [text or "" for text in texts]
        # a letter in front makes the space one between words; its own token goes again
        a_ids = [np.frombuffer(ids, "<u4")[1:].astype(np.int64) for ids in self.a.encode([f"x {text}" for text in texts])]
        b_ids = self.b.encode(texts, num_threads=1)
        for at, (text, a, b) in enumerate(zip(texts, a_ids, b_ids)):
            whole = f" {text}".encode()
            same = text and all(
                b"".join(map(spelled.__getitem__, ids)) == whole
                for spelled, ids in ((self.a.token_bytes, a.tolist()), (self.b_bytes, b))
            )
            a_ids[at], b_ids[at] = (a, np.array(b, np.int64)) if same else (a[:0], np.zeros(0, np.int64))
        return a_ids, b_ids

    def align(self, texts: list[str | None]) -> list[list]:
        """For each text: numbers of A tokens, B tokens and groups, the groups, and the links.

        Groups read ``a1,a2|b1;a3|b2,b3``. A link is one number of the type ``links_as``: A's id
        times the size of B's vocabulary plus B's id.
        """
        a_ids, b_ids = self.tokens(texts)
        n_a, n_b = np.array([len(x) for x in a_ids], int), np.array([len(x) for x in b_ids], int)
        a, b = np.concatenate([[], *a_ids]).astype(np.int64), np.concatenate([[], *b_ids]).astype(np.int64)
        found = overlapping(self.a.token_sizes[a], self.b_sizes[b])
        spelled = spell_groups(a, b, found, max(len(self.a.token_bytes), len(self.b_bytes)))
        bounds = np.append(0, np.cumsum(n_a + n_b))
        cuts = np.append(0, np.cumsum((spelled != 0).sum(axis=1)))[bounds]
        letters = spelled[spelled != 0].tobytes()
        links = (a[found.a] * len(self.b_bytes) + b[found.b])[found.together]
        of_text = np.repeat(np.arange(len(texts)), n_a)
        link_bounds = np.searchsorted(of_text[found.a[found.together]], np.arange(len(texts) + 1))
        groups = np.append(found.a_group, found.a_group[-1:] + 1)
        first = np.append(0, np.cumsum(n_a))
        n_groups = groups[first[1:]] - groups[first[:-1]] if len(a) else n_a
        return [
            n_a.tolist(),
            n_b.tolist(),
            n_groups.tolist(),
            [letters[low : max(high - 1, low)] for low, high in zip(cuts[:-1], cuts[1:])],
            [links[low:high].astype(self.links_as).tobytes() for low, high in zip(link_bounds[:-1], link_bounds[1:])],
        ]


def spell_groups(a: np.ndarray, b: np.ndarray, found: Overlaps, size: int) -> np.ndarray:
    """One row of letters for each token, sorted by group: its id (below ``size``) and a sign."""
    place = np.concatenate([found.a_group * 2, found.b_group * 2 + 1])
    order = np.argsort(place, kind="stable")
    ids, place = np.concatenate([a, b])[order], place[order]
    apart = np.append(np.diff(place), 2)
    signs = np.where(apart == 0, ord(","), np.where((apart == 1) & (place % 2 == 0), ord("|"), ord(";")))
    return np.hstack([digits(size)[ids], signs[:, None].astype(np.uint8)])


@lru_cache(maxsize=1)
def load(byte_level: bytes, pieces: bytes) -> Aligner:
    """One instance for each Python process."""
    return Aligner(byte_level, pieces)


class Blocks:
    """Numbers for blocks of texts: random, so that no two tasks share one."""

    def __init__(self):
        self.left, self.number = 0, 0

    def holding(self, size: int) -> int:
        if self.left <= 0:
            self.left, self.number = BLOCK_BYTES, uuid.uuid4().int >> 65
        self.left -= size
        return self.number


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """Replace ``text`` by its alignment, see ``Aligner.align``, and the block it belongs to.

    The groups come as SHA-256, or as an empty string where there are none. Write the result
    before using ``block``, since another run gives other numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    blocks = Blocks()

    def align(batch: pa.RecordBatch) -> Iterator[list]:
        aligner = load(*shared.value)
        texts = batch.column(text)
        sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)).tolist()
        parts = []
        for low, high in zip(cuts, [*cuts[1:], len(batch)]):
            *counts, groups, links = aligner.align(texts[low:high].to_pylist())
            hashed = [hashlib.sha256(x).hexdigest() if x else "" for x in groups]
            parts.append([*counts, hashed, links, [blocks.holding(int(sizes[low:high].sum()))] * (high - low)])
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary(), pa.int64()]
        yield [pa.array([x for part in parts for x in part[k]], kind) for k, kind in enumerate(kinds)]

    return map_rows(docs, align, "n_a long, n_b long, n_groups long, groups_sha256 string, links binary, block long", [text])


def count_links(aligned: DataFrame, aligner: Aligner) -> DataFrame:
    """Replace ``links`` and ``block`` of a stored alignment by ``n_links``, ``n_best``, ``count_sum``.

    A link's count is how often its two ids are linked in the whole table; it is a best one if
    no other link of its B id has a higher count.
    """
    links_as, b_size = aligner.links_as, len(aligner.b_bytes)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
            for low, high in zip(cuts, [*cuts[1:], len(batch)]):
                links = np.frombuffer(b"".join(batch.column("links")[low:high].to_pylist()), links_as)
                found, counts = np.unique(links.astype(np.int64), return_counts=True)
                columns = [pa.array(np.full(len(found), blocks[low])), pa.array(found), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "link", "n"])

    parts = stored(aligned.select("block", "links").mapInArrow(distinct, "block long, link long, n long"))
    counts = stored(parts.groupBy("link").agg(F.sum("n").alias("count"), F.count("*").alias("parts")))
    b_id = F.pmod("link", F.lit(b_size)).alias("b_id")
    best = counts.groupBy(b_id).agg(F.max("count").alias("most"))  # at most b_size rows
    total = counts.agg(F.sum("parts")).first()[0] or 0
    scored = counts.withColumn("b_id", b_id).join(F.broadcast(best), "b_id").select(
        "link", "count", (F.col("count") == F.col("most")).alias("best"), (F.col("parts") > total * HEAVY_SHARE).alias("heavy")
    )
    wanted = join_uneven(parts.select("block", "link"), scored, "link", "heavy", "block")

    gone = {"links", "block", "n_links", "n_best", "count_sum"}
    kept = [field for field in aligned.schema if field.name.lower() not in gone]
    schema = StructType([*kept, *StructType.fromDDL("n_links long, n_best long, count_sum long")])

    def add(rows: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("link").to_numpy())
        known, count, best = (found.column(name).to_numpy()[order] for name in ("link", "count", "best"))
        packed = rows.column("links").to_pylist()
        at = np.searchsorted(known, np.frombuffer(b"".join(packed), links_as))
        bounds = np.append(0, np.cumsum([len(x) // np.dtype(links_as).itemsize for x in packed])).astype(int)
        sums = [np.append(0, np.cumsum(x))[bounds] for x in (best[at].astype(np.int64), count[at])]
        columns = [rows.column(field.name) for field in kept] + [pa.array(np.diff(x)) for x in (bounds, *sums)]
        return pa.table(dict(zip(schema.names, columns)))

    return aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(add, schema)


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece tokenizer align in every document."""
    byte_level, pieces = (bytepairs.read_tokenizer(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = read_documents(spark, tables).select(F.col("doc_id").cast("long"), "text")
    aligned = stored(align_tokens(docs, byte_level, pieces))
    return count_links(aligned, load(byte_level, pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
