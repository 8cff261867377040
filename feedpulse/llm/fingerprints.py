"""Fingerprints of whole documents from the terms that tell them apart.

Terms whose inverse document frequency lies in a band make up the lexicon; words that occur
nearly everywhere don't count. Several random subsets of the lexicon are drawn, from the
whole of it down to a 4096th. For each, the document's distinct terms in the subset are put
in order and hashed. Equal texts give equal fingerprints. Of a partly changed text some
subsets still agree, and the likeness is the largest share of agreeing subsets among those
of one size.

Document frequencies come from all documents, in hashed buckets of fixed number. Copies and
near copies count as one document together, so a large group of them keeps its terms. Null
counts as the empty text, and all empty texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.counts import hashed_counts, hashed_sums
from feedpulse.llm.tables import read_documents
from feedpulse.llm.words import hashed_words, mix, shingle_runs

#: Words are split at ASCII characters that are no letters or digits.
NOT_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
IDF_BAND = (3.0, 14.0)
BUCKET_BITS = 20
#: Near copies share most runs of so many words, and so the smallest hash of at least one of
#: ``DRAWS`` orders.
RUN_WORDS = 5
DRAWS = 4
GROUP_BITS = 22
SUBSETS = 16
#: Every size keeps a quarter of the one before.
SIZES = 7


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each row, and the row of each."""
    words, rows = hashed_words(texts, NOT_WORDS)
    found = [np.unique(words[low:high]) for low, high in zip(rows[:-1], rows[1:])]
    sizes = [len(x) for x in found]
    return np.concatenate([words[:0], *found]), np.repeat(np.arange(len(texts)), sizes)


def _groups(texts: pa.Array) -> np.ndarray:
    """``DRAWS`` hashes of each text; near copies have at least one in common."""
    runs, bounds = shingle_runs(texts, RUN_WORDS, NOT_WORDS)
    some = np.diff(bounds) > 0
    out = np.zeros((len(texts), DRAWS), np.uint64)
    for draw in range(DRAWS if some.any() else 0):
        salt = np.uint64(0xD1B54A32D192ED03 * (draw + 1) % 2**64)
        out[some, draw] = mix(np.minimum.reduceat(mix(runs ^ salt), bounds[:-1][some]) ^ salt)
    return out


class Lexicon:
    """Which terms lie in the band, and fingerprints of texts over it."""

    def __init__(self, counts: np.ndarray, documents: float, band: tuple[float, float] = IDF_BAND):
        idf = np.log(max(documents, 1) / np.maximum(counts, 1))
        self.inside = (idf >= band[0]) & (idf <= band[1])

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """One row of 16-bit hashes for each text, by size and subset; 0 if it has no term.

        The first ``SIZES`` sizes are those of the lexicon, the others those of all terms.
        """
        terms, row = _terms(texts)
        kept = self.inside[(terms & np.uint64(len(self.inside) - 1)).astype(np.int64)]
        out = np.zeros((len(texts), 2 * SIZES, SUBSETS), np.uint16)
        for subset in range(SUBSETS):
            draw = mix(terms + np.uint64(0x9E3779B97F4A7C15 * (subset + 1) % 2**64))
            # a term is in all subsets up to its depth; sums of 32-bit values stay exact in doubles
            depth = np.minimum(-np.frexp((draw >> np.uint64(12)).astype(float) / 2.0**52)[1] // 2, SIZES - 1)
            value, place = (mix(draw) >> np.uint64(32)).astype(float) + 1, row * SIZES + depth
            for part, values in enumerate((value * kept, value)):
                total = np.bincount(place, values, len(texts) * SIZES).reshape(-1, SIZES)
                total = np.cumsum(total[:, ::-1], axis=1)[:, ::-1].astype(np.uint64)
                hashed = np.where(total > 0, mix(total) % np.uint64(0xFFFF) + np.uint64(1), 0)
                out[:, part * SIZES : (part + 1) * SIZES, subset] = hashed
        return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Largest share of agreeing subsets of one size, for rows of fingerprints."""
    present = (left > 0) | (right > 0)
    agree = ((left == right) & present).sum(axis=2)
    present = present.sum(axis=2)
    shares = np.where(present >= SUBSETS // 2, agree / np.maximum(present, 1), 0.0)
    known = (left[:, :SIZES] > 0).any(axis=(1, 2)) & (right[:, :SIZES] > 0).any(axis=(1, 2))
    best = np.where(known, shares[:, :SIZES].max(axis=1), shares[:, SIZES:].max(axis=1))
    return np.where((left == right).all(axis=(1, 2)), 1.0, best)


def learn_lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Document frequencies of all terms of all documents.

    A document weighs one divided by the size of its group of near copies.
    """
    sizes = docs.sparkSession.sparkContext.broadcast(
        hashed_counts(docs, text, lambda texts: _groups(texts).reshape(-1), GROUP_BITS).astype(np.uint32)
    )

    def weigh(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, float]:
        terms, row = _terms(texts)
        groups = (_groups(texts) & np.uint64(len(sizes.value) - 1)).astype(np.int64)
        weights = 1 / sizes.value[groups].max(axis=1, initial=1)
        return terms, weights[row], weights.sum()

    return Lexicon(*hashed_sums(docs, text, weigh, BUCKET_BITS), band)


def _bucket(at: Column, cuts: list) -> Column:
    """Number of ``cuts`` below ``at``, by halving."""

    def below(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(at > cuts[middle], below(middle + 1, high)).otherwise(below(low, middle))

    return below(0, len(cuts))


def beside_next(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, text`` so that each partition's rows are followed by their next document.

    Rows run down by doc_id (null last). The row after a bucket's last is sent there too,
    marked ``guest``; after the smallest number comes the largest.
    """
    lowest = -(2**63)
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest))
    shares = F.array(*[F.lit((k + 1) / buckets) for k in range(buckets)])
    found = docs.select(at.alias("at")).agg(F.percentile_approx("at", shares, F.lit(100 * buckets)), F.max("at")).first()
    cuts = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])})
    if not cuts:
        return docs.select("doc_id", "text", at.alias("at"), F.lit(False).alias("guest"), F.lit(0).alias("bucket"))
    own = _bucket(at, cuts[:-1])
    visits = F.when(at.isin(cuts), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed = docs.select("doc_id", "text", at.alias("at"), own.alias("own"), F.explode(visits).alias("guest"))
    bucket = F.when(F.col("guest"), (F.col("own") + 1) % len(cuts)).otherwise(F.col("own"))
    return (
        placed.withColumn("bucket", bucket.cast("int"))
        .drop("own")
        .repartitionById(len(cuts), "bucket")
        .sortWithinPartitions("bucket", "guest", F.desc("at"), "text")
    )


def edited_fingerprints(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fingerprint every text, and the text with its last third taken from the next one."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)
    rows = beside_next(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for whole in batches:
            for low in range(0, len(whole), 1000):
                part = pa.Table.from_batches([whole.slice(low, 1000)])
                part = part if held is None else pa.concat_tables([held, part])
                held = part.slice(len(part) - 1)
                texts = [x or "" for x in part.column("text").to_pylist()]
                sizes = [len(x) for x in texts]
                edited = [
                    text[: size - size // 3] + after[: size // 3]
                    for text, size, after in zip(texts, sizes, texts[1:])
                ]
                lexicon = shared.value
                prints = lexicon.fingerprints(part.column("text"))
                changed = lexicon.fingerprints(pa.array(edited, pa.string()))
                own = ~part.column("guest").to_numpy()[:-1]
                columns = [
                    part.column("doc_id").combine_chunks()[:-1],
                    pa.array(sizes[:-1], pa.int64()),
                    pa.array(edited, pa.string()),
                    pa.array([x.astype(">u2").tobytes() for x in prints[:-1]], pa.binary()),
                    pa.array([x.astype(">u2").tobytes() for x in changed], pa.binary()),
                    pa.array(likeness(prints[:-1], changed)),
                    pa.array(likeness(prints[:-1], prints[1:])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(own))

    schema = "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    docs = read_documents(spark, tables).select(F.col("doc_id").cast("long"), "text")
    return edited_fingerprints(docs, learn_lexicon(docs)).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
