"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared as sets of five-word runs; from a similarity of 0.8 on, the later one
goes. Later means a larger document number, then a later line. A line counts as a match
even if it is itself removed. A line of fewer than five words is one run as a whole, so it
goes if an earlier line has the same words. Lines without a word always stay.

Similar lines share one of their rarest runs (the prefix), so lines meet by prefix run only
if that run belongs to lines of different sets. Each line is first checked with the earliest
line at the run; only those that stay unmatched are checked with all earlier ones, under
bounds on size and position. Nothing is capped, and no group is gathered in one task.

Null texts stay null. Rows without a number come before all others. Rows with the same number
and different texts are documents of their own; those that repeat a text too are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.counts import hashed_counts, is_used, levels
from feedpulse.llm.tables import map_rows, read_documents, slices, stored
from feedpulse.llm.words import hashed_words, mix, shingle_runs, word_runs

WORDS = 5
PERCENT = 80
RARITY_BITS = 22
FILTER_BITS = 22


def _line_runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Document row and number of each line with words, its runs and their number."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    number = np.arange(len(lines)) - (split.offsets.to_numpy()[:-1] - split.offsets[0].as_py())[row]
    words, rows = hashed_words(lines)
    runs, bounds = word_runs(words, rows, WORDS)
    kept = np.diff(rows) > 0
    return row[kept], number[kept], runs[np.repeat(kept, np.diff(bounds))], np.diff(bounds)[kept]


def _distinct_by_rarity(runs, sizes, rarities) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, place and 64-bit token of each line's distinct runs, rarest first."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    rarity = rarities[(runs & np.uint64(len(rarities) - 1)).astype(np.int64)]
    token = rarity.astype(np.uint64) << np.uint64(56) | runs >> np.uint64(8)
    order = np.lexsort((token, line))
    line, token = line[order], token[order]
    if len(line):
        new = np.append(True, (line[1:] != line[:-1]) | (token[1:] != token[:-1]))
        line, token = line[new], token[new]
    first = np.searchsorted(line, np.arange(len(sizes)))
    return line, np.arange(len(line)) - first[line], token.view(np.int64)


def _described(docs: DataFrame, rarity) -> DataFrame:
    """``doc_id, row, line, size, digest, prefix`` of each line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, number, runs, sizes = _line_runs(batch.column("text"))
            if not len(row):
                continue
            line, place, token = _distinct_by_rarity(runs, sizes, rarity.value)
            size = np.bincount(line, minlength=len(row))
            starts = np.cumsum(size) - size
            digest = np.add.reduceat(mix(token.astype(np.uint64)), starts)
            kept = place < (size - -(-size * PERCENT // 100) + 1)[line]
            offsets = np.append(0, np.cumsum(np.bincount(line[kept], minlength=len(row)))).astype(np.int32)
            columns = [
                *(batch.column(name).take(pa.array(row)) for name in ("doc_id", "row")),
                pa.array(number, pa.int32()),
                pa.array(size, pa.int32()),
                pa.array(digest.view(np.int64)),
                pa.ListArray.from_arrays(offsets, token[kept]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "line", "size", "digest", "prefix"])

    return docs.mapInArrow(run, "doc_id long, row long, line int, size int, digest long, prefix array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, rarity) -> DataFrame:
    """``at, tokens`` of the lines in ``wanted`` (``at``: document and line) and a few more."""
    key = lambda doc, line: mix(np.asarray(doc, np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(line).astype(np.uint64))
    hashed = lambda at: key(at.field("doc_id").fill_null(-1).to_numpy(), at.field("line").to_numpy())
    marks = docs.sparkSession.sparkContext.broadcast(hashed_counts(wanted, "at", hashed, FILTER_BITS, is_used))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, number, runs, sizes = _line_runs(batch.column("text"))
            doc = batch.column("doc_id").take(pa.array(row))
            at = key(doc.fill_null(-1).to_numpy(), number) & np.uint64(len(marks.value) - 1)
            kept = marks.value[at.astype(np.int64)]
            if not kept.any():
                continue
            line, _, token = _distinct_by_rarity(runs[np.repeat(kept, sizes)], sizes[kept], rarity.value)
            offsets = np.append(0, np.cumsum(np.bincount(line))).astype(np.int32)
            place = pa.StructArray.from_arrays(
                [doc.filter(pa.array(kept)), batch.column("row").take(pa.array(row[kept])), pa.array(number[kept], pa.int32())],
                ["doc_id", "row", "line"],
            )
            yield pa.RecordBatch.from_arrays([place, pa.ListArray.from_arrays(offsets, token)], ["at", "tokens"])

    return docs.mapInArrow(run, "at struct<doc_id:long,row:long,line:int>, tokens array<long>")


def _matched(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``at`` of the later line of each pair ``early, late`` that is similar enough."""
    common = F.size(F.array_intersect("left", "right"))
    total = F.size("left") + F.size("right") - common
    return (
        pairs.join(sets.select(F.col("at").alias("early"), F.col("tokens").alias("left")), "early")
        .join(sets.select(F.col("at").alias("late"), F.col("tokens").alias("right")), "late")
        .where(100 * common >= PERCENT * total)
        .select(F.col("late").alias("at"))
        .distinct()
    )


def _can_match(early: str, late: str):
    """Bounds on the common runs by both sizes and by the places of one common run."""
    size, other = F.col(f"{early}.size"), F.col(f"{late}.size")
    place, spot = F.col(f"{early}.place"), F.col(f"{late}.place")
    common = F.least(place, spot) + F.least(size - place, other - spot)
    return (100 * F.least(size, other) >= PERCENT * F.greatest(size, other)) & (
        (100 + PERCENT) * common >= PERCENT * (size + other)
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, row, line`` (from 0) of each line that an earlier one matches.

    ``row`` is the hash of the text, which tells rows with the same number apart.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), "text")
    runs = lambda texts: shingle_runs(texts, WORDS)[0]
    rarity = docs.sparkSession.sparkContext.broadcast(hashed_counts(docs, "text", runs, RARITY_BITS, levels))
    at = F.struct("doc_id", "row", "line").alias("at")
    lines = stored(_described(docs, rarity))
    firsts = lines.groupBy("digest", "size").agg(F.min(at).alias("first"), F.count("*").alias("n"))
    copies = lines.join(firsts.where("n > 1"), ["digest", "size"]).select(at, "first").where("at <> first")

    spread = lines.select("digest", F.explode("prefix").alias("token"))
    mixed = stored(
        spread.groupBy("token")
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("low <> high")
        .select("token")
    )
    marks = docs.sparkSession.sparkContext.broadcast(
        hashed_counts(mixed, "token", lambda x: mix(x.to_numpy().view(np.uint64)), FILTER_BITS, is_used)
    )

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token = batch.column("prefix").flatten()
            sizes = pc.list_value_length(batch.column("prefix")).to_numpy()
            line = np.repeat(np.arange(len(batch)), sizes)
            place = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashed = mix(token.to_numpy().view(np.uint64)) & np.uint64(len(marks.value) - 1)
            known = marks.value[hashed.astype(np.int64)]
            columns = [batch.column(name).take(pa.array(line[known])) for name in ("doc_id", "row", "line", "size", "digest")]
            columns += [pa.array(place[known], pa.int32()), token.filter(pa.array(known))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "line", "size", "digest", "place", "token"])

    some = lines.mapInArrow(meeting, "doc_id long, row long, line int, size int, digest long, place int, token long")
    # equal lines share all their runs: the first of them stands for the others
    some = some.join(mixed, "token").groupBy("token", "digest", "size", "place").agg(F.min(at).alias("at"))
    some = stored(some.select("token", F.struct("at", "size", "place", "digest").alias("own")))
    meets = stored(some.join(some.groupBy("token").agg(F.min("own").alias("one")), "token"))
    sets = stored(_sets_of(docs, meets.select("own.at").distinct(), rarity))
    pairs = meets.where("own.digest <> one.digest").where(_can_match("one", "own"))
    near = stored(_matched(pairs.select(F.col("one.at").alias("early"), F.col("own.at").alias("late")).distinct(), sets))
    open_ones = meets.select("token", "own").join(near, F.col("own.at") == F.col("at"), "left_anti").alias("l")
    earlier = meets.select("token", F.col("own").alias("past")).alias("e")
    left = open_ones.join(earlier, (F.col("l.token") == F.col("e.token")) & (F.col("past.at") < F.col("own.at")) & _can_match("past", "own"))
    more = _matched(left.select(F.col("past.at").alias("early"), F.col("own.at").alias("late")).distinct(), sets)
    return copies.select("at").union(near).union(more).distinct().select("at.*")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The same rows and columns with repeated lines cut out of ``text``."""
    # stored, so that what finding them takes of the disk is free again when texts are shuffled
    gone = stored(repeated_lines(docs).groupBy("doc_id", "row").agg(F.collect_list("line").alias("_gone")))
    gone = gone.withColumnsRenamed({"doc_id": "_doc", "row": "_row"})
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_row"))

    def cut(batch: pa.RecordBatch) -> Iterator[list]:
        texts = batch.column("text").to_pylist()
        for at, lines in enumerate(batch.column("_gone")):
            if lines.is_valid:
                drop = set(lines.values.to_pylist())
                texts[at] = "\n".join(line for number, line in enumerate(texts[at].split("\n")) if number not in drop)
        yield [pa.array(texts, pa.string())]

    joined = docs.join(gone, same, "left").drop("_doc", "_row")
    return map_rows(joined, cut, "text string", reads=["text", "_gone"]).select(docs.columns)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without its repeated lines, and how many characters went."""
    docs = read_documents(spark, tables).select("doc_id", "text", F.char_length("text").alias("n_before"))
    return remove_repeated_lines(docs).select(
        "doc_id", "text", (F.col("n_before") - F.char_length("text")).cast("long").alias("n_cut")
    )
