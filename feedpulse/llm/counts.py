"""Counts of hashed tokens over a whole table, in a table of fixed size.

The exact number of distinct tokens grows with the corpus; this table does not, so it can
be broadcast whatever the input. Tokens that share a bucket share a count, which is never
too low. All rows are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedpulse.llm.tables import slices

BLOCK = 1 << 14


def hashed_counts(
    rows: DataFrame,
    column: str,
    tokens: Callable[[pa.Array], np.ndarray],
    bits: int,
    keep: Callable[[np.ndarray], np.ndarray] = lambda counts: counts,
) -> np.ndarray:
    """Number of tokens in each of ``2**bits`` buckets (lowest bits of their hashes).

    ``keep`` reduces the counts to what the caller needs of them before they reach the
    driver; it must turn 0 into 0.
    """
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in slices(batches):
            found = tokens(batch.column(0)) & np.uint64(size - 1)
            for low in range(0, len(found), size):
                total += np.bincount(found[low : low + size].astype(np.int64), minlength=size).astype(np.uint32)
        blocks = total.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([_narrow(blocks[i]) for i in used], pa.binary())],
            ["block", "counts"],
        )

    def add(group: pa.Table) -> pa.Table:
        total = sum(_wide(x.as_buffer()).astype(np.uint64) for x in group.column("counts"))
        return pa.table({"block": group.column("block")[:1].cast(pa.int32()), "counts": pa.array([keep(total).tobytes()], pa.binary())})

    schema = "block int, counts binary"
    summed = rows.select(column).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema)
    counts = np.zeros((size // BLOCK, BLOCK), keep(np.zeros(1, np.uint64)).dtype)
    for row in summed.collect():  # at most size / BLOCK rows
        counts[row.block] = np.frombuffer(row.counts, counts.dtype)
    return counts.reshape(-1)


def levels(counts: np.ndarray) -> np.ndarray:
    """How common tokens are, in one byte: eight levels for each doubling of the count."""
    return np.minimum(np.log2(counts + 1.0) * 8, 255).astype(np.uint8)


def is_used(counts: np.ndarray) -> np.ndarray:
    """Which buckets hold a token."""
    return counts > 0


def hashed_sums(
    rows: DataFrame, column: str, weigh: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, float]], bits: int
) -> tuple[np.ndarray, float]:
    """As ``hashed_counts`` for weighted tokens, and the weight of all rows.

    ``weigh`` returns tokens, the weight of each, and the weight of its rows together.
    """
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, all_rows = np.zeros(size), np.zeros(BLOCK)
        for batch in slices(batches):
            found, weights, own = weigh(batch.column(0))
            total += np.bincount((found & np.uint64(size - 1)).astype(np.int64), weights, size)
            all_rows[0] += own
        blocks = np.concatenate([total, all_rows]).reshape(-1, BLOCK).astype(np.float32)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
            ["block", "sums"],
        )

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(float) for x in group.column("sums"))
        return pa.table({"block": group.column("block")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "block int, sums binary"
    summed = rows.select(column).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema)
    sums = np.zeros((size // BLOCK + 1, BLOCK), np.float32)
    for row in summed.collect():  # at most size / BLOCK + 1 rows
        sums[row.block] = np.frombuffer(row.sums, np.float32)
    return sums[:-1].reshape(-1), float(sums[-1, 0])


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in the smallest of three widths; the length tells which."""
    top = int(counts.max())
    return counts.astype(np.uint8 if top < 1 << 8 else np.uint16 if top < 1 << 16 else np.uint32).tobytes()


def _wide(data) -> np.ndarray:
    return np.frombuffer(data, {1: np.uint8, 2: np.uint16, 4: np.uint32}[len(data) // BLOCK])
