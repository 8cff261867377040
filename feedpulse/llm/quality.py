"""Text quality as a score from 0 to 1: logistic regression on hashed word n-grams.

Features are words, pairs of neighbouring words, and runs of signs with pairs of those.
Each is hashed to one of 2**18 weights and counts by its share of the text, so a score is
one sparse dot product. Weights are learned with follow-the-regularised-leader updates,
which leave rare features at zero.

The fit takes at most ``TRAINING_TEXTS`` labelled texts, those with the smallest hashed
document numbers; every text is scored. Null and empty texts have no features and get the
score of the intercept. With labels of one kind only, that kind's share is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.language import held_out
from feedpulse.llm.tables import map_rows, read_documents, slices, smallest_hashed
from feedpulse.llm.words import BLANKS, hashed_words, mix

#: Largest number of labelled texts that the fit gathers.
TRAINING_TEXTS = 6000
BITS = 18
PASSES = 4
SCALE = 4.0
#: All bytes that are no signs: blanks, digits, letters and everything beyond ASCII.
NOT_SIGNS = bytes(b for b in range(256) if b in BLANKS or b >= 0x80 or chr(b).isalnum())


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature numbers, the row of each, and its share of the row; once per kind of token."""
    for salt, separators in enumerate((BLANKS, NOT_SIGNS)):
        words, rows = hashed_words(texts, separators)
        sizes = np.diff(rows)
        row = np.repeat(np.arange(len(texts)), sizes)
        single = words + np.uint64(salt)
        same = row[1:] == row[:-1]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:] + np.uint64(salt))[same]
        share = SCALE / np.maximum(sizes, 1)
        for hashes, at in ((single, row), (pairs, row[1:][same])):
            yield (mix(hashes) >> np.uint64(64 - BITS)).astype(np.int32), at, share[at]


def learn_weights(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights and, last, the intercept; from (features, values, label) of each example."""
    alpha, beta, l1, l2 = 0.5, 1.0, 1e-3, 1e-2
    sums, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        z = sums[at]
        rate = (beta + np.sqrt(squares[at])) / alpha + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            at, values, label = examples[k]
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / alpha
            sums[at] += slope - step * now
            squares[at] += slope**2
    return weights(np.arange(len(sums))).astype(np.float32)


def train_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> np.ndarray:
    """Fit on ``doc_id, text, label`` rows; rows without a label don't count."""
    known = labelled.where(F.col(label).isNotNull())
    rows = smallest_hashed(known, TRAINING_TEXTS).select(text, F.col(label).cast("int").alias("label"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids, row, share = map(np.concatenate, zip(*_features(part.column(0))))
                keys, place = np.unique(row << BITS | ids, return_inverse=True)
                values = np.bincount(place, share, len(keys)).astype(np.float32)
                cuts = np.searchsorted(keys, np.arange(1, len(part)) << BITS)
                features = [x.astype(np.int32).tobytes() for x in np.split(keys & ((1 << BITS) - 1), cuts)]
                columns = [features, [x.tobytes() for x in np.split(values, cuts)], part.column(1)]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, list) else x for x in columns], ["ids", "shares", "label"])

    examples = [
        (
            np.append(np.frombuffer(ids, np.int32), 1 << BITS),
            np.append(np.frombuffer(shares, np.float32), np.float32(1)),
            label,
        )
        for ids, shares, label in rows.mapInArrow(vectors, "ids binary, shares binary, label int").collect()
    ]
    return learn_weights(examples)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``score``, the chance of a good text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batch: pa.RecordBatch) -> Iterator[list]:
        scores = [np.zeros(0)]
        for part in slices([batch]):
            total = np.full(len(part), shared.value[-1], float)
            for ids, row, share in _features(part.column(text)):
                total += np.bincount(row, shared.value[ids] * share, len(part))
            scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        yield [pa.array(np.concatenate(scores))]

    return map_rows(docs, score, "score double", reads=[text])


def document_quality(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables).select("doc_id", "text").withColumn("held_out", held_out(4, 2))
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    weights = train_quality(docs.where("not held_out").join(labels, "doc_id"))
    return score_quality(docs, weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
