"""Finds credentials in texts and sorts out strings that only look like them.

A candidate is a run of 16 or more letters, digits and the signs of encoded keys, with a
digit in it, or any value that the text assigns to a credential's name. A random forest
learns from labelled findings what tells secrets from other strings: length, changes between
kinds of characters, how much of it is words that the text has elsewhere, whether it belongs
to a path, and the words around it.

Null and empty texts have no candidates. Repeated rows give repeated findings. Without
findings of both labels there is nothing to learn, and all candidates are returned with a
probability of 1.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import read_documents, stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/=_\-]{16,}")
WORD = re.compile(r"[A-Za-z]{3,}")
SECRET_NAMES = ("token", "key", "secret", "password", "passwd", "auth", "credential")
#: A name, and a value in quotes or up to the next blank, quote or assignment.
ASSIGNED = re.compile(
    rf"(?:{'|'.join(SECRET_NAMES)})[\w\-]{{0,40}}[\"']?\s{{0,20}}[:=]{{1,2}}>?\s{{0,20}}"
    r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|((?:[^\s"'&,;]|[&,;](?!["']?[\w\-]{1,60}["']?[:=]))+))""",
    re.IGNORECASE,
)
#: Signs that follow a value without quotes and are no part of it.
CLOSING = ",;.)]}>\"'"
NEIGHBOUR_BUCKETS = 8
#: Number of features before those of neighbouring words.
SURROUNDINGS = 9
FINDINGS = "doc_id long, start int, value string, before string, after string, features array<double>"


def _kinds(value: str) -> np.ndarray:
    codes = np.frombuffer(value.encode("latin-1", "replace"), np.uint8)
    return np.select([codes < 48, codes < 58, codes < 65, codes < 91, codes < 97, codes < 123], [0, 1, 0, 2, 0, 3], 0)


def describe(text: str, start: int, end: int, words: Counter) -> list[float]:
    """The forest's features of one candidate; those from ``SURROUNDINGS`` on are of words beside it.

    ``words`` counts the words of the whole text.
    """
    value, before, after = text[start:end], text[max(0, start - 60) : start], text[end : end + 40]
    kinds = _kinds(value)
    _, counts = np.unique(list(value), return_counts=True)
    shares = counts / len(value)
    own = Counter(WORD.findall(value))
    covered = sum(len(word) * count for word, count in own.items() if words[word] > count)
    attached = before[len(before.rstrip("/\\.:@")) :] + after[:1]
    near = [word.lower() for word in WORD.findall(before)[-2:] + WORD.findall(after)[:1]]
    hashed = np.zeros(NEIGHBOUR_BUCKETS)
    for word in near:
        hashed[zlib.crc32(word.encode()) % NEIGHBOUR_BUCKETS] += 1
    return [
        float(len(value)),
        float((kinds[1:] != kinds[:-1]).sum() / max(len(kinds) - 1, 1)),
        *(float((kinds == kind).mean()) for kind in range(4)),
        float(-(shares * np.log2(shares)).sum()),
        covered / len(value),
        float(any(sign in attached for sign in "/\\@") or value.count("/") > 1),
        float(any(name in word for word in near for name in SECRET_NAMES)),
        *hashed.tolist(),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order."""
    found = {m.span() for m in CANDIDATE.finditer(text) if any(c.isdigit() for c in m.group())}
    at = 0
    while m := ASSIGNED.search(text, at):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m.group(3).rstrip(CLOSING))
        if end > start:
            found.add((start, end))
        # a value in quotes may hold further names; one without reaches as far as theirs would
        at = m.end() if m.lastindex == 3 else start
    return sorted(found)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``doc_id, text`` rows with its place, surroundings and features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                spans = candidate_spans(text or "")
                words = Counter(WORD.findall(text)) if spans else Counter()
                rows += [
                    (doc, start, text[start:end], text[max(0, start - 30) : start], text[end : end + 30], describe(text, start, end, words))
                    for start, end in spans
                ]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64())]
    names = [field.split()[0] for field in FINDINGS.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FINDINGS)


def confirm_secrets(candidates: DataFrame, labelled: DataFrame, features: Column | str = "features") -> DataFrame:
    """Add ``probability`` of a true secret to candidates.

    ``labelled`` holds the same columns and ``is_secret`` (0 or 1) of known findings. Leave out
    ``features`` that the labels were made from.
    """
    known = labelled.where("is_secret IS NOT NULL").select(
        array_to_vector(features).alias("vector"), F.col("is_secret").cast("double").alias("label")
    )
    if known.select("label").distinct().count() < 2:
        return candidates.withColumn("probability", F.lit(1.0))
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=30, maxDepth=6, seed=7
    ).fit(known)
    scored = forest.transform(candidates.withColumn("vector", array_to_vector(features)))
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("probability"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """All candidates of all documents with the forest's probability and decision.

    Findings come without labels, so those that two thirds of the documents assign to a
    credential's name serve as known secrets. What the forest learns from leaves these names
    and other neighbouring words out: it judges a candidate by itself.
    """
    found = stored(find_candidates(read_documents(spark, tables)))
    known = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    labelled = found.where(known).withColumn("is_secret", assigned_to_name().cast("int"))
    return confirm_secrets(found, labelled, F.slice("features", 1, SURROUNDINGS)).select(
        "doc_id", "start", F.length("value").alias("length"), "probability", (F.col("probability") >= 0.5).alias("is_secret")
    )


def assigned_to_name() -> Column:
    """Whether the text before a finding assigns it to a credential's name."""
    return F.col("before").rlike(rf"(?i)({'|'.join(SECRET_NAMES)})\s*[=:]\s*[\"']?$")
