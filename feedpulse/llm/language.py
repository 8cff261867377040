"""Language of whole texts, and of the spans of texts that mix languages.

A word is a run of letters. Its script leaves the languages that use the script; byte
trigrams score those. The best labelling of a text's words maximises the sum of word
scores less a penalty for each switch (Viterbi), so single odd words do not break a span.
The language of a text is the one that labels most of its letters; the score is its share.

Null texts and texts without a letter are ``und`` with score 0. Without a single labelled
text to learn from, every text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import map_rows, read_documents
from feedpulse.llm.words import text_bytes

#: Scripts by the first byte of their letters in UTF-8: first and last such byte.
SCRIPTS = {
    "latin": (0xC3, 0xCC), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4),
    "hebrew and arabic": (0xD5, 0xDF), "indic and thai": (0xE0, 0xE1),
    "kana and han": (0xE3, 0xE9), "hangul": (0xEA, 0xED),
}
NOT_LETTERS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80), 0xC2, 0xE2, *range(0xEE, 0x100)])
CODES = 1 << 16
SWITCH = 12.0
UNUSED = -1e4
#: Bytes of text whose trigrams are held at once, and whose paths are found side by side.
SCORED_BYTES = 2 << 20
SLICE_BYTES = 8 << 20


def _slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Runs of rows of about ``size`` bytes, at least one row each."""
    _, rows = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(rows, rows[low] + size, "right")) - 1)
        yield texts[low:high]
        low = high


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Trigram codes of all bytes, word starts and ends, each row's first word, and the bytes."""
    data, rows = text_bytes(pc.utf8_lower(texts))
    letter = np.ones(256, bool)
    letter[list(NOT_LETTERS)] = False
    solid, inner = letter[data], (data & 0xC0) == 0x80
    for _ in range(3):  # the later bytes of a character are a letter if its first one is
        solid[1:] &= ~inner[1:] | solid[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    broken = ~(solid[1:] & solid[:-1]) | edge[1 : len(data)]
    first, last = solid.copy(), solid.copy()
    first[1:] &= broken
    last[:-1] &= broken
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    back = np.where(solid, data, 0).astype(np.uint32)
    codes = back * np.uint32(0x9E3779B1)
    # letters before a word's first count as none
    codes[1:] += np.where(first[1:], 0, back[:-1]) * np.uint32(0x85EBCA77)
    codes[2:] += np.where(first[2:] | first[1:-1], 0, back[:-2]) * np.uint32(0xC2B2AE3D)
    codes ^= codes >> np.uint32(15)
    codes *= np.uint32(0x2C1B3C6D)
    codes >>= np.uint32(16)
    return codes.astype(np.uint16), starts, ends, np.searchsorted(starts, rows), data


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Script of each word by its first letter beyond ASCII; else latin."""
    of_byte = np.zeros(256, np.int64)
    for number, (low, high) in enumerate(SCRIPTS.values()):
        of_byte[low : high + 1] = number
    return np.maximum.reduceat(of_byte[data], starts) if len(starts) else starts


class Languages:
    """Trigram scores of each learned language and the scripts it uses."""

    def __init__(self, counts: dict[str, np.ndarray], scripts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        totals = np.array([counts[name] for name in self.names], float).reshape(len(self.names), CODES)
        logs = np.log((totals + 0.5) / (totals.sum(axis=1, keepdims=True) + 0.5 * CODES))
        self.scores = (logs - logs.max(axis=0, initial=-np.inf)).astype(np.float32)
        used = np.array([scripts[name] for name in self.names], float).reshape(len(self.names), len(SCRIPTS))
        shares = used / np.maximum(used.sum(axis=1, keepdims=True), 1)
        ruled_out = shares < 1e-3
        ruled_out[:, ruled_out.all(axis=0)] = False  # a script that none uses rules out none
        self.script_scores = np.where(ruled_out, UNUSED, 0.0).T.astype(np.float32)

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Label of each word, word starts and ends (bytes of the lower-cased rows), first words."""
        found = [(np.zeros((0, len(self.names)), np.float32), *[np.zeros(0, np.int64)] * 3)]
        words = data = 0
        for part in _slices(texts, SCORED_BYTES):
            scores, starts, ends, rows, size = self._word_scores(part)
            found.append((scores, starts + data, ends + data, rows[:-1] + words))
            words, data = words + len(starts), data + size
        scores, starts, ends, rows = (np.concatenate(x) for x in zip(*found))
        rows = np.append(rows, words)
        return self._best_path(scores, rows) if words else starts, starts, ends, rows

    def _word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        codes, starts, ends, rows, data = _trigrams(texts)
        if not len(starts):
            return np.zeros((0, len(self.names)), np.float32), starts, ends, rows, len(data)
        bounds = np.stack([starts, np.minimum(ends, len(codes) - 1)], axis=1).reshape(-1)
        words = np.stack([np.add.reduceat(scores[codes], bounds)[::2] for scores in self.scores], axis=1)
        words += self.script_scores[_scripts(data, starts)]
        return words, starts, ends, rows, len(data)

    def _best_path(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The best label sequence of every row, all rows side by side, longest first."""
        sizes = np.diff(rows)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = rows[:-1][order], sizes[order]
        steps = int(sizes[0])
        active = np.searchsorted(-sizes, -np.arange(1, steps + 1), "right")
        total = np.zeros((len(order), words.shape[1]), np.float32)
        switched = np.zeros(words.shape, bool)
        source = np.zeros(len(words), np.uint8)
        for step in range(steps):
            at, now = first[: active[step]] + step, total[: active[step]]
            best = now.max(axis=1, keepdims=True) - np.float32(SWITCH)
            switched[at] = now < best
            source[at] = now.argmax(axis=1)
            np.maximum(now, best, out=now)
            now += words[at]
            now -= now.max(axis=1, keepdims=True)
        labels = np.zeros(len(words), np.uint8)
        current = total.argmax(axis=1).astype(np.uint8)
        for step in range(steps - 1, -1, -1):
            at, now = first[: active[step]] + step, current[: active[step]]
            labels[at] = now
            moved = switched[at, now]
            now[moved] = source[at][moved]
        return labels

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        names, scores = [], []
        for part in _slices(texts, SLICE_BYTES):
            has_letter = pc.match_substring_regex(part.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            if not self.names:
                names += ["und"] * len(part)
                scores.append(np.zeros(len(part)))
                continue
            labels, starts, ends, rows = self.label(part)
            kinds = len(self.names)
            row_of = np.repeat(np.arange(len(part)), np.diff(rows))
            letters = np.bincount(row_of * kinds + labels, ends - starts, len(part) * kinds).reshape(-1, kinds)
            total = letters.sum(axis=1)
            names += [self.names[k] if ok else "und" for k, ok in zip(letters.argmax(axis=1), has_letter)]
            scores.append(np.where(has_letter & (total > 0), letters.max(axis=1) / np.maximum(total, 1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Count trigrams and scripts of all labelled texts, by language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1)
            for name in pc.unique(labels).to_pylist():
                total = totals.setdefault(name, np.zeros(CODES + len(SCRIPTS), np.int64))
                for part in _slices(batch.column(0).filter(pc.equal(labels, name)), SCORED_BYTES):
                    codes, starts, ends, _, data = _trigrams(part)
                    mask = np.zeros(len(codes) + 1, np.int8)
                    mask[starts] += 1
                    mask[ends] -= 1
                    seen = codes[np.cumsum(mask[:-1], dtype=np.int8) > 0]
                    total[:CODES] += np.bincount(seen, minlength=CODES)
                    total[CODES:] += np.bincount(_scripts(data, starts), minlength=len(SCRIPTS))
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "code", "n"]
            )

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    rows = labelled.mapInArrow(count, "lang string, code long, n long")
    # one row for each language and code
    found = rows.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    totals = {}
    for name, part in found.groupby("lang"):
        totals[name] = np.zeros(CODES + len(SCRIPTS))
        totals[name][part["code"].to_numpy()] = part["n"]
    return Languages({k: v[:CODES] for k, v in totals.items()}, {k: v[CODES:] for k, v in totals.items()})


def identify_languages(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batch: pa.RecordBatch) -> Iterator[list]:
        names, scores = shared.value.predict(batch.column(text))
        yield [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_rows(docs, predict, "lang_pred string, score double", reads=[text], keeps_read=True)


def spans_of(texts: pa.Array, languages: Languages) -> list[list[tuple[str, str]]]:
    """Each text's stretches of one language: language and lower-cased stretch, in order."""
    out = []
    for part in _slices(texts, SLICE_BYTES):
        if not languages.names:
            out += [[] for _ in range(len(part))]
            continue
        labels, starts, ends, rows = languages.label(part)
        data = text_bytes(pc.utf8_lower(part))[0]
        for first, last in zip(rows[:-1], rows[1:]):
            cuts = [first, *(np.flatnonzero(np.diff(labels[first:last])) + 1 + first), last]
            out.append([
                (languages.names[labels[low]], data[starts[low] : ends[high - 1]].tobytes().decode())
                for low, high in zip(cuts, cuts[1:])
                if high > low
            ])
    return out


def language_spans(text: str | None, languages: Languages) -> list[tuple[str, str]]:
    """The same for a single text."""
    return spans_of(pa.array([text], pa.string()), languages)[0]


def label_spans(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Add ``spans``, the stretches of one language in each text; none without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("text", pa.string())]))

    def label(batch: pa.RecordBatch) -> Iterator[list]:
        found = spans_of(batch.column(text), shared.value)
        yield [pa.array([[{"lang": lang, "text": part} for lang, part in row] for row in found], kind)]

    return map_rows(docs, label, "spans array<struct<lang:string,text:string>>", reads=[text], keeps_read=True)


def held_out(parts: int, left_out: int, key: str = "doc_id"):
    """Whether a row is kept from training: by the checksum of its number as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == left_out, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, tables).withColumn("held_out", held_out(3, 1))
    languages = learn_languages(docs.where("not held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), languages)
    return found.select("doc_id", "held_out", "lang_pred", "score")
