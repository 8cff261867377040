"""Near duplicates, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
import time

import pytest
from feedpulse.llm import contamination, lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIGNLESS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def alike(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, chains of small edits, shared passages, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(3))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", "  ", "One two", "one TWO", "a b c d e", "a b c d e f"]
    for _ in range(25):
        words = [word() for _ in range(draw.randint(5, 120))]
        for _ in range(draw.randint(1, 6)):
            texts.append(" ".join(words) + ("\n" + passage if draw.random() < 0.3 else ""))
            words[draw.randrange(len(words))] = word()
    draw.shuffle(texts)
    return [*enumerate(texts, 3)]


def components(rows) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked number of each document, from all pairs."""
    sets = {doc: runs(text) for doc, text in rows}
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and alike(sets[a], sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {doc: low if x == high else x for doc, x in label.items()}
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def test_lines_go_if_an_earlier_one_matches(spark, rows):
    seen, expected = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            found = runs(line)
            if found:
                if not any(alike(found, old) for old in seen):
                    kept.append(line)
                seen.append(found)
            else:
                kept.append(line)
        expected[doc] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, line string")
    found = lines.remove_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {row.doc_id: row.text for row in found.collect()} == expected


def test_more_lines_at_once_than_fit_a_key(spark):
    count = (1 << 20) + 5
    text = "\n".join(f"a b c d {i}" for i in range(count)) + "\na b c d 7"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(row) for row in lines.repeated_lines(docs).select("doc_id", "line").collect()] == [(1, count)]


def test_rows_without_or_with_the_same_number_keep_lines_of_their_own(spark):
    often = "this line stands in every one of the texts"
    texts = [(None, "x"), (None, "y"), (7, "x"), (7, "z"), (8, "w")]
    rows = [(doc, f"{often}\nonly text {at}{name} holds these words\n{often}") for at, (doc, name) in enumerate(texts)]
    found = lines.remove_repeated_lines(spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string")).collect()
    assert sum(often in row.text for row in found) == 1
    for at, (doc, name) in enumerate(texts):
        assert sum(row.doc_id == doc and f"only text {at}{name} holds" in row.text for row in found) == 1 + (at == 4)


def test_many_repeated_lines_in_one_text_are_cut_at_once(spark):
    text = "\n".join(["one line of six words here"] * 100_000)
    found = lines.remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    began = time.monotonic()
    assert [row.text for row in found.collect()] == ["one line of six words here"]
    assert time.monotonic() - began < 20


def test_words_inside_benchmark_windows(spark, rows):
    items = [(1, "Zz y1 x " * 6), (2, "short item"), (3, None), (4, "..."), (5, rows[20][1]), (5, rows[20][1])]
    texts = [*rows, (900, "so a SHORT, item! here"), (901, "pre " + "zz y1 x " * 5 + "end"), (902, "zz y1 x zz")]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = SIGNLESS.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    expected = {}
    for doc, text in texts:
        words = SIGNLESS.findall((text or "").translate(LOWER))
        spots = [(i, w) for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i : i + len(w)]) == w]
        hit = {k for i, w in spots for k in range(i, i + len(w))}
        expected[doc] = (len(words), len(hit), sorted({x for _, w in spots for x in windows[w]}))
    found = contamination.find_contamination(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in found.collect()} == expected
