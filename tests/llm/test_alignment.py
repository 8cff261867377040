"""Token alignment against a brute-force version over single texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from feedpulse.llm import alignment
from feedpulse.llm.bytepairs import byte_characters, read_tokenizer
from feedpulse.llm.tables import stored
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "Hello world", "Hello world", "unbelievably long-winded words, isn't it?", "  two  spaces \n\n",
    "naïve café 🦊 中文字", "▁ is no space", "<s> <unk> <0x41> <|endoftext|>", "tab\tand more", "\n", "x" * 3000, "1234567 12",
]


def cut(text: str) -> tuple[list, list]:
    """Tokens of both tokenizers for a space and the text, as pairs of id and bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/{FILES[0]}"), SentencePieceProcessor(model_file=f"{folder}/{FILES[1]}")
    a.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_characters())}
    first = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    same = text and all(b"".join(x for _, x in side) == f" {text}".encode() for side in (first, second))
    return (first, second) if same else ([], [])


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Walk along both sides; a group ends where both do."""
    first, second = cut(text or "")
    groups, a, b, at_a, at_b = [], [], [], 0, 0
    while first or second:
        if at_a <= at_b:
            token, spelled = first.pop(0)
            a.append(token)
            at_a += len(spelled)
        else:
            token, spelled = second.pop(0)
            b.append(token)
            at_b += len(spelled)
        if at_a == at_b:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_groups_links_and_counts_equal_brute_force(spark):
    wanted = [groups_of(text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for groups in wanted for a, b in groups)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    contents = [read_tokenizer(name) for name in FILES]
    docs = spark.createDataFrame([*enumerate(TEXTS)], "n_links int, text string").selectExpr("n_links AS id", "text", "'x' AS Block")
    found = alignment.count_links(stored(alignment.align_tokens(docs.repartition(3), *contents)), alignment.load(*contents))
    rows = {row.id: row for row in found.collect()}
    assert len(rows) == len(TEXTS)
    for at, groups in enumerate(wanted):
        links = [(a[-1], b[-1]) for a, b in groups]
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert rows[at].groups_sha256 == (hashlib.sha256(spelled.encode()).hexdigest() if groups else "")
        assert (rows[at].n_a, rows[at].n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (rows[at].n_groups, rows[at].n_links) == (len(groups), len(links))
        assert rows[at].n_best == sum(counts[link] == best[link[1]] for link in links)
        assert rows[at].count_sum == sum(counts[link] for link in links)


def test_tokens_that_overlap_form_pairs():
    found = alignment.overlapping(np.array([2, 3, 1]), np.array([2, 1, 3]))
    assert [*zip(found.a.tolist(), found.b.tolist(), found.together.tolist())] == [
        (0, 0, True), (1, 1, False), (1, 2, False), (2, 2, True),
    ]
    assert (found.a_group.tolist(), found.b_group.tolist()) == ([0, 1, 1], [0, 1, 1])


def test_an_empty_table_stays_empty(spark):
    contents = [read_tokenizer(name) for name in FILES]
    docs = spark.createDataFrame([], "id int, text string")
    assert alignment.count_links(stored(alignment.align_tokens(docs, *contents)), alignment.load(*contents)).count() == 0
