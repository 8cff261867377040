"""Token ids against the tiktoken library, and the id files as an exact round trip."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
import tiktoken
from feedpulse.llm import bytepairs, idfiles

TEXTS = [
    None, "", " ", "  two  blanks ", "it's a test, isn't it?\nNew line.", "\tTab \n\n x", "日本語のテキスト 🎉é",
    "12345 a1b2", "wordword " * 3000, "!!!", "same", "same", "a b 　c", "x" * 5000,
]


@pytest.fixture(scope="module")
def reference():
    content = bytepairs.read_tokenizer("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding(
        "own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_ids_match_tiktoken_and_decode_to_the_text(spark, reference):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    tokenizer = bytepairs.read_tokenizer("byte_bpe_50k.tiktoken")
    found = bytepairs.decode_ids(bytepairs.encode_texts(docs, tokenizer), tokenizer).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_lines_and_signs_match_tiktoken(reference):
    pieces = ["end.", "Start", "'s", "don't", "x'", "...", "", "\u00a0", "\x1c", "a\u00a0b", "\x85", "é1", "e\u0301", "\u2028", "\t", "\r", "\x7f"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(pieces) + random.choice(["\n", " ", "\n", ""]) for _ in range(6)) for _ in range(20_000)]
    pairs = bytepairs.BytePairs(bytepairs.read_tokenizer("byte_bpe_50k.tiktoken"))
    for text, ids in zip(texts, pairs.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), repr(text)


def test_words_at_line_ends_need_no_split_of_their_own(monkeypatch):
    pairs = bytepairs.BytePairs(bytepairs.read_tokenizer("byte_bpe_50k.tiktoken"))
    whole = []
    monkeypatch.setattr(pairs, "_whole", lambda text, split=pairs._whole: whole.append(text) or split(text))
    pairs.encode(["One line.\nNext line,\nand\nmore"])
    assert whole == ["One"]


def test_words_with_signs_take_no_place_of_their_own(reference, monkeypatch):
    monkeypatch.setattr(bytepairs, "AT_ONCE", 40)
    pairs = bytepairs.BytePairs(bytepairs.read_tokenizer("byte_bpe_50k.tiktoken"))
    texts = ["A word, word.\nword! word", None, "", "word word,", " word", "a  word", "x" * 90, "a word"] * 3
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text or "")
    assert set(pairs.pieces) == {"word", ""}


def test_spans_share_a_character_that_is_split_over_tokens():
    pairs = bytepairs.BytePairs(bytepairs.read_tokenizer("byte_bpe_50k.tiktoken"))
    starts, ends = pairs.spans(pairs.encode(["a🎉b"])[0])
    assert starts.tolist()[0] == 0 and ends.tolist()[-1] == 3
    assert {(s, e) for s, e in zip(starts, ends)} <= {(0, 1), (1, 1), (1, 2), (2, 3)}


def test_no_code_is_longer_than_the_limit():
    counts = np.array([2**k for k in range(40)] + [0])
    lengths = idfiles.code_lengths(counts)
    assert lengths.max() == 16 and lengths[-1] == 0
    assert (0.5 ** lengths[:-1].astype(float)).sum() == 1


@pytest.mark.parametrize("count", [1, 255, 256, 257, 5000])
def test_codes_decode_what_they_encode(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 900
    codes = idfiles.Codes(idfiles.code_lengths(np.bincount(ids, minlength=900)))
    bits, checkpoints = codes.encode(ids)
    assert codes.decode(bits, checkpoints, count).tolist() == ids.tolist()


def test_blocks_decode_side_by_side():
    counts = [1, 256, 5000, 257, 3]
    blocks = [np.random.default_rng(count).zipf(1.3, count) % 900 for count in counts]
    codes = idfiles.Codes(idfiles.code_lengths(np.bincount(np.concatenate(blocks), minlength=900)))
    bits, checkpoints = zip(*map(codes.encode, blocks))
    assert codes.decode_blocks(bits, checkpoints, counts).tolist() == np.concatenate(blocks).tolist()


def test_files_follow_the_document_number(spark, reference):
    rows = [(7 * i % 100, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = idfiles.shared_folder(spark)
    idfiles.write_id_files(docs, bytepairs.read_tokenizer("byte_bpe_50k.json"), folder)
    found = {row.doc_id: row for row in idfiles.read_id_files(spark, folder).collect()}
    start = 0
    for doc, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*reference.encode_ordinary(text or ""), 0], "<u4")
        assert (found[doc].start, bytes(found[doc].token_ids)) == (start, ids.tobytes())
        start += len(ids)


def test_empty_tables_give_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = bytepairs.read_tokenizer("byte_bpe_50k.json")
    assert bytepairs.encode_texts(none, tokenizer).count() == 0
    folder = idfiles.shared_folder(spark)
    idfiles.write_id_files(none, tokenizer, folder)
    assert idfiles.read_id_files(spark, folder).count() == 0


def test_digests_of_stored_documents(spark, small):
    rows = bytepairs.token_round_trip(spark, small).collect()
    texts = {row.doc_id: row.text for row in bytepairs.read_documents(spark, small).collect()}
    files = {row.doc_id: row.n_tokens for row in idfiles.token_id_files(spark, small).collect()}
    assert len(rows) == len(texts) == len(files)
    for row in rows:
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert files[row.doc_id] == row.n_tokens + 1
