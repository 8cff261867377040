"""Byte-level BPE: texts to token ids with character spans, and ids back to bytes.

The tokenizers library encodes Arrow batches. Its model works on characters, one for each
byte, so a rank file is turned into that alphabet first. Words repeat, so texts are cut at
single blanks, and each distinct piece of a few megabytes of text is looked up once; the split
pattern can never match across such a blank, hence the ids are those of the whole text. Ids of
words are kept for later texts, those of words with signs or line ends are put together anew.

Decoding joins the bytes of each id. A character that lies across several tokens comes
back whole from the bytes; in ``decoded_text`` an incomplete one shows as U+FFFD.

Null texts count as empty and give no ids; input columns named like an output column are
replaced; everything else is kept as it is, duplicates and ties included.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from feedpulse.llm.tables import map_rows, read_documents

#: Where a text is split before byte pairs are merged.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CACHED_PIECES = 500_000
#: Bytes of text whose distinct pieces are looked up together.
AT_ONCE = 1 << 22


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


def tokenizer_from_ranks(ranks: bytes) -> Tokenizer:
    """A tokenizer of a rank file (base64 token and rank in each line).

    Any two neighbours whose joined bytes are a token may merge, lowest rank first.
    """
    rank_of = {}
    for line in ranks.splitlines():
        if line:
            token, rank = line.split()
            rank_of[base64.b64decode(token)] = int(rank)
    letters = byte_characters()
    spell = {token: "".join(letters[b] for b in token) for token in rank_of}
    merges = [
        (spell[token[:cut]], spell[token[cut:]])
        for token in sorted(rank_of, key=rank_of.get)
        for cut in range(1, len(token))
        if token[:cut] in rank_of and token[cut:] in rank_of
    ]
    vocabulary = {spell[token]: rank for token, rank in rank_of.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class _Recent(dict):
    """Results of ``make`` for the keys asked for lately; others are made when asked for."""

    def __init__(self, make: Callable[[str], bytes | None]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes | None] = {}

    def __missing__(self, key: str) -> bytes | None:
        found = self.older[key] if key in self.older else self.make(key)
        if len(self) >= CACHED_PIECES:  # those unused since the last time are forgotten
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found

    def forget(self) -> None:
        self.clear()
        self.older = {}


class BytePairs:
    """Encodes and decodes with one tokenizer file, given as its content.

    A ``.json`` file of the tokenizers library or a rank file; strings of special tokens
    in a text are ordinary text.
    """

    def __init__(self, content: bytes):
        if content.lstrip()[:1] == b"{":
            self.tokenizer = Tokenizer.from_str(content.decode())
            self.tokenizer.encode_special_tokens = True
        else:
            self.tokenizer = tokenizer_from_ranks(content)
        self.letters = dict(enumerate(byte_characters()))
        self.pieces = _Recent(self._piece)
        self.starts = _Recent(self._start)
        byte_of = {letter: b for b, letter in enumerate(byte_characters())}
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.token_bytes = [
            bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode()
            for t in tokens
        ]
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.token_sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self.line_end = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        """Ids of a text, each match of the split pattern by itself."""
        return b"".join(
            self.packed[token.id]
            for match, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            for token in self.tokenizer.model.tokenize(match)
        )

    def _match(self, text: str) -> bytes:
        """Ids of a single match of the split pattern."""
        if text.isascii() and text.isprintable():  # all but the blank stand for themselves
            letters = text.replace(" ", self.letters[0x20])
        else:
            letters = text.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[token.id] for token in self.tokenizer.model.tokenize(letters)])

    def _start(self, piece: str) -> bytes:
        """Ids of a piece without blanks that stands behind a line's end or a word."""
        word = piece.rstrip(punctuation)
        if word and not word.isalpha():
            return self._whole(piece)
        if word and word != piece:
            return self.starts[word] + self.starts[piece[len(word) :]]
        return self._match(piece)

    def _piece(self, piece: str) -> bytes | None:
        """Ids of a piece behind a blank; None if white space at its ends makes neighbours matter."""
        if piece.isalpha():
            return self._match(" " + piece)
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        return self._whole(" " + piece)

    def _composed(self, piece: str) -> bytes | None:
        """As ``_piece``, from the ids of the words in the piece where these are enough."""
        word = piece.rstrip(punctuation)
        if word != piece and word.isalpha():  # one match of the pattern, and one of the signs behind it
            return self.pieces[word] + self.starts[piece[len(word) :]]
        if "\n" in piece:
            first, *lines = piece.split("\n")
            if piece.split() == [first, *lines]:
                # a line's end between two words is a match of its own
                return self._composed(first) + b"".join([self.line_end + self.starts[line] for line in lines])
        return self.pieces[piece]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        texts = pa.array(texts, pa.string()).fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return [ids for low, high in zip(cuts, cuts[1:]) for ids in self._encode(texts.slice(low, high - low))]

    def _encode(self, texts: pa.Array) -> list[bytes]:
        split = pc.split_pattern(texts, " ")
        rows = split.offsets.to_numpy() - split.offsets[0].as_py()
        pieces, behind = split.flatten(), np.ones(rows[-1], bool)
        behind[rows[:-1]] = False
        firsts = pieces.take(pa.array(rows[:-1])).to_pylist()
        found = pieces.filter(pa.array(behind)).dictionary_encode()
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary), " ")[0].as_py()
        ids = list(map(self._composed, distinct.split(" "))) if len(found) else []
        unclear = np.array([x is None for x in ids], bool)
        ids = [x or b"" for x in ids]

        # the ids of all pieces in a row, and where each text's begin and end
        at, rows = found.indices.to_numpy(), rows - np.arange(len(rows))
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        begins = np.cumsum(sizes) - sizes
        ends = np.append(0, np.cumsum(sizes[at]))
        places = np.arange(ends[-1]) + np.repeat(begins[at] - ends[:-1], sizes[at])
        joined = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = (4 * ends[rows]).tolist()
        split_anew = np.diff(np.append(0, np.cumsum(unclear[at]))[rows]) > 0
        out = []
        for row, (first, anew, more) in enumerate(zip(firsts, split_anew.tolist(), np.diff(rows).tolist())):
            if anew or more and (not first or first[-1].isspace()):
                out.append(self._whole(texts[row].as_py()))
            else:
                out.append(self._whole(first) + joined[bounds[row] : bounds[row + 1]])
        return out

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that ids stand for."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers))

    def spans(self, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one character of each token; parts of one character share it."""
        numbers = np.frombuffer(ids, "<u4")
        data = np.frombuffer(self.decode(ids), np.uint8)
        ends = np.cumsum(self.token_sizes[numbers])
        starts = ends - self.token_sizes[numbers]
        opens = np.append((data & 0xC0) != 0x80, True)
        before = np.concatenate([[0], np.cumsum(opens)])
        return before[starts] - ~opens[starts], before[ends]


@lru_cache(maxsize=2)
def load(content: bytes) -> BytePairs:
    """One instance for each tokenizer and Python process."""
    return BytePairs(content)


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(
    docs: DataFrame,
    tokenizer: bytes,
    text: str = "text",
    spans: bool = False,
    finish: Callable[[bytes], bytes] | None = None,
    keep_pieces: bool = True,
) -> DataFrame:
    """Replace ``text`` by ``token_ids`` (binary: little-endian unsigned 32-bit integers).

    With ``spans``, arrays ``char_start`` and ``char_end`` tell each token's characters.
    ``finish`` may repack each text's ids before they leave the task. Without ``keep_pieces``
    the Python processes, which later jobs use again, give the memory of encoded pieces back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch) -> Iterator[list]:
        pairs = load(shared.value)
        ids = pairs.encode(batch.column(text))
        columns = [pa.array(map(finish, ids) if finish else ids, pa.binary())]
        if spans:
            found = [pairs.spans(x) for x in ids]
            columns += [pa.array([x[k] for x in found], pa.list_(pa.int32())) for k in (0, 1)]
        yield columns

    added = "token_ids binary" + ", char_start array<int>, char_end array<int>" * spans
    def forget() -> None:
        pairs = load(shared.value)
        pairs.pieces.forget()
        pairs.starts.forget()

    return map_rows(docs, encode, added, reads=[text], done=None if keep_pieces else forget)


def decode_ids(encoded: DataFrame, tokenizer: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (the bytes) beside the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batch: pa.RecordBatch) -> Iterator[list]:
        pairs = load(shared.value)
        yield [pa.array([pairs.decode(x) for x in batch.column(ids).to_pylist()], pa.binary())]

    return map_rows(encoded, decode, "decoded binary", reads=[ids], keeps_read=True)


def decoded_text(column: str = "decoded"):
    """Decoded bytes as text, with U+FFFD for incomplete characters."""
    return F.decode(F.col(column), "UTF-8")


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    tokenizer = read_tokenizer("byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_documents(spark, tables).select("doc_id", "text"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
