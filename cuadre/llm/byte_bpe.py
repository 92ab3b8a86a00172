"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

A BPE encoding can be read left to right: the encoding of a prefix ends with the
one vocabulary token that is a suffix of the prefix and that the merges would
leave standing next to the token before it. The merges are compiled into a
transducer over bytes whose transitions carry that border condition; conditions
are worked out when an input first needs them. All readings that are still open
advance together, each settling after a lookahead of at most the longest token,
and a piece of text becomes a single remembered transition once it was read. The merge ranks, the split pattern and the texts
are parameters; vocabularies are read, never trained.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import itertools
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cuadre.llm.text import documents

#: Pieces of text that are encoded separately: contractions, then runs of letters, digits, others, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts in Latin letters only are split by the standard library, with the same classes spelled out up to this character.
LATIN_END = 0x250
#: Bounds of one worker's memory, some 150 MB at most: pieces and borders of one generation, and the longest piece kept.
MAX_PIECES, MAX_PIECE_CHARS, MAX_BORDERS = 300_000, 64, 300_000
_NEVER = 1 << 40

OUTPUT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Recent(dict):
    """Remembers what ``make`` gives for a key, in two generations of ``size`` entries; what is used again stays."""

    def __init__(self, make: Callable[[Any], Any], size: int):
        super().__init__()
        self.make, self.size = make, size
        self.older: dict[Any, Any] = {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Transducer:
    """Encodes one piece of bytes at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.moves: dict[int, int] = {}  # state << 8 | byte: next state
        self.ends: list[int] = [-1]  # the token that a state completes
        for token, rank in ranks.items():
            state = 0
            for byte in token:
                nxt = self.moves.setdefault(state << 8 | byte, len(self.ends))
                if nxt == len(self.ends):
                    self.ends.append(-1)
                state = nxt
            self.ends[state] = rank
        self.stands = Recent(self._stand, MAX_BORDERS)

    def _stand(self, border: int) -> bool:
        """Whether the merges leave two tokens (left << 32 | right) side by side, unmerged across their border."""
        a, b = self.tokens[border >> 32], self.tokens[border & 0xFFFFFFFF]
        return self._merged_cut(a + b) == len(a)

    def _merged_cut(self, piece: bytes) -> int:
        """Border of the two tokens into which the merges turn ``piece``, or -1 if they leave another number."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        rank = self.ranks.get
        scores = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := min(scores)) < _NEVER:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i < len(scores):
                scores[i] = rank(parts[i] + parts[i + 1], _NEVER)
            if i:
                scores[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
        return len(parts[0]) if len(parts) == 2 else -1

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        n, move, ends, stands = len(piece), self.moves.get, self.ends, self.stands
        last = [-1] * (n + 1)  # the token that ends the encoding of each prefix
        for start in range(n):
            state, at, before = 0, start, last[start] << 32
            while at < n and (state := move(state << 8 | piece[at])) is not None:
                at += 1
                token = ends[state]
                if token >= 0 and last[at] < 0:
                    if not start:
                        last[at] = token
                        continue
                    if stands[before | token]:
                        last[at] = token
        out = []
        while n:
            out.append(last[n])
            n -= len(self.tokens[last[n]])
        return out[::-1]


def _latin_class(keep: Callable[[str], bool]) -> str:
    return "".join(f"\\u{c:04x}" for c in range(LATIN_END) if keep(chr(c)))


def latin_pattern(pattern: str) -> str:
    """The same split pattern for the standard library: property classes become lists of Latin characters."""
    pattern = pattern.replace(r"\p{L}", "\0L").replace(r"\p{N}", "\0N").replace(r"\s", "\0S").replace(r"\S", "[^\0S]")
    pattern = regex.sub(r"(?<!\[\^?(?:\0[LNS])*)\0[LNS]", lambda m: f"[{m[0]}]", pattern)
    for name, keep in (
        ("L", lambda c: unicodedata.category(c)[0] == "L"),
        ("N", lambda c: unicodedata.category(c)[0] == "N"),
        ("S", lambda c: c.isspace() and not "\x1c" <= c <= "\x1f"),
    ):
        pattern = pattern.replace(f"\0{name}", _latin_class(keep))
    return pattern


class Encoder:
    """Maps texts to their ids as little-endian 32-bit integers, remembering short pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.pieces = Recent(self._encode_piece, MAX_PIECES)
        self.split_any = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.split_latin = re.compile(latin_pattern(pattern)).findall
        self.beyond_latin = re.compile(f"[^\\0-\\u{LATIN_END - 1:04x}]").search

    def split(self, text: str) -> list[str]:
        return (self.split_any if self.beyond_latin(text) else self.split_latin)(text)

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", self.transducer.encode(piece.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        known, new = self.pieces, self._encode_piece
        return b"".join([known[p] if len(p) <= MAX_PIECE_CHARS else new(p) for p in self.split(text)])


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], at_once: int = 1) -> Iterator[str]:
    """Text as it becomes certain, ``at_once`` tokens at a time: bytes of an unfinished character wait for the next ones.

    Bytes that cannot belong to valid UTF-8 become the replacement character.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for some in itertools.batched(ids, at_once):
        if text := machine.decode(b"".join([tokens[i] for i in some])):
            yield text
    if text := machine.decode(b"", True):
        yield text


def decoded_sha256(ids: Iterable[int], tokens: dict[int, bytes]) -> str:
    """Digest of the decoded text in UTF-8, fed piece by piece."""
    digest = hashlib.sha256()
    for text in decode_stream(ids, tokens, 4096):
        digest.update(text.encode())
    return digest.hexdigest()


_ENCODERS: dict[tuple[str, str], Encoder] = {}


def _encoder(lines: tuple[str, bytes], pattern: str) -> Encoder:
    """This worker process's encoder; its states serve all later tasks too."""
    name, content = lines
    if (name, pattern) not in _ENCODERS:
        ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in content.splitlines() if x.strip())}
        _ENCODERS[name, pattern] = Encoder(ranks, pattern)
    return _ENCODERS[name, pattern]


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256, decoded_sha256 and ids (little-endian
    32-bit integers). A null text counts as empty: no tokens. Rows are
    independent: repeated rows and null ids are returned as they come. The rank
    file is read where the job is submitted and sent to the tasks once.
    """
    with open(rank_file, "rb") as f:
        content = f.read()
    lines = docs.sparkSession.sparkContext.broadcast((hashlib.sha256(content).hexdigest(), content))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value, pattern)
        tokens = encoder.transducer.tokens
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows: list[tuple[int, str, str, bytes]] = []
                for text in part.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    numbers = array("I")
                    numbers.frombytes(ids)
                    rows.append((len(numbers), hashlib.sha256(ids).hexdigest(), decoded_sha256(numbers, tokens), ids))
                counts, of_ids, of_text, raw = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text), pa.array(raw, pa.binary())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(encode, OUTPUT)


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes, per document."""
    return encode_documents(documents(spark, data_dir), default_rank_file()).drop("ids")


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: the ids of every document, as little-endian 32-bit integers, with counts and digests."""
    return encode_documents(docs, default_rank_file())
