"""Text helpers shared by the corpus operators: column expressions and byte-array hashing."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.session import materialize

#: The six characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Tables of at most this many rows (of a few numbers each) are broadcast; larger ones join by shuffle.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` would also change accented letters, and ``translate`` alone is slow."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def word_array(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; a null or blank text has none."""
    words = F.split(F.btrim(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(BLANKS)), BLANK_RUN)
    return F.filter(words, lambda w: w != "")


def join_counted(big: DataFrame, small: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with ``small`` broadcast if its counted rows are few, else by shuffle. ``small`` must be a written table."""
    return big.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of each doc_id: that with the smallest text, then the smallest other columns; null texts come last.

    Rows without an id all stay. Only ids are counted for this, and only rows whose
    id repeats are moved.
    """
    counted = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("copies"))
    repeated = materialize(counted.where("copies > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    order = F.struct(F.col("text").isNull().alias("missing"), F.struct("text", *rest).alias("row"))
    first = join_counted(docs, repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(order).alias("first"))
    first = materialize(first.select("doc_id", "first.row.*").select(*docs.columns), "first-rows")
    return join_counted(docs, repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first)


# --- hashing of byte arrays; all arithmetic is modulo 2^64 ---

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_IS_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, up to n."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        p = np.full(n, np.uint64(base))
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text (A-Z lower-cased), in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << (len(raw) + 1).bit_length())
    blank = _IS_BLANK[raw]
    edge = np.diff(np.concatenate(([True], blank, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        h = h * np.uint64(_MULTIPLIER) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(h))


def substring_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash (not yet mixed) per start of a ``length``-byte substring, by doubling."""
    n = len(raw) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, out, done, span, part = _BYTE_VALUES[raw], None, 0, 1, length
    while True:
        if part & 1:
            piece = power[done : done + n]
            out = piece.copy() if out is None else out * np.uint64(pow(_MULTIPLIER, span, 2**64)) + piece
            done += span
        part >>= 1
        if not part:
            return out
        power = power[:-span] * np.uint64(pow(_MULTIPLIER, span, 2**64)) + power[span:]
        span *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def pack_runs(owner: np.ndarray) -> bytes:
    """Successive equal numbers as (number, count) pairs."""
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return np.stack((owner[first], np.diff(np.append(first, len(owner)))), 1).tobytes()


def unpack_runs(packed: bytes) -> np.ndarray:
    runs = np.frombuffer(packed, np.int64).reshape(-1, 2)
    return np.repeat(runs[:, 0], runs[:, 1])
