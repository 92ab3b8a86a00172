"""Exact removal of repeated substrings by a distributed sort of suffixes.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier in the
corpus. Suffixes that start such strings are compared by a key of their leading
bytes. Splitters sampled from the keys deal the suffixes into ranges; each range
is sorted on its own, and a range knows from the splitter below it whether its
first string began in the range before, so even one string with a large share of
all suffixes spreads over many tasks.

Most suffixes cannot repeat, and most of the others lie in long copies, so three
such sorts narrow the work down:

1. substrings of ``GRAM`` bytes at places chosen by content: a string of
   ``LENGTH`` bytes holds at least one, so one that holds an unrepeated substring
   is unique;
2. the stretches left, cut by content: a stretch that starts earlier is repeated
   as a whole, and no other copy needs it;
3. every suffix that is left.

Only keys, positions and spans are moved, and no texts but those of repeated ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import BROADCAST_ROWS, documents, mix, one_row_per_id, pack_runs, substring_hashes, unpack_runs, window_minima
from cuadre.session import materialize

LENGTH = 100
#: Length of the chosen substrings; one starts in every LENGTH - GRAM + 1 bytes, where their ANCHOR-byte parts are smallest.
GRAM, ANCHOR = 56, 12
#: Bytes of text hashed together, and documents sampled for the splitters.
CHUNK_BYTES, SAMPLED_DOCUMENTS = 8_000_000, 2_000
BROADCAST_BYTES = 64_000_000

SPANS = "doc_id long, spans binary, rest binary"
_EMPTY = np.zeros((0, 2), np.int64)

#: Gives the positions and keys of a text, from its bytes and the spans to look at.
Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Gives two lists of spans from length, positions, marks and the spans looked at.
Finish = Callable[[int, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _ends_smallest(raw: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """Starts of the ``length``-byte substrings whose smallest ``anchor``-byte part is their first or last one."""
    parts = mix(substring_hashes(raw, anchor))
    width = length - anchor + 1
    if len(parts) < width:
        return np.zeros(0, np.int64)
    least = window_minima(parts, width)
    return np.flatnonzero((parts[: len(least)] == least) | (parts[width - 1 :] == least))


def gram_keys(raw: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Substrings chosen by content."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = _ends_smallest(raw, GRAM, ANCHOR)
    return at, mix(substring_hashes(raw, GRAM)[at])


def may_repeat(length: int, at: np.ndarray, repeated: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of starts whose strings hold repeated substrings only."""
    starts = length - LENGTH + 1
    if starts <= 0 or not repeated.any():
        return _EMPTY, _EMPTY
    alone = at[~repeated]
    change = np.zeros(starts + 1, np.int64)
    np.add.at(change, np.clip(alone - (LENGTH - GRAM), 0, starts), 1)
    np.add.at(change, np.clip(alone + 1, 0, starts), -1)
    return _EMPTY, _runs(np.cumsum(change)[:starts] == 0)


def _runs(keep: np.ndarray) -> np.ndarray:
    """(first, end) of every run of true values."""
    edge = np.diff(np.concatenate(([False], keep, [False])).astype(np.int8))
    return np.stack((np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)), 1)


def stretch_keys(raw: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each span of starts cut by content; the key covers all bytes of the strings that start in the cut."""
    places, keys = [], []
    for a, b in spans.tolist():
        part = raw[a : b + LENGTH - 1]
        cuts = np.union1d([0], _ends_smallest(part, LENGTH, LENGTH // 3))
        ends = np.append(cuts[1:], b - a) + LENGTH - 1
        places.append(cuts + a)
        keys.append(np.array([_digest(part[s:e]) for s, e in zip(cuts.tolist(), ends.tolist())], np.uint64))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(keys)


def _digest(part: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(part.tobytes(), digest_size=8).digest(), "little")


def stretches(length: int, at: np.ndarray, repeated: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of starts in repeated stretches, and in the others."""
    found: list[list[tuple[int, int]]] = [[], []]
    ends = np.append(at[1:], 0)
    last = np.searchsorted(at, spans[:, 1], "left") - 1
    ends[last] = spans[:, 1]
    for a, b, again in zip(at.tolist(), ends.tolist(), repeated.tolist()):
        rows = found[0 if again else 1]
        if rows and rows[-1][1] == a:
            a = rows.pop()[0]
        rows.append((a, b))
    return tuple(np.array(f, np.int64).reshape(-1, 2) for f in found)


def suffix_keys(raw: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every start in the spans, with a key of the bytes that lead its suffix."""
    places = [np.arange(a, b) for a, b in spans.tolist()]
    keys = [mix(substring_hashes(raw[a : b + LENGTH - 1], LENGTH)) for a, b in spans.tolist()]
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(keys)


def repeated_starts(length: int, at: np.ndarray, repeated: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the starts that are marked."""
    again = at[repeated]
    if not len(again):
        return _EMPTY, _EMPTY
    breaks = np.flatnonzero(np.diff(again) > 1)
    return np.stack((again[np.append(0, breaks + 1)], again[np.append(breaks, len(again) - 1)] + 1), 1), _EMPTY


class Splitters:
    """Bounds between ranges of (key, document), ascending."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray, ranges: int):
        order = np.lexsort((docs, keys))
        picked = order[np.linspace(0, len(order), ranges + 1).astype(int)[1:-1]] if len(order) else order
        self.keys, self.docs = keys[picked], docs[picked]

    def range_of(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Range of each suffix: that of the first splitter not below it."""
        at = np.searchsorted(self.keys, keys, "left")
        end = np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(end > at):  # equal to a splitter's key: the document decides
            at[i] += np.searchsorted(self.docs[at[i] : end[i]], docs[i], "left")
        return at


def mark_range(keys: np.ndarray, docs: np.ndarray, below: int | None, above: int | None, earlier: bool) -> np.ndarray:
    """Which suffixes of a range repeat an earlier one, or (``earlier`` false) any one.

    Keys are sorted as a whole, then equal ones by document and place. ``below``
    and ``above`` are the keys of the range's splitters: strings with the lower
    key began in the range before; those with the upper one may go on after it.
    """
    order = np.lexsort((np.arange(len(keys)), docs, keys))
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:]] = same
    if not earlier:
        marks[order[:-1]] |= same
        if above is not None:
            marks |= keys == np.uint64(above)
    if below is not None:
        marks |= keys == np.uint64(below)
    return marks


_CHUNK = "part long, range int, keys binary, docs binary, more binary"


def _sort_suffixes(docs: DataFrame, keys_of: Keys, finish: Finish, earlier: bool) -> DataFrame:
    """One pass: key the texts of ``docs`` (doc_id, text, spans), sort by ranges, and finish each text with its marks."""
    spark = docs.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def keyed(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for i, text, spans in zip(part.column(0), part.column(1), part.column(2)):
            raw = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
            looked = np.frombuffer(spans.as_py() or b"", np.int64).reshape(-1, 2)
            yield i.as_py(), raw, looked, *keys_of(raw, looked)

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, _, _, keys in keyed(batch):
                some = keys[:: max(1, len(keys) // 50)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(np.full(len(some), i, np.int64))], names=["key", "doc_id"])

    total = docs.select("doc_id").count()
    few = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(max(1, total // SAMPLED_DOCUMENTS))) == 0)
    seen = few.mapInArrow(sample, "key long, doc_id long").toPandas()
    bounds = spark.sparkContext.broadcast(Splitters(seen["key"].to_numpy(np.int64).view(np.uint64), seen["doc_id"].to_numpy(np.int64), ranges))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ids = np.array([h[0] for h in held], np.int64)
            counts = np.array([len(h[3]) for h in held], np.int64)
            keys = np.concatenate([h[4] for h in held])
            owner = np.repeat(ids, counts)
            target = bounds.value.range_of(keys, owner)
            order = np.argsort(target, kind="stable")
            edges = np.searchsorted(target[order], np.arange(ranges + 1))
            name, rows = task << 32 | number, []
            for r in np.flatnonzero(np.diff(edges)).tolist():
                mine = order[edges[r] : edges[r + 1]]
                rows.append((name, r, keys[mine].tobytes(), pack_runs(owner[mine]), b""))
            # what puts the marks back in place: ids, lengths, counts, spans, positions, ranges
            steps = np.diff(np.concatenate([h[3] for h in held]), prepend=0).astype(np.int32)
            lengths = np.array([len(h[1]) for h in held], np.int64)
            spans = [len(h[2]) for h in held]
            head = np.concatenate((ids, lengths, counts, np.array(spans, np.int64), *[h[2].ravel() for h in held]))
            rows.append((name, -1 - name % ranges, target.astype(np.int32).tobytes(), steps.tobytes(), np.append(len(ids), head).tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)

        for batch in batches:
            for row in keyed(batch):
                if len(row[3]):
                    held.append(row)
                    size += len(row[1])
                if size >= CHUNK_BYTES:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()

    def mark(table: pa.Table) -> pa.Table:
        number = table.column("range")[0].as_py()
        if number < 0:
            return table
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        owners = np.concatenate([unpack_runs(d.as_py()) for d in table.column("docs")])
        edge = bounds.value.keys
        below = int(edge[number - 1]) if 0 < number <= len(edge) else None
        above = int(edge[number]) if number < len(edge) else None
        marks = mark_range(np.concatenate(keys), owners, below, above, earlier)
        parts = np.split(marks, np.cumsum([len(k) for k in keys])[:-1])
        nothing = pa.array([b""] * len(parts), pa.binary())
        packed = pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())
        return pa.table([table.column("part"), table.column("range"), packed, nothing, nothing], names=_NAMES)

    def gather(table: pa.Table) -> pa.Table:
        marks, own = {}, None
        for row in table.to_pylist():
            if row["range"] < 0:
                own = row
            else:
                marks[row["range"]] = np.frombuffer(row["keys"], np.uint8)
        target, at = np.frombuffer(own["keys"], np.int32), np.cumsum(np.frombuffer(own["docs"], np.int32), dtype=np.int64)
        head = np.frombuffer(own["more"], np.int64)
        n, head = int(head[0]), head[1:]
        ids, lengths, counts, spans, looked = head[:n], head[n : 2 * n], head[2 * n : 3 * n], head[3 * n : 4 * n], head[4 * n :].reshape(-1, 2)
        marked = np.zeros(len(target), bool)
        order = np.argsort(target, kind="stable")
        edges = np.searchsorted(target[order], np.arange(ranges + 1))
        for r, bits in marks.items():
            mine = order[edges[r] : edges[r + 1]]
            marked[mine] = np.unpackbits(bits, count=len(mine)).astype(bool)
        rows = []
        ends, span_ends = np.cumsum(counts), np.cumsum(spans)
        for k in range(n):
            part, seen = slice(ends[k] - counts[k], ends[k]), looked[span_ends[k] - spans[k] : span_ends[k]]
            found, rest = finish(int(lengths[k]), at[part], marked[part], seen)
            if len(found) or len(rest):
                rows.append((int(ids[k]), found.astype(np.int64).tobytes(), rest.astype(np.int64).tobytes()))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["doc_id", "spans", "rest"])

    marked = docs.mapInArrow(deal, _CHUNK).groupBy("range").applyInArrow(mark, _CHUNK)
    return materialize(marked.groupBy("part").applyInArrow(gather, SPANS), "suffix-spans")


_NAMES = ["part", "range", "keys", "docs", "more"]
_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _with_spans(docs: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with their spans; these are broadcast only below a counted number of rows and bytes."""
    size = spans.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.length("spans")), F.lit(0)).alias("bytes")).first()
    small = size["rows"] <= BROADCAST_ROWS // 2 and size["bytes"] <= BROADCAST_BYTES
    return docs.join(F.broadcast(spans) if small else spans, "doc_id", how)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes that a repeated string covers: doc_id, spans (pairs of 64-bit first and end), for texts that have any.

    A string repeats if it also starts in a smaller doc_id, or earlier in the same
    text. ``docs`` has a doc_id, unique and not null, and a text.
    """
    first = _sort_suffixes(docs.select("doc_id", "text", F.lit(b"").alias("spans")), gram_keys, may_repeat, earlier=False)
    look = first.select("doc_id", F.col("rest").alias("spans"))
    second = _sort_suffixes(_with_spans(docs, look).select("doc_id", "text", "spans"), stretch_keys, stretches, earlier=True)
    look = second.where(F.length("rest") > 0).select("doc_id", F.col("rest").alias("spans"))
    third = _sort_suffixes(_with_spans(docs, look).select("doc_id", "text", "spans"), suffix_keys, repeated_starts, earlier=True)
    both = second.where(F.length("spans") > 0).select("doc_id", "spans").unionByName(third.select("doc_id", "spans"))
    return materialize(both.groupBy("doc_id").agg(F.array_join(F.collect_list(F.hex("spans")), "").alias("spans")), "repeated-spans")


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes that repeated strings of ``LENGTH`` bytes cover.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (bytes: a cut
    may fall inside a character). A null text is empty. Rows without an id are left
    out. Repeated rows of one id count once, with their smallest text: it alone is
    compared with other documents, and the result has one row for the id.
    """
    docs = one_row_per_id(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    spans = repeated_spans(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [_cut(*(c.as_py() for c in row)) for row in zip(*batch.slice(at, 500).columns)]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in RESULT.split(", ")])

    return _with_spans(docs, spans, "left").select("doc_id", "text", "spans").mapInArrow(cut, RESULT)


def _cut(doc_id: int, text: str | None, spans: str | None) -> tuple[int, int, int, int, str, bytes]:
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts = np.frombuffer(bytes.fromhex(spans or ""), np.int64).reshape(-1, 2)
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, np.minimum(starts[:, 0], len(raw)), 1)
    np.add.at(change, np.minimum(starts[:, 1] + LENGTH - 1, len(raw)), -1)
    gone = np.cumsum(change)[:-1] > 0
    kept = raw[~gone].tobytes()
    return doc_id, len(raw), int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest(), kept


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and a digest of what stays of every document."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
