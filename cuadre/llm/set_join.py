"""Near-duplicate texts by an exact, size-aware Jaccard join of their word n-grams.

Equal sets are merged first. Two other sets can only be similar if few members
differ, which gives both kinds of key:

* Small sets enumerate all fixed-size subsets of their first members (by hash
  order); similar sets share one of these subsets.
* Large sets are dealt into more cells than members can differ, so similar sets
  have a cell with equal content; inverted lists from cell contents to sets are
  scanned for them.

The size at which one gives way to the other is where the keys cost least on
the given sizes. Sets that share keys, and whose sizes and sketches allow them to be
similar, form families; within a family every pair is compared exactly, in blocks, and only the links that connect components leave
the task, so a group of copies never becomes a table of pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.text import documents, join_counted, mix, one_row_per_id, shingle_set
from cuadre.operators.graph import connected_components
from cuadre.session import materialize

#: Members of the enumerated subsets, and sets of a family that one task compares with as many others.
SUBSET, BLOCK = 2, 2048
#: Members of the sets whose keys a task holds before it sends them, and sets among them that make a key a crowded one.
MEMBERS_HELD, CROWD = 400_000, 1000
#: Most members of a share, on average; more would fill the sketch.
SHARE = 350
#: A share of a set as sent with its keys: id, number of keys, size of the set, number of its shares, and sketch.
SET = np.dtype([("id", "<i8"), ("keys", "<i4"), ("n", "<i4"), ("shares", "<i4"), ("sketch", "<u8", 4)])


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word n-grams are similar if 100 * intersection >= percent * union."""

    words: int = 5
    percent: int = 80
    boundary: int = field(default=0)  # largest size whose subsets are enumerated

    def prefix(self, n: int) -> int:
        """How many first members of a set of size n hold ``SUBSET`` members of any similar set's first ones."""
        return n - -(-self.percent * n // 100) + SUBSET

    @lru_cache(maxsize=None)
    def level(self, n: int) -> int:
        """Size class; a similar set of larger size is in the same class or the next."""
        low, level = 1, 0
        while (low := low * 100 // self.percent + 1) <= n:
            level += 1
        return level

    @lru_cache(maxsize=None)
    def cells(self, level: int) -> tuple[int, int, int]:
        """Shares that the sets of a class are dealt into, cells of a share, and how many of those may be empty without being used.

        Members that differ between similar sets are at most an even part in one of the
        shares, which then has a cell with equal content.
        """
        low = 1
        for _ in range(level):
            low = low * 100 // self.percent + 1
        high = low * 100 // self.percent
        shares = -(-high // SHARE)
        differ = 2 * high * (100 - self.percent) // (100 + self.percent) // shares
        empty = 2 + math.ceil(3 * (differ + 1) * math.exp(-low / shares / (differ + 1)))
        return shares, differ + 1 + empty, empty

    def subset_keys(self, members: np.ndarray) -> np.ndarray:
        first = members[: self.prefix(len(members))]
        pairs = np.array(list(combinations(range(len(first)), SUBSET)), np.int64).reshape(-1, SUBSET)
        return mix(first[pairs[:, 0]] * np.uint64(3) + mix(first[pairs[:, 1]]))

    @lru_cache(maxsize=None)
    def cuts(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes at which the cells of all shares start, but the first, and a number for each cell's place."""
        shares, cells, _ = self.cells(level)
        starts = [(k << 64) // (shares * cells) for k in range(1, shares * cells)]
        return np.array(starts, np.uint64), mix(np.arange(shares * cells, dtype=np.uint64) + np.uint64(level << 48))

    def cell_keys(self, members: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Members and keys of each share; sorted members lie cell after cell."""
        shares, cells, empty = self.cells(level)
        starts, places = self.cuts(level)
        ends = np.concatenate(([0], np.searchsorted(members, starts), [len(members)]))
        sums = np.append(np.uint64(0), np.cumsum(mix(members)))[ends]
        keys = mix(sums[1:] - sums[:-1] + places).reshape(shares, cells)
        filled = (ends[1:] > ends[:-1]).reshape(shares, cells)
        for share in range(shares):
            some = filled[share]
            mine = members[ends[share * cells] : ends[(share + 1) * cells]]
            yield mine, keys[share][some] if cells - some.sum() <= empty else keys[share]

    def levels(self, n: int) -> tuple[int, ...]:
        """Size classes in which a set of size n gets keys; -1 stands for enumerated subsets."""
        small = (-1,) if 0 < n <= self.boundary else ()
        return small + ((self.level(n), self.level(n) + 1) if n * 100 > self.boundary * self.percent else ())

    def keys(self, members: np.ndarray) -> Iterator[tuple[tuple[int, int], int, np.ndarray, np.ndarray]]:
        """((size class, share), number of shares, members of the share, its keys); similar sets have a key in common in a share that differs little."""
        for level in self.levels(len(members)):
            if level < 0:
                yield (-1, 0), 1, members, np.unique(self.subset_keys(members))
                continue
            for share, (mine, keys) in enumerate(self.cell_keys(members, level)):
                yield (level, share), self.cells(level)[0], mine, keys


def cheapest_boundary(sizes: dict[int, int], rule: Similarity) -> int:
    """The boundary with the fewest keys for sets of these sizes (size: how many sets)."""
    small = {n: c * math.comb(rule.prefix(n), SUBSET) for n, c in sizes.items() if n}
    large = {n: c * sum(math.prod(rule.cells(rule.level(n) + k)[:2]) for k in (0, 1)) for n, c in sizes.items() if n}

    def cost(b: int) -> int:
        return sum(v for n, v in small.items() if n <= b) + sum(v for n, v in large.items() if n * 100 > b * rule.percent)

    return min(sorted({0, *(n for n in sizes if rule.prefix(n) < 40)}), key=cost)


def key_lanes(sizes: dict[int, int], rule: Similarity) -> dict[tuple[int, int], tuple[float, float]]:
    """Start and width, between 0 and 1, of the stretch that each (size class, share) gets for its keys.

    Widths follow the number of keys, so equal cuts of the whole are equal work, and
    the keys of one share of a set fall into few cuts.
    """
    load: Counter[tuple[int, int]] = Counter()
    for n, count in sizes.items():
        for level in rule.levels(n):
            shares, keys = rule.cells(level)[:2] if level >= 0 else (1, math.comb(rule.prefix(n), SUBSET))
            for share in range(shares):
                load[level, share] += count * keys
    total, start, lanes = load.total(), 0, {}
    for lane, keys in sorted(load.items()):
        lanes[lane] = (start / total, keys / total)
        start += keys
    return lanes


def _sets(docs: DataFrame, words: int, make: Callable[[int, np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """Rows that ``make`` gives for the id and the set of each text."""
    names = [f.split()[0] for f in schema.split(",")]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                made = [make(i.as_py(), shingle_set(t.as_py(), words)) for i, t in zip(part.column(0), part.column(1))]
                columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else sum(c, []) for c in zip(*made)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(rows, schema)


def _signature(i: int, members: np.ndarray) -> tuple:
    one, two = (int(x.sum(dtype=np.uint64).view(np.int64)) for x in (members, mix(members ^ np.uint64(1))))
    return [i], [len(members)], [one], [two]


def _packed(i: int, members: np.ndarray) -> tuple:
    return [i], [members.tobytes()]


def _sketch(members: np.ndarray) -> np.ndarray:
    """256 parity bits; two sketches differ in at most as many bits as their sets differ in members."""
    odd = np.bincount(((members >> np.uint64(8)) & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _may_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets can be similar and differ by no more than an even part in this share; true for size 0, which stands for many."""
    n, m = a["n"].astype(np.int64), b["n"].astype(np.int64)
    differ = np.bitwise_count(a["sketch"] ^ b["sketch"]).sum(-1, dtype=np.int64)
    fits = (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & (differ * a["shares"] * (100 + percent) <= (n + m) * (100 - percent))
    return fits | (n == 0) | (m == 0)


def signed_keys(i: int, members: np.ndarray, rule: Similarity) -> list[tuple]:
    """(id, size, shares, sketch, (size class, share), keys) for each share of a set."""
    return [(i, len(members), shares, _sketch(mine), lane, keys) for lane, shares, mine, keys in rule.keys(members)] if len(members) else []


def pack_keys(held: list[tuple], parts: int, hot: int, lanes: dict) -> tuple[list[tuple[int, bytes, bytes]], np.ndarray]:
    """Keys of ``signed_keys`` dealt out by their place on the lanes, as rows (part, keys, sets), and edges between sets.

    Sets that share a key with at least ``hot`` others are connected here, and only the
    first one is sent for that key, with size 0.
    """
    sets = np.zeros(2 * len(held), SET)
    for at, (i, n, shares, sketch, _, _) in enumerate(held):
        sets[2 * at : 2 * at + 2] = (i, 0, n, shares, sketch)
    sets["n"][1::2] = 0
    keys = np.concatenate([h[-1] for h in held])
    owner = np.repeat(np.arange(len(held)) * 2, [len(h[-1]) for h in held])
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    first = np.append(True, keys[1:] != keys[:-1])
    count = np.diff(np.append(np.flatnonzero(first), len(keys)))
    crowded = np.repeat(count > hot, count)
    next_one = np.flatnonzero(crowded & ~first)
    edges = np.unique(np.stack((sets["id"][owner[next_one - 1]], sets["id"][owner[next_one]]), 1), axis=0)
    owner = owner + crowded
    keys, owner = keys[first | ~crowded], owner[first | ~crowded]
    start, width = np.array([lanes.get(h[-2], (0.0, 1.0)) for h in held]).T
    place = start[owner // 2] + width[owner // 2] * (keys / 2.0**64)
    part = np.minimum(place * parts, parts - 1).astype(np.int64)
    order = np.argsort(part * len(sets) + owner)
    keys, owner, ends = keys[order].astype(np.uint32), owner[order], np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p, (a, b) in enumerate(zip(ends, ends[1:])):
        if b > a:
            at, counts = np.unique(owner[a:b], return_counts=True)
            sent = sets[at]
            sent["keys"] = counts
            rows.append((p, keys[a:b].tobytes(), sent.tobytes()))
    return rows, edges


def connect_keys(keys: np.ndarray, sets: np.ndarray, percent: int) -> np.ndarray:
    """Edges that connect all sets which share a key and may be similar; ``sets`` lists the owners of successive keys."""
    at = np.repeat(np.arange(len(sets)), sets["keys"])
    order = np.lexsort((sets["n"][at], keys))
    keys, at = keys[order], at[order]
    same = keys[1:] == keys[:-1]
    fits = np.zeros(len(same), bool)
    fits[same] = _may_link(sets[at[:-1][same]], sets[at[1:][same]], percent)
    edges = [np.stack((at[:-1][fits], at[1:][fits]), 1)]
    # neighbours that do not fit may still be connected with other sets of their list
    starts = np.flatnonzero(np.append(True, ~same))
    broken = np.logical_or.reduceat(np.append(same & ~fits, False), starts)
    ends = np.append(starts[1:], len(at))
    lists = np.flatnonzero(broken & (ends - starts > 2))
    lists = lists[np.unique(np.add.reduceat(mix(at.astype(np.uint64) + np.uint64(1)), starts)[lists], return_index=True)[1]]
    for a, b in zip(starts[lists], ends[lists]):
        left, front = at[a:b], []
        while len(left):
            if not front:
                front, left = [left[0]], left[1:]
            one = front.pop()
            near = _may_link(sets[one], sets[left], percent)
            found, left = left[near], left[~near]
            front += found.tolist()
            edges.append(np.stack((np.full(len(found), one), found), 1))
    return np.unique(sets["id"][np.concatenate(edges)], axis=0)


def _shared_keys(docs: DataFrame, rule: Similarity, lanes: dict[tuple[int, int], tuple[float, float]]) -> DataFrame:
    """Edges (src, dst) that connect all sets which have a key in common and may be similar by size and sketch.

    Without the sketches, texts that share a frequent passage would hang together by
    chance keys. Keys travel packed, with the sizes and sketches of their sets.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    names = ["part", "keys", "sets"]

    def pack(held: list[tuple], number: int) -> pa.RecordBatch:
        rows, edges = pack_keys(held, parts, CROWD, lanes)
        rows.append((-1 - number % parts, b"", edges.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=names)

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId()
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                members = shingle_set(text.as_py(), rule.words)
                held += signed_keys(i.as_py(), members, rule)
                size += len(members)
                if size >= MEMBERS_HELD:
                    yield pack(held, number)
                    held, size = [], 0
        if held:
            yield pack(held, number)

    def connect(table: pa.Table) -> pa.Table:
        sent = b"".join(table.column("sets").to_pylist())
        if table.column("part")[0].as_py() < 0:
            edges = np.frombuffer(sent, np.int64).reshape(-1, 2)
        else:
            edges = connect_keys(np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32), np.frombuffer(sent, SET), rule.percent)
        return pa.table([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["src", "dst"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    packed = texts.mapInArrow(keyed, "part int, keys binary, sets binary")
    return packed.groupBy("part").applyInArrow(connect, "src long, dst long")


def linked(a: pd.DataFrame, b: pd.DataFrame, percent: int) -> list[tuple[int, int, int]]:
    """Links between the sets of two blocks (or within one, if ``a is b``).

    Returns (id, id, 0) for links that connect components, and (id, id, number of
    linked documents) for each set.
    """
    within = a is b
    a = a.sort_values("members", key=lambda m: m.str.len(), ignore_index=True)
    b = a if within else b.sort_values("members", key=lambda m: m.str.len(), ignore_index=True)
    both = a if within else pd.concat([a, b], ignore_index=True)
    ids, copies = both["id"].to_numpy(), both["copies"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in both["members"]]
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(int(numbers.max()) + 1, np.int32)
    ends = starts + sizes
    first = 0 if within else len(a)
    root = list(range(len(both)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    rows, degree = [], np.zeros(len(both), np.int64)
    for i in range(len(a)):
        # sorted by size, the sets that are neither too small nor too large lie together
        low = first + np.searchsorted(sizes[first:] * 100, sizes[i] * percent, "left")
        high = first + np.searchsorted(sizes[first:] * percent, sizes[i] * 100, "right")
        if low >= high:
            continue
        others = np.arange(low, high)
        mine = numbers[starts[i] : ends[i]]
        marked[mine] = 1
        common = np.add.reduceat(marked[numbers[starts[low] : ends[high - 1]]], starts[others] - starts[low])
        marked[mine] = 0
        near = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
        near = near[ids[near] != ids[i]]
        degree[i] += copies[near].sum()
        if not within:
            degree[near] += copies[i]
        for j in near.tolist():
            if (x := top(i)) != (y := top(j)):
                root[max(x, y)] = min(x, y)
                rows.append((int(ids[i]), int(ids[j]), 0))
    return rows + [(int(i), int(i), int(d)) for i, d in zip(ids, degree) if d]


def similar_sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Components of similar texts: doc_id, n_shingles, component_id, n_links.

    ``component_id`` is the smallest doc_id reachable by links and ``n_links`` the
    number of other documents linked with this one. A text without words has an
    empty set and no link. Rows without an id are left out, repeated rows count
    once.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    signed = _sets(docs, rule.words, _signature, "doc_id long, n long, s1 long, s2 long")
    signed = materialize(signed.groupBy("doc_id").agg(F.min(F.struct("n", "s1", "s2")).alias("s")).select("doc_id", "s.*"), "sets")
    same = ["n", "s1", "s2"]
    kinds = signed.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    members = materialize(signed.join(kinds, same, "left").select("doc_id", "n", F.coalesce("id", "doc_id").alias("id"), "copies"), "set-members")
    sizes = {r["n"]: r["c"] for r in kinds.groupBy("n").agg(F.count("*").alias("c")).collect()}
    rule = Similarity(rule.words, rule.percent, cheapest_boundary(sizes, rule))

    repeats = materialize(members.where("doc_id <> id").select("doc_id"), "set-copies")
    singles = join_counted(docs, repeats, "doc_id", "left_anti")
    families = connected_components(_shared_keys(singles, rule, key_lanes(sizes, rule)))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    counted = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    families = materialize(families.join(counted, "family").join(members.select("doc_id", "copies"), "doc_id"), "set-families")

    texts = join_counted(docs, families.select("doc_id"), "doc_id", "left_semi")
    packed = _sets(texts, rule.words, _packed, "doc_id long, members binary")
    placed = join_counted(packed, families, "doc_id", "inner").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", F.col("doc_id").alias("id"), "copies", "members")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        i, j = int(group["i"].iloc[0]), int(group["j"].iloc[0])
        a, b = group[group["block"] == i].reset_index(drop=True), group[group["block"] == j].reset_index(drop=True)
        rows = linked(a, a if i == j else b, rule.percent) if len(a) and len(b) else []
        return pd.DataFrame(rows, columns=["src", "dst", "links"])

    links = materialize(met.groupBy("family", "i", "j").applyInPandas(compare, "src long, dst long, links long"), "set-links")
    components = connected_components(links.select("src", "dst")).select(F.col("node").alias("id"), "component")
    degrees = links.where("src = dst").groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    out = members.join(components, "id", "left").join(degrees, "id", "left")
    return out.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word n-grams overlap by at least 90 percent."""
    return similar_sets(documents(spark, data_dir), Similarity(words=3, percent=90))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: of each group of near-duplicates (five words, 80 percent) keep the document with the smallest id.

    Of repeated rows of one id only the first by text, then by the other columns, stays.
    """
    docs = one_row_per_id(docs)
    found = similar_sets(docs, Similarity()).where("component_id <> doc_id").select("doc_id")
    return join_counted(docs, materialize(found, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
