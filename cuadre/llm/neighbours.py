"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table of the index rounds a few random (normally distributed, hence 2-stable)
projections of a vector to cells. A query visits its own cell in every table and
then the cells next to it, in the order in which they are estimated to hold
neighbours: by the squared distances to the cell borders that must be crossed.
The candidates of all tables are merged and ranked by their exact inner
products. Vectors get one more component that makes their lengths equal, so the
largest inner products are the smallest distances. This is done in bands of
similar length, each with its own longest vector: scaled by a much longer one,
vectors would all fall almost into one point. A query whose cells hold too few
candidates is compared with every vector.

The defaults reach a recall above 0.9 for 20 neighbours on unit vectors of 64
nearly independent components, the hardest case; there a query visits cells with
most of the vectors. Clustered vectors need fewer ``probes``.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.session import materialize


@dataclass(frozen=True)
class Index:
    """Tables of the index, projections and cell width of each, and the cells that a query visits in each."""

    tables: int = 5
    projections: int = 6
    width: float = 2.0
    probes: int = 64
    seed: int = 17


#: Vectors and queries that one task compares.
ROWS, QUERIES = 10_000, 2_000
#: Longest to shortest vector of a band.
BAND = 2.0
FOUND = "query_id long, vec_id long, score double"


def probe_order(m: int, probes: int) -> np.ndarray:
    """The ``probes`` most promising sets of cell borders to cross, the empty set first; one column per border.

    The 2 ``m`` borders around a query are numbered from the nearest to the farthest,
    so number i and the i-th from the end belong to the same projection. The squared
    distance expected for each number gives one order that serves all queries.
    """
    near = np.arange(1, m + 1)
    far = near[::-1]
    costs = np.concatenate((near * (near + 1) / (4 * (m + 1) * (m + 2)), 1 - far / (m + 1) + far * (far + 1) / (4 * (m + 1) * (m + 2))))
    found, heap = [np.zeros(2 * m, np.int64)], [(float(costs[0]), (0,))]
    while heap and len(found) < probes:
        cost, crossed = heapq.heappop(heap)
        if not any(2 * m - 1 - i in crossed for i in crossed):
            found.append(np.isin(np.arange(2 * m), crossed).astype(np.int64))
        last = crossed[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (float(cost - costs[last] + costs[last + 1]), (*crossed[:-1], last + 1)))
            heapq.heappush(heap, (float(cost + costs[last + 1]), (*crossed, last + 1)))
    return np.array(found)


def lengths(x: np.ndarray) -> np.ndarray:
    """Length of every vector; squares of very large or small numbers do not leave the range."""
    peak = np.abs(x).max(1)
    return peak * np.sqrt(((x / peak[:, None]) ** 2).sum(1))


def longest_in_band(size: np.ndarray) -> np.ndarray:
    """For every length the largest of its band; a band spans a factor of ``BAND``, counted from the largest of all."""
    logs = np.log(size)
    band = np.floor((logs.max() - logs) / np.log(BAND)).astype(np.int64)
    longest = np.zeros(band.max() + 1)
    np.maximum.at(longest, band, size)
    return longest[band]


def search(x: np.ndarray, ids: np.ndarray, q: np.ndarray, query_ids: np.ndarray, k: int, index: Index) -> pd.DataFrame:
    """The ``k`` nearest candidates of every query among the vectors ``x``; fewer only if there are fewer vectors."""
    rng = np.random.default_rng(index.seed)
    m, dim = index.projections, x.shape[1]
    level = x / longest_in_band(lengths(x))[:, None]
    level = np.hstack((level, np.sqrt(np.maximum(0, 1 - (level**2).sum(1, keepdims=True)))))
    asked = np.hstack((q / lengths(q)[:, None], np.zeros((len(q), 1))))
    candidate = np.zeros((len(q), len(x)), bool)
    weights = 1021 ** np.arange(m, dtype=np.int64)  # cells as numbers
    crossed, step = probe_order(m, index.probes), np.concatenate((-weights, weights))
    for _ in range(index.tables):
        a, b = rng.standard_normal((dim + 1, m)), rng.uniform(0, index.width, m)
        cells, cell_of = np.unique(np.floor((level @ a + b) / index.width).astype(np.int64) @ weights, return_inverse=True)
        at = (asked @ a + b) / index.width
        own = np.floor(at).astype(np.int64)
        inside = at - own
        nearest_first = np.argsort(np.hstack((inside, 1 - inside)), axis=1, kind="stable")
        to = (own @ weights)[:, None] + step[nearest_first] @ crossed.T
        place = np.minimum(np.searchsorted(cells, to), len(cells) - 1)
        visited = np.zeros((len(q), len(cells)), bool)
        row, probe = np.nonzero(cells[place] == to)
        visited[row, place[row, probe]] = True
        candidate |= visited[:, cell_of]
    other = query_ids[:, None] != ids[None, :]
    candidate &= other
    few = candidate.sum(1) < k
    candidate[few] = other[few]
    rows = []
    for at in range(0, len(q), 256):
        scores = np.where(candidate[at : at + 256], q[at : at + 256] @ x.T, -np.inf)
        last = len(x) - min(k, len(x))
        floor = np.partition(scores, last, axis=1)[:, last]
        floor -= 1e-9 * np.abs(np.where(np.isfinite(floor), floor, 0))  # all that may tie with the k-th are ranked exactly
        for i, row in enumerate(scores, at):
            near = np.flatnonzero((row >= floor[i - at]) & candidate[i])
            exact = (x[near] * q[i]).sum(1)
            order = np.lexsort((ids[near], -exact))[:k]
            rows.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(rows, ignore_index=True)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, index: Index = Index()) -> DataFrame:
    """The ``k`` nearest vectors of every query by inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Vectors that are null, zero, or hold a
    null or a number that is not finite take no part, nor do rows without an id;
    only vectors of equal length are compared. A query is never its own
    neighbour. Ties go to the smaller vec_id. Of repeated rows of an id the smallest
    vector counts. A query gets
    fewer than ``k`` only if there are fewer other vectors.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    fit = f"vec_id is not null and embedding is not null and {finite} and exists(embedding, x -> x <> 0)"
    columns = ["cast(vec_id as long) vec_id", "cast(embedding as array<double>) v", "size(embedding) dim"]
    one = [F.min("v").alias("v"), F.min_by("dim", "v").alias("dim")]
    x = vectors.where(fit).selectExpr(*columns).groupBy("vec_id").agg(*one)
    # of equal vectors only the first k + 1 can be among the nearest
    copies = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    x = materialize(x.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    q = materialize(queries.where(fit).selectExpr(*columns).groupBy("vec_id").agg(*one), "queries")
    slices, blocks = -(-x.count() // ROWS) or 1, -(-q.count() // QUERIES) or 1

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        placed = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("dim", "slice", "block")

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(np.stack(a["v"]), a["vec_id"].to_numpy(), np.stack(b["v"]), b["vec_id"].to_numpy(), k, index)

    rows, asked = dealt(x, "slice", slices, "block", blocks), dealt(q, "block", blocks, "slice", slices)
    found = rows.cogroup(asked).applyInPandas(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of one embedding in twenty, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
