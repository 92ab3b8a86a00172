"""Connected components of a large undirected graph with DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) repeatedly re-links every node
towards the smallest node it can see, until each component is a star centred
on its smallest node. Each step is a grouped minimum plus a join, so a node
with millions of neighbours is handled by partial aggregation and adaptive
skew-join splitting rather than in one task. Edges are written to the shared
folder every round to keep the lineage short. Convergence takes O(log^2 n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.session import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) pairs, no self loops, no repeats."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's closed neighbourhood."""
    both = e.select(F.col("hi").alias("x"), F.col("lo").alias("y")).unionByName(
        e.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    linked = both.join(smallest, "x").where(F.col("y") > F.col("x"))
    return _canonical(linked.select(F.col("y").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy(F.col("hi").alias("x")).agg(F.min("lo").alias("m"))
    linked = e.join(smallest, e["hi"] == smallest["x"])
    return _canonical(
        linked.select(F.col("lo").alias("src"), F.col("m").alias("dst")).unionByName(
            smallest.select(F.col("x").alias("src"), F.col("m").alias("dst"))
        )
    )


def _fingerprint(e: DataFrame) -> tuple[int, int | None]:
    """Row count and sum of row hashes; equal for equal edge sets, whatever their order."""
    row = e.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component of every node that has at least one edge.

    ``edges`` has columns ``src`` and ``dst`` (any comparable type, no nulls).
    Returns ``node`` and ``component``, the smallest node of its component.
    """
    e = materialize(_canonical(edges), "components-edges")
    before = _fingerprint(e)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        e = materialize(_small_star(_large_star(e)), "components-edges")
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(roots).distinct()
