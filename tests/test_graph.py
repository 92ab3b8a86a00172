"""Connected components against union-find on made-up graphs."""

from __future__ import annotations

import random

import pytest

from cuadre.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def graphs():
    rnd = random.Random(3)
    chain = [(i, i + 1) for i in range(60)]  # long diameter
    star = [(1000, 1000 + i) for i in range(1, 80)]  # one hub with many neighbours
    reversed_chain = [(5000 - i, 5000 - i - 1) for i in range(40)]
    scattered = [(rnd.randint(10_000, 10_400), rnd.randint(10_000, 10_400)) for _ in range(300)]
    return {"chain": chain, "star": star, "reversed": reversed_chain, "mixed": chain + star + scattered + [(7, 7)]}


@pytest.mark.parametrize("name", sorted(graphs()))
def test_components_match_union_find(spark, name):
    edges = graphs()[name]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {k: v for k, v in union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == want
