"""Exact quantiles against a brute-force sort, through the multi-round path."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from cuadre.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, q):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    h = (len(v) - 1) * q
    i = math.floor(h)
    j = min(i + 1, len(v) - 1)
    return v[i] + (h - i) * (v[j] - v[i])


@pytest.fixture(scope="module")
def groups(spark):
    rnd = random.Random(5)
    rows = []
    # Made-up values: a heavy-tailed group, a group of ties, a one-value group, a null group key.
    for _ in range(3000):
        rows.append(("heavy", rnd.lognormvariate(8, 2)))
    for _ in range(500):
        rows.append(("ties", float(rnd.choice([0, 0, 0, 1000, 1000.5]))))
    rows.append(("single", 42.0))
    for _ in range(700):
        rows.append((None, rnd.uniform(-5, 5)))
    rows += [("heavy", None), ("heavy", float("nan")), ("ties", None)]
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("v", T.DoubleType())])
    return rows, spark.createDataFrame(rows, schema).repartition(7)


@pytest.mark.parametrize("limit", [10, 100, 10**9])
def test_grouped_quantiles_equal_sorted_values(groups, limit):
    rows, df = groups
    probs = [0.0, 0.37, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, by=["g"], candidate_limit=limit, num_buckets=8).collect()
    assert len(got) == 4 * len(probs)
    for r in got:
        values = [v for g, v in rows if g == r.g]
        assert r.value == brute(values, r.quantile), (r.g, r.quantile)
        assert r.num_values == sum(1 for v in values if v is not None and not math.isnan(v))


def test_global_quantile_on_empty_input(spark):
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.99]).collect() == []


def test_approx_quantiles_within_rank_error(groups):
    rows, df = groups
    got = {r.g: r for r in approx_quantiles(df, "v", [0.5, 0.99], by=["g"], accuracy=1000).collect()}
    heavy = sorted(v for g, v in rows if g == "heavy" and v is not None and not math.isnan(v))
    n = len(heavy)
    for q, value in zip([0.5, 0.99], got["heavy"].quantiles):
        at_most = sum(1 for x in heavy if x <= value)
        below = sum(1 for x in heavy if x < value)
        assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n
