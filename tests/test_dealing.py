"""Rows dealt out by key: tasks of bounded size, and the same results with and without crowded keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuadre.operators import dealing
from cuadre.operators.quality import duplicate_keys
from cuadre.operators.reconcile import _key_counts


def test_parts_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    assert [dealing.parts_by_key(spark.range(n), "id")[0] for n in (0, 100, 1001)] == [1, 1, 11]


def test_only_crowded_buckets_are_told_apart(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 300, 7).otherwise(F.col("id")).alias("k"))
    assert dealing.parts_by_key(rows, "k", 1000)[1] is None
    crowded = dealing.parts_by_key(rows, "k", 300)[1]
    assert rows.where(crowded).where("k = 7").count() == 300
    assert rows.where(crowded).count() < 350


@pytest.mark.parametrize("hot", [2, 1_000_000])
def test_repeated_keys_are_counted_alike_if_crowded(spark, hot):
    rows = spark.createDataFrame(
        [(1, float("nan")), (1, float("nan")), (1, None), (2, 0.5), (3, 0.5), (3, 0.5), (None, 1.0), (None, 1.0)], "LoanID long, x double"
    )
    assert sorted(map(tuple, duplicate_keys(rows, hot_key_rows=hot).collect())) == [(1, 3, 2), (3, 2, 1)]


def test_keys_are_counted_one_by_one_only_if_some_are_hot(spark):
    left = spark.createDataFrame([(1,)] * 4 + [(None,)] * 5 + [(2,)], "a long")
    right = spark.createDataFrame([(1,), (3,)], "b long")
    assert _key_counts(left, right, [("a", "b")], True, 6) is None
    assert sorted(map(tuple, _key_counts(left, right, [("a", "b")], True, 4).fillna(-1).collect())) == [(-1, 5, 0), (1, 4, 1)]
    assert sorted(map(tuple, _key_counts(left, right, [("a", "b")], False, 4).collect())) == [(1, 4, 1)]
