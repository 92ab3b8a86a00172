"""The audit sample is reproducible, independent of partitioning and close to its fraction."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cuadre.operators.sampling import bernoulli_keep
from cuadre.plans.analysis import stratified_audit_sample
from cuadre.plans.reports import mismatched_rows
from tests.oracle import rows_of


def test_same_seed_same_sample(spark, odd_dir):
    a = stratified_audit_sample(spark, odd_dir, fraction=0.05, seed=3)
    b = stratified_audit_sample(spark, odd_dir, fraction=0.05, seed=3)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_partitioning_does_not_change_the_draw(spark):
    df = spark.range(20_000).withColumn("k", F.col("id") % 7)
    keep = bernoulli_keep([F.col("id")], 0.1, seed=9)
    one = {r.id for r in df.coalesce(1).where(keep).collect()}
    many = {r.id for r in df.repartition(13).where(keep).collect()}
    assert one == many
    assert abs(len(one) - 2000) <= 4 * math.sqrt(20_000 * 0.1 * 0.9) + 1


def test_sample_counts_per_centre_are_binomial(spark, odd_dir):
    f = 0.2
    sample = stratified_audit_sample(spark, odd_dir, fraction=f, seed=1)
    population = mismatched_rows(spark, odd_dir)
    n = {r.CentroCosto: r["count"] for r in population.groupBy("CentroCosto").count().collect()}
    k = {r.CentroCosto: r["count"] for r in sample.groupBy("CentroCosto").count().collect()}
    for centre, size in n.items():
        assert abs(k.get(centre, 0) - size * f) <= 4 * math.sqrt(size * f * (1 - f)) + 1, centre
    assert sample.columns == population.columns


def test_the_sample_does_not_depend_on_where_files_lie(spark, odd_dir, scratch):
    for feed in ("loan_originations", "ledger_balances", "risk_parameters"):
        spark.read.parquet(f"{odd_dir}/{feed}.parquet").repartition(5).write.parquet(f"{scratch}/{feed}.parquet")
    here = stratified_audit_sample(spark, odd_dir, fraction=0.1, seed=3)
    there = stratified_audit_sample(spark, scratch, fraction=0.1, seed=3)
    assert here.count() > 0
    assert rows_of(here.collect()) == rows_of(there.collect())
