"""The reconciled table after each batch equals a reconciliation of everything received so far."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.reconcile import reconcile
from cuadre.sources.feeds import read_feeds
from cuadre.streaming.incremental import ReconciledTable, incremental_reconciliation
from tests.oracle import rows_of


def _rows(df):
    return rows_of(df.collect())


def test_table_is_current_after_every_batch_and_rerun(spark, odd_dir, scratch):
    originations, ledger, _ = read_feeds(spark, odd_dir)
    few = F.coalesce("LoanID", F.lit(0)) % 40 == 0
    sides = [df.where(few).withColumn("batch", F.pmod(F.xxhash64("extracted_at", "ClienteID"), F.lit(3))).cache() for df in (originations, ledger)]
    table = ReconciledTable(spark, scratch, hot_key_rows=50)
    assert table.read() is None
    # a batch of one feed only, batches of both, and one that runs twice as after a stop
    for batch, takes in enumerate([(0, None), (1, 0), (None, 1), (2, 2)]):
        new = [df.where(F.col("batch") == (-1 if k is None else k)).drop("batch") for df, k in zip(sides, takes)]
        for _ in range(1 + batch // 3):
            table.update(*new, batch)
        so_far = [(0,), (0, 1), (0, 1), (0, 1, 2)][batch], [(), (0,), (0, 1), (0, 1, 2)][batch]
        expected = reconcile(*[df.where(F.col("batch").isin(*k)).drop("batch") if k else df.limit(0).drop("batch") for df, k in zip(sides, so_far)])
        assert table.read().columns == expected.columns
        assert _rows(table.read()) == _rows(expected)
    untouched = spark.read.parquet(f"{scratch}/parts/batch=3")
    keys = reduce(DataFrame.union, [df.where("batch = 2").select("LoanID", "ClienteID") for df in sides]).distinct()
    assert untouched.select("LoanID", "ClienteID").distinct().exceptAll(keys).isEmpty()


def test_streams_resume_with_what_landed_since(spark, odd_dir, scratch):
    feeds = read_feeds(spark, odd_dir)[:2]
    folders = [f"{scratch}/{name}" for name in ("originations", "ledger")]
    few, late = F.coalesce("LoanID", F.lit(0)) % 40 == 1, F.xxhash64("extracted_at") % 2 == 0
    for part in (late, ~late):
        for df, folder in zip(feeds, folders):
            df.where(few & part).write.mode("append").parquet(folder)
        found = incremental_reconciliation(spark, *folders, f"{scratch}/job")
    assert _rows(found) == _rows(reconcile(*[df.where(few) for df in feeds]))
