"""Intermediate tables hold only what cannot be computed again from their other columns."""

from __future__ import annotations

from cuadre.config import DETAIL_COLUMNS
from cuadre.plans.portfolio import run_portfolio
from cuadre.streaming.incremental import ReconciledTable
from tests.feeds import edge_feeds


def test_staged_rows_hold_no_derived_columns_and_no_arrival_times(spark, scratch):
    run = run_portfolio(*edge_feeds(spark), scratch)
    stored = spark.read.parquet(f"{scratch}/enriched").columns
    derived = {"difference", "abs_difference", "mismatch", "anomaly", "Risk_Mismatch_Score", "PD_bucket"}
    assert stored == [c for c in DETAIL_COLUMNS if c not in derived]
    assert run.detail.columns == list(DETAIL_COLUMNS)
    assert run.detail.where("mismatch").count() == 5


def test_reconciled_parts_hold_no_comparison(spark, scratch):
    originations, ledger, _ = edge_feeds(spark)
    table = ReconciledTable(spark, scratch)
    table.update(originations, ledger.limit(0), 0)
    table.update(originations.limit(0), ledger, 1)
    assert not {"difference", "abs_difference", "mismatch"} & set(spark.read.parquet(f"{scratch}/parts").columns)
    assert table.read().where("mismatch").count() == 5
