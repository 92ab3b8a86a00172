"""Current-state tables: one part per arrival day; reruns, stops and compaction change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cuadre.operators.history import CurrentStateTable, latest_per_key
from cuadre.plans.current_state import LEDGER_KEYS, LEDGER_ORDER, ORIGINATION_KEYS, ORIGINATION_ORDER, ledger_current_state_merge
from cuadre.sources.feeds import read_feeds
from tests.oracle import rows_of


def _rows(df):
    return rows_of(df.collect())


def test_one_batch_per_arrival_day_and_reruns(spark, odd_dir, scratch):
    _, ledger, _ = read_feeds(spark, odd_dir)
    want = _rows(latest_per_key(ledger, LEDGER_KEYS, LEDGER_ORDER))
    days = sorted(r[0] for r in ledger.select(F.to_date("extracted_at")).distinct().collect())
    table = CurrentStateTable(spark, f"{scratch}/ledger", LEDGER_KEYS, LEDGER_ORDER)
    early = ledger.where(F.to_date("extracted_at") <= F.lit(days[len(days) // 2]))
    table.merge(early)  # a run that stopped half way
    table.merge(ledger)
    assert table.days() == days
    assert _rows(table.read().select(*ledger.columns)) == want
    for day in (days[0], days[-1]):
        table.merge(ledger.where(F.to_date("extracted_at") == F.lit(day)))
        assert _rows(table.read().select(*ledger.columns)) == want


def test_compaction_keeps_the_table_and_takes_late_days(spark, odd_dir, scratch):
    originations, _, _ = read_feeds(spark, odd_dir)
    cut = originations.agg(F.percentile_approx("extracted_at", 0.5)).first()[0]
    table = CurrentStateTable(spark, f"{scratch}/orig", ORIGINATION_KEYS, ORIGINATION_ORDER, drop_null_keys=True)
    assert table.read() is None
    table.merge(originations.where(F.col("extracted_at") >= F.lit(cut)))
    table.compact()
    assert table.days() == []
    # A stopped compaction left a base without its marker.
    originations.limit(5).write.parquet(f"{scratch}/orig/base-2")
    table.merge(originations.where(F.col("extracted_at") < F.lit(cut)))
    expected = latest_per_key(originations, ORIGINATION_KEYS, ORIGINATION_ORDER, drop_null_keys=True)
    assert _rows(table.read().select(*originations.columns)) == _rows(expected)
    table.compact()
    assert table.base_version() == 2
    assert _rows(table.read().select(*originations.columns)) == _rows(expected)


def test_two_deliveries_of_a_day_both_survive(spark, scratch):
    # made-up loans
    at = dt.datetime(2026, 5, 4, 8, tzinfo=dt.timezone.utc)
    rows = [(1, 10, at), (2, 20, at + dt.timedelta(hours=5)), (1, 11, at + dt.timedelta(hours=6)), (3, 30, at + dt.timedelta(days=1))]
    feed = spark.createDataFrame(rows, "LoanID long, amount long, extracted_at timestamp")
    table = CurrentStateTable(spark, f"{scratch}/days", ["LoanID"], ["extracted_at", "amount"])
    for loan, amount in ((1, 10), (2, 20), (1, 11), (3, 30), (1, 10)):
        table.merge(feed.where((F.col("LoanID") == loan) & (F.col("amount") == amount)))
    assert sorted((r.LoanID, r.amount) for r in table.read().collect()) == [(1, 11), (2, 20), (3, 30)]


def test_a_second_run_takes_new_arrivals_only(spark, odd_dir, scratch):
    _, ledger, _ = read_feeds(spark, odd_dir)
    days = sorted(r[0] for r in ledger.select(F.to_date("extracted_at")).distinct().collect())[-9:]
    recent, last = ledger.where(F.to_date("extracted_at") >= F.lit(days[0])), F.to_date("extracted_at") == F.lit(days[-1])
    recent.where(~last | (F.col("LoanID") % 2 == 0)).write.parquet(f"{scratch}/feed/ledger_balances.parquet")
    ledger_current_state_merge(spark, f"{scratch}/feed", f"{scratch}/table")
    files = set(spark.read.parquet(f"{scratch}/table/after-0").inputFiles())
    ledger_current_state_merge(spark, f"{scratch}/feed", f"{scratch}/table")
    assert set(spark.read.parquet(f"{scratch}/table/after-0").inputFiles()) == files
    # the rest of the last day lands
    recent.where(last & ~F.coalesce(F.col("LoanID") % 2 == 0, F.lit(False))).write.mode("append").parquet(f"{scratch}/feed/ledger_balances.parquet")
    assert _rows(ledger_current_state_merge(spark, f"{scratch}/feed", f"{scratch}/table")) == _rows(latest_per_key(recent, LEDGER_KEYS, LEDGER_ORDER))
    kept = {f for f in files if f"arrival_day={days[-1]}" not in f}
    assert kept and kept < set(spark.read.parquet(f"{scratch}/table/after-0").inputFiles())
