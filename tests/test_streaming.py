"""Streaming jobs on a small landing folder built by the test from made-up ledger rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.operators.history import late_rows
from cuadre.operators.reconcile import reconcile
from cuadre.plans.validation import ledger_rules, split_valid
from cuadre.sources.schemas import LEDGER_SCHEMA
from cuadre.streaming import jobs
from tests.feeds import edge_feeds
from tests.oracle import rows_of

D = Decimal


def _ledger_rows():
    base = dt.datetime(2026, 12, 1, 4, 0)
    rows = []
    for day in range(6):
        at = base + dt.timedelta(days=day)
        rows += [
            (1, 10, dt.date(2026, 11, 30) + dt.timedelta(days=day), D("10000.00"), "Norte", at),
            (2, 20, dt.date(2026, 10, 1), D("24.13"), " Sur", at),
            (None, 80, None, None, None, at),
            (7, 70, dt.date(2026, 11, 30), D("-100.00"), "Sur", at),
            (7, 70, dt.date(2026, 11, 30), D("-100.00"), "Sur", at),
        ]
    return rows


@pytest.fixture()
def landing(spark, scratch):
    ledger = spark.createDataFrame(_ledger_rows(), LEDGER_SCHEMA)
    days = sorted({r[5].date() for r in _ledger_rows()})
    for i, day in enumerate(days):
        part = ledger.where(F.to_date("extracted_at") == F.lit(day))
        part.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/landing/slice-{i:03d}")
    return f"{scratch}/landing/slice-*/*.parquet", ledger


def test_stream_reconciliation_equals_batch(spark, landing, scratch):
    path, ledger = landing
    originations = edge_feeds(spark)[0]
    got = jobs.ledger_reconciliation(spark, path, originations, f"{scratch}/job")
    want = reconcile(originations, ledger).where("_merge <> 'left_only'")
    assert got.columns == want.columns
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stop_and_resume_writes_each_row_once(spark, landing, scratch):
    path, ledger = landing
    originations = edge_feeds(spark)[0]
    got = jobs.ledger_reconciliation_stop_and_resume(spark, path, originations, f"{scratch}/job")
    want = reconcile(originations, ledger).where("_merge <> 'left_only'")
    assert rows_of(got.collect()) == rows_of(want.collect())
    # A third start with nothing new landed adds nothing.
    again = jobs.ledger_reconciliation(spark, path, originations, f"{scratch}/job")
    assert again.count() == want.count()


def test_dedupe_keeps_one_copy(spark, landing, scratch):
    path, ledger = landing
    got = jobs.dedupe_ledger_stream(spark, path, f"{scratch}/job")
    assert rows_of(got.collect()) == rows_of(ledger.distinct().collect())


def test_dedupe_loses_no_row_when_old_files_land_last(spark, landing, scratch):
    _, ledger = landing
    for i, back in enumerate(range(8, -1, -2)):
        days = ledger.where(F.dayofmonth("extracted_at").between(back, back + 1))
        days.coalesce(1).write.parquet(f"{scratch}/newest-first/slice-{i}")
    got = jobs.dedupe_ledger_stream(spark, f"{scratch}/newest-first/*/*.parquet", f"{scratch}/job", max_files_per_trigger=1)
    assert rows_of(got.collect()) == rows_of(ledger.distinct().collect())


def test_a_batch_takes_all_landed_files(spark, landing, scratch):
    path, _ = landing
    jobs.quarantine_ledger_stream(spark, path, f"{scratch}/job")
    assert spark.read.parquet(f"{scratch}/job/clean").select("batch_id").distinct().count() == 1


def test_late_alerts_and_quarantine(spark, landing, scratch):
    path, ledger = landing
    alerts = jobs.late_ledger_alerts_stream(spark, path, f"{scratch}/alerts")
    assert rows_of(alerts.collect()) == rows_of(late_rows(ledger, "Fecha").collect())
    quarantined = jobs.quarantine_ledger_stream(spark, path, f"{scratch}/quarantine")
    _, bad = split_valid(ledger, "ledger_balances", ledger_rules())
    assert rows_of(quarantined.collect()) == rows_of(bad.collect())
    clean = spark.read.parquet(f"{scratch}/quarantine/clean").drop("batch_id")
    assert clean.count() + quarantined.count() == ledger.count()


def test_daily_extract_kpis(spark, landing, scratch):
    path, _ = landing
    got = {r.window_start.date(): r for r in jobs.daily_extract_kpis_stream(spark, path, f"{scratch}/job").collect()}
    assert len(got) == 6
    first = got[dt.date(2026, 12, 1)]
    assert (first.num_rows, first.num_loans, first.num_null_balance) == (5, 3, 1)
    assert first.total_balance == D("9824.13")


def test_watermark_closes_windows_and_drops_late_rows(spark, landing, scratch):
    path, ledger = landing
    # A made-up re-sent row for 1 December lands after all other days.
    late = spark.createDataFrame(
        [(9, 90, dt.date(2026, 11, 30), D("1.00"), "Norte", dt.datetime(2026, 12, 1, 5, 0))], LEDGER_SCHEMA
    )
    late.coalesce(1).write.parquet(f"{scratch}/landing/slice-999")
    got = jobs.windowed_counts_stream(spark, path, f"{scratch}/windows", allowed_delay="2 days", max_files_per_trigger=1).collect()
    by_window = {}
    for r in got:
        by_window[r.window_start.date()] = by_window.get(r.window_start.date(), 0) + r.num_rows
    # Newest arrival 6 December 04:00, so the watermark stands at 4 December 04:00:
    # windows ending by then are final, later ones stay open.
    assert by_window == {dt.date(2026, 12, 1): 5, dt.date(2026, 12, 2): 5, dt.date(2026, 12, 3): 5}
    per_day = {(r.window_start.date(), r.accounting_date): r.num_rows for r in got}
    assert per_day[(dt.date(2026, 12, 1), dt.date(2026, 11, 30))] == 3


def test_bounded_state_counts_in_order_arrivals_exactly(spark, landing, scratch):
    path, _ = landing
    exact = jobs.daily_extract_kpis_stream(spark, path, f"{scratch}/exact").collect()
    bounded = jobs.daily_extract_kpis_stream(spark, path, f"{scratch}/bounded", state_retention="2 days").collect()
    assert rows_of(exact) == rows_of(bounded)
