"""How long pairs have been mismatched, over made-up feeds with known arrival days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cuadre.plans.reconciliation import mismatch_aging
from cuadre.sources.schemas import FEED_SCHEMAS


def test_streaks_longer_than_any_window(spark, scratch):
    as_of = dt.date(2026, 12, 31)

    def at(days_ago: int) -> dt.datetime:
        return dt.datetime.combine(as_of - dt.timedelta(days=days_ago), dt.time(5), tzinfo=dt.timezone.utc)

    def orig(loan, amount, days_ago):
        return loan, 1, None, Decimal(amount), "A", at(days_ago)

    def booked(loan, amount, days_ago):
        return loan, 1, None, Decimal(amount), "Norte", at(days_ago)

    feeds = {
        # 1: one-sided for 199 days, then mismatched; 2: agreed for a week; 3: only in the ledger; 4: agrees in the end
        "loan_originations": [orig(1, 9000, 199), orig(2, 9000, 60), orig(4, 9000, 90), orig(5, 10, 40)],
        "ledger_balances": [booked(1, 100, 50), booked(2, 9000, 60), booked(2, 100, 53), booked(3, 5000, 365), booked(4, 9000, 30), booked(5, 5000, 20)],
        "risk_parameters": [],
    }
    for name, rows in feeds.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    found = {r.LoanID: (r.days_mismatched, r.first_mismatched) for r in mismatch_aging(spark, scratch, as_of).collect()}
    assert found == {loan: (n + 1, as_of - dt.timedelta(days=n)) for loan, n in {1: 199, 2: 53, 3: 365, 5: 20}.items()}
