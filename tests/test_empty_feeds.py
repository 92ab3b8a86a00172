"""Every job runs on empty feeds and gives the stated empty-input results."""

from __future__ import annotations

import pytest

from cuadre.plans import analysis as ana
from cuadre.plans import capital as cap
from cuadre.plans import matching as mat
from cuadre.plans import portfolio as run
from cuadre.plans import reconciliation as rec
from cuadre.plans import reports as rep
from cuadre.plans import trend as trd
from tests.feeds import empty_feeds


@pytest.fixture(scope="module")
def empty_dir(spark):
    from cuadre.session import fresh_work_dir

    folder = fresh_work_dir(spark, "empty-feeds")
    for name, df in zip(("loan_originations", "ledger_balances", "risk_parameters"), empty_feeds(spark)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_kpis_are_zero(spark, empty_dir):
    k = rep.portfolio_kpis(spark, empty_dir).first().asDict()
    assert all(v == 0 for v in k.values()), k


def test_thresholds_are_null(spark, empty_dir):
    exact = rep.anomaly_threshold(spark, empty_dir).first()
    assert exact.threshold is None and exact.num_values == 0
    approx = rep.approx_anomaly_threshold(spark, empty_dir).first()
    assert approx.threshold is None and approx.num_values == 0 and approx.num_anomalies == 0


def test_reports_are_empty(spark, empty_dir):
    for job in (
        rep.concentration_by_pd_bucket,
        rep.mismatch_by_pd_bucket,
        rep.mismatch_pivot_by_center,
        rep.summary_metrics,
        ana.top_customers_by_difference,
        ana.pd_quantiles_by_segment,
        rec.match_status_counts,
        mat.mismatch_causes,
        trd.reconciliation_trend,
    ):
        assert job(spark, empty_dir).count() == 0, job.__name__


def test_summary_has_eight_zero_rows(spark, empty_dir):
    rows = rep.data_quality_summary(spark, empty_dir).collect()
    assert len(rows) == 8 and all(r.num_flagged == 0 and r.fraction == 0.0 for r in rows)


def test_tolerance_sweep_lists_every_tolerance(spark, empty_dir):
    rows = ana.tolerance_sweep(spark, empty_dir).collect()
    assert len(rows) == 7 and all(r.num_mismatches == 0 and r.pct_mismatches == 0.0 for r in rows)


def test_run_writes_every_report(spark, empty_dir, scratch):
    counts = {r.report: r.num_rows for r in run.report_bundle(spark, empty_dir, output_dir=f"{scratch}/out").collect()}
    assert counts["kpis_json"] == 1 and counts["reconciliation_report"] == 0
    back = run.export_kpis(spark, empty_dir, output_dir=f"{scratch}/kpis").first().asDict()
    assert all(v == 0 for v in back.values())


def test_no_loans_lose_nothing(spark, empty_dir):
    rows = cap.portfolio_loss_distribution(spark, empty_dir).collect()
    assert len(rows) == 3 and all(r.num_loans == 0 and r.loss_quantile == 0.0 for r in rows)
