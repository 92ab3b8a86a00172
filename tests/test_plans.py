"""Physical plans: no nested-loop or Cartesian joins, no Python in the row path, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuadre.plans import analysis as ana
from cuadre.plans import reconciliation as rec
from cuadre.plans import reports as rep


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_JOBS = [
    rec.reconcile_feeds,
    rec.enrich_with_risk,
    rec.unmatched_originations,
    rec.customer_id_conflicts,
    rep.data_quality_report,
    rep.summary_metrics,
    rep.concentration_by_pd_bucket,
    ana.top_mismatches_per_center,
    ana.tolerance_sweep,
    ana.risk_kpis,
    ana.provision_coverage_by_center,
    rec.mismatch_aging,
    rec.risk_coverage_by_segment,
]


@pytest.mark.parametrize("job", ROW_JOBS, ids=lambda j: j.__name__)
def test_no_nested_loop_or_python(spark, odd_dir, job):
    plan = plan_of(job(spark, odd_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_null_safe_match_is_an_equi_join(spark, odd_dir):
    df = rec.reconcile_feeds(spark, odd_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "FullOuter" in plan


def test_scan_reads_only_needed_columns(spark, odd_dir):
    df = rec.late_ledger_rows(spark, odd_dir).select("LoanID")
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head().toString()
    assert "IsNotNull(Fecha)" in scan
    assert "SaldoContable" not in scan and "CentroCosto" not in scan


def test_top_k_per_centre_limits_before_the_shuffle(spark, odd_dir):
    plan = plan_of(ana.top_mismatches_per_center(spark, odd_dir))
    assert "WindowGroupLimit" in plan


def test_grouped_reports_share_one_aggregation(spark, odd_dir, scratch):
    from cuadre.plans.portfolio import run_portfolio
    from cuadre.sources.feeds import read_feeds

    run = run_portfolio(*read_feeds(spark, odd_dir), f"{scratch}/run")
    plan = plan_of(run.reports["concentration_by_risk_segment"])
    assert plan.count("Expand") == 1
    assert plan.count("FileScan parquet") == 1


def test_arrival_cut_offs_reach_the_scans(spark, odd_dir):
    from cuadre.plans.reconciliation import reconciliation_status_changes

    plan = reconciliation_status_changes(spark, odd_dir)._jdf.queryExecution().toString()
    assert "LessThan(extracted_at," in plan


def test_only_needed_columns_are_written_for_the_flags(spark, odd_dir):
    from cuadre.plans.reports import anomaly_flags

    flags = anomaly_flags(spark, odd_dir)
    assert len(spark.read.parquet(*flags.inputFiles()).columns) <= 6


def test_salts_follow_content_not_row_order(spark):
    from cuadre.operators.reconcile import enrich

    rows = spark.range(200).selectExpr("cast(null as long) k", "id v")
    lookup = spark.createDataFrame([(1, "x")], "k long, w string")

    def salted(df):
        plan = enrich(df, lookup, key="k")._jdf.queryExecution().analyzed().toString()
        return "monotonically" not in plan and "xxhash64(k" in plan

    assert salted(rows) and salted(rows.orderBy(F.desc("v")))
