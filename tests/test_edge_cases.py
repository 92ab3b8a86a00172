"""Hand-computed results on eleven reconciled rows (tolerance 1000, quantile 0.99)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cuadre.operators.quality import duplicate_keys, quality_report
from cuadre.operators.reports import concentration_dense, mismatch_counts, portfolio_kpis
from cuadre.plans.core import enriched_from, flagged
from tests.feeds import edge_feeds, empty_feeds

D = Decimal

# (LoanID, ClienteID, _merge, difference, mismatch, PD_bucket, score, flags raised)
EXPECTED = [
    (1, 10, "both", D("0.00"), False, "[0-1%]", 0.0, set()),
    (2, 20, "both", D("1000.00"), False, "[0-1%]", 5.0, set()),
    (3, 30, "both", D("-1000.01"), True, "(1-3%]", 15.00015, set()),
    (4, 40, "left_only", D("500.00"), False, "(3-7%]", 17.5, {"missing_centro_costo"}),
    (5, 50, "right_only", D("-7000.00"), True, "[0-1%]", 0.0,
     {"missing_PD", "missing_LGD", "missing_EAD", "inconsistent_provision"}),
    (6, 60, "left_only", D("2000.00"), True, "(>7%)", 200.0, {"missing_centro_costo"}),
    (6, 61, "right_only", D("-2000.00"), True, "(>7%)", 200.0, set()),
    (7, 70, "both", D("0.00"), False, None, 0.0, {"inconsistent_provision"}),
    (7, 70, "both", D("3100.00"), True, None, 2325.0, {"negative_saldo", "inconsistent_provision"}),
    (None, 80, "both", D("0.00"), False, "[0-1%]", 0.0,
     {"missing_PD", "missing_LGD", "missing_EAD", "negative_saldo", "negative_importe_aprobado",
      "inconsistent_provision"}),
    (9, 90, "both", D("-300.00"), False, "[0-1%]", 0.0, {"missing_PD"}),
]

CHECKS = ("missing_PD", "missing_LGD", "missing_EAD", "negative_saldo", "negative_importe_aprobado",
          "inconsistent_provision", "missing_centro_costo")


@pytest.fixture(scope="module")
def rows(spark):
    return flagged(enriched_from(*edge_feeds(spark))).cache()


def _key(r):
    return (r[0] if r[0] is not None else -1, r[1], r[3])


def test_reconciled_rows_match_hand_computed(rows):
    got = [
        (r.LoanID, r.ClienteID, r._merge, r.difference, r.mismatch, r.PD_bucket, r.Risk_Mismatch_Score,
         {c for c in CHECKS if r[c]})
        for r in rows.collect()
    ]
    want = sorted(EXPECTED, key=_key)
    got = sorted(got, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:6] == w[:6]
        assert g[6] == pytest.approx(w[6], rel=1e-9, abs=1e-12)
        assert g[7] == w[7], (g, w)


def test_threshold_and_single_anomaly(rows):
    flagged_rows = [(r.LoanID, r.ClienteID) for r in rows.where("anomaly").collect()]
    assert flagged_rows == [(5, 50)]


def test_kpis(rows):
    k = portfolio_kpis(rows).first().asDict()
    assert k == {
        "total_loans": 8,
        "num_mismatches": 5,
        "pct_mismatches": 0.625,
        "num_anomalies": 1,
        "total_approved": D("29324.13"),
        "total_ledger": D("33024.14"),
        "total_abs_difference": D("16900.01"),
        "num_quality_issues": 7,
        "pct_quality_issues": 0.875,
    }


def test_quality_report_has_one_row_per_enriched_row(rows):
    report = quality_report(rows)
    assert report.count() == 11
    assert report.where("any_quality_issue").count() == 7


def test_mismatch_by_center_drops_null_centre_and_sorts(rows):
    got = [tuple(r) for r in mismatch_counts(rows).collect()]
    assert got == [("Norte", 1), ("Sur", 1), ("León", 2)]


def test_pd_buckets_are_dense(rows):
    got = [tuple(r) for r in concentration_dense(rows).collect()]
    assert [g[:2] for g in got] == [
        ("[0-1%]", False), ("[0-1%]", True), ("(1-3%]", False), ("(1-3%]", True),
        ("(3-7%]", False), ("(3-7%]", True), ("(>7%)", False), ("(>7%)", True),
        (None, False), (None, True),
    ]
    counts = {g[:2]: g[2] for g in got}
    assert counts[("(3-7%]", True)] == 0
    assert counts[("[0-1%]", False)] == 3
    assert sum(counts.values()) == 10


def test_duplicate_loans_in_enriched(rows):
    got = sorted((r.LoanID, r.num_rows) for r in duplicate_keys(rows.drop("anomaly")).collect())
    assert got == [(6, 2), (7, 2)]


def test_empty_feeds_give_zero_kpis(spark):
    rows = flagged(enriched_from(*empty_feeds(spark)))
    k = portfolio_kpis(rows).first().asDict()
    assert k["total_loans"] == 0 and k["pct_mismatches"] == 0.0 and k["total_approved"] == 0
    assert concentration_dense(rows).count() == 0
    assert rows.where("anomaly").count() == 0


def test_equal_differences_raise_no_anomaly(spark):
    originations, ledger, risk = edge_feeds(spark)
    same = originations.where("LoanID = 1")
    rows = flagged(enriched_from(same.unionByName(same), ledger.where("LoanID = 1"), risk))
    assert rows.count() == 2
    assert rows.where("anomaly").count() == 0


def test_one_loan_three_mismatched_ledger_rows(spark):
    originations, ledger, risk = edge_feeds(spark)
    one = originations.where("LoanID = 3")
    three = ledger.where("LoanID = 3").unionByName(ledger.where("LoanID = 3")).unionByName(ledger.where("LoanID = 3"))
    k = portfolio_kpis(flagged(enriched_from(one, three, risk))).first()
    assert k.num_mismatches == 3 and k.pct_mismatches == 3.0


def test_raising_tolerance_never_adds_mismatches(spark):
    feeds = edge_feeds(spark)
    counts = [enriched_from(*feeds, tolerance=D(t)).where("mismatch").count() for t in ("0", "500", "1000", "5000")]
    assert counts == sorted(counts, reverse=True)


def test_kpis_and_detail_without_anomaly_column(spark):
    from cuadre.operators.reports import detail_report
    from cuadre.operators.quality import quality_flags
    from cuadre.plans.core import scored

    rows = quality_flags(scored(enriched_from(*edge_feeds(spark))))
    assert portfolio_kpis(rows).first().num_anomalies == 0
    assert "anomaly" not in detail_report(rows).columns
    assert len(detail_report(rows).columns) == 18


def test_shared_non_key_column_gets_both_suffixes(spark):
    from cuadre.operators.reconcile import reconcile

    originations, ledger, _ = edge_feeds(spark)
    left = originations.withColumnRenamed("FechaDesembolso", "Fecha")
    cols = reconcile(left, ledger).columns
    assert "Fecha_orig" in cols and "Fecha_cont" in cols and "Fecha" not in cols


def test_customer_number_in_risk_feed_is_suffixed(spark):
    from cuadre.operators.reconcile import enrich, reconcile

    originations, ledger, risk = edge_feeds(spark)
    with_customer = risk.withColumn("ClienteID", risk.LoanID * 10)
    cols = enrich(reconcile(originations, ledger), with_customer).columns
    assert cols.count("ClienteID") == 1 and "ClienteID_risk" in cols and "extracted_at_risk" in cols


def test_grouped_reports_sort_by_dimension_nulls_last_then_flag(rows):
    from cuadre.operators.reports import concentration

    got = [(r.CentroCosto, r.mismatch) for r in concentration(rows, "CentroCosto").collect()]
    assert got == [("León", True), ("Norte", False), ("Norte", True), ("Sur", False), ("Sur", True),
                   (None, False), (None, True)]


def test_sql_null_semantics_leave_null_keys_unpaired(spark):
    from cuadre.operators.reconcile import reconcile

    originations, ledger, _ = edge_feeds(spark)
    rows = reconcile(originations, ledger, null_safe=False, hot_key_rows=2).where("LoanID IS NULL").collect()
    assert sorted(r._merge for r in rows) == ["left_only", "right_only"]
