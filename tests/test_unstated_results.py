"""Jobs without an SQL statement, checked against brute-force computations on the odd rows."""

from __future__ import annotations

from collections import defaultdict

import duckdb

from cuadre.plans import analysis as ana
from cuadre.plans import reports as rep
from cuadre.plans.core import ENRICHED_SQL, with_sql
from cuadre.plans.entities import customer_entity_groups
from tests.oracle import duck


def _enriched(data_dir):
    return duck(data_dir).sql(with_sql(ENRICHED_SQL, "SELECT * FROM enriched")).fetchall(), duck(data_dir).sql(
        with_sql(ENRICHED_SQL, "SELECT * FROM enriched")
    ).columns


def test_top_mismatches_per_center_fixes_keys_per_rank(spark, odd_dir):
    rows, cols = _enriched(odd_dir)
    ix = {c: i for i, c in enumerate(cols)}
    groups = defaultdict(list)
    for r in rows:
        if r[ix["mismatch"]]:
            groups[r[ix["CentroCosto"]]].append(r)
    big = 10**20

    def order(r):
        loan, cust = r[ix["LoanID"]], r[ix["ClienteID"]]
        return (-r[ix["abs_difference"]], big if loan is None else loan, big if cust is None else cust)

    want = {}
    for centre, members in groups.items():
        for rank, r in enumerate(sorted(members, key=order)[:10], start=1):
            want[(centre, rank)] = (r[ix["LoanID"]], r[ix["ClienteID"]], r[ix["abs_difference"]])
    got = {
        (r.CentroCosto, r.rank): (r.LoanID, r.ClienteID, r.abs_difference)
        for r in ana.top_mismatches_per_center(spark, odd_dir).collect()
    }
    assert got == want


def test_approx_anomaly_threshold_rank_bound(spark, odd_dir):
    row = rep.approx_anomaly_threshold(spark, odd_dir).first()
    values = sorted(float(v) for (v,) in duck(odd_dir).sql(with_sql(ENRICHED_SQL, "SELECT abs_difference FROM enriched")).fetchall())
    n = len(values)
    assert row.num_values == n
    assert sum(v <= row.threshold for v in values) >= (0.99 - 0.001) * n
    assert sum(v < row.threshold for v in values) <= (0.99 + 0.001) * n
    assert row.num_anomalies == sum(v > row.threshold for v in values)


def test_approx_pd_quantiles_rank_bound(spark, odd_dir):
    rows, cols = _enriched(odd_dir)
    ix = {c: i for i, c in enumerate(cols)}
    by = defaultdict(list)
    for r in rows:
        if r[ix["PD"]] is not None:
            by[r[ix["RiesgoAsignado"]]].append(r[ix["PD"]])
    got = ana.approx_pd_quantiles_by_segment(spark, odd_dir).collect()
    assert len(got) == len(by)
    for g in got:
        values = by[g.RiesgoAsignado]
        n = len(values)
        assert g.num_values == n and g.p50 <= g.p90 <= g.p99
        for q, p in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert sum(v <= p for v in values) >= (q - 0.01) * n
            assert sum(v < p for v in values) <= (q + 0.01) * n


def test_approx_distinct_customers_within_five_percent(spark, odd_dir):
    exact = dict(
        duckdb.sql(
            f"SELECT CentroCosto, COUNT(DISTINCT ClienteID) FROM '{odd_dir}/ledger_balances.parquet' GROUP BY 1"
        ).fetchall()
    )
    for r in ana.approx_distinct_customers_by_center(spark, odd_dir).collect():
        want = exact[r.CentroCosto]
        assert abs(r.approx_customers - want) <= 0.05 * want


def test_customer_entities_match_union_find(spark, odd_dir):
    pairs = duckdb.sql(
        f"""SELECT DISTINCT LoanID, ClienteID FROM (
              SELECT LoanID, ClienteID FROM '{odd_dir}/loan_originations.parquet'
              UNION ALL SELECT LoanID, ClienteID FROM '{odd_dir}/ledger_balances.parquet')
            WHERE LoanID IS NOT NULL AND ClienteID IS NOT NULL"""
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_loan = defaultdict(list)
    for loan, cust in pairs:
        by_loan[loan].append(cust)
    for members in by_loan.values():
        for c in members[1:]:
            a, b = find(members[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for c in list(parent):
        comps[find(c)].append(c)
    want = {m: (min(ms), len(ms)) for ms in comps.values() if len(ms) > 1 for m in ms}
    got = {r.ClienteID: (r.entity_id, r.entity_size) for r in customer_entity_groups(spark, odd_dir).collect()}
    assert got == want
