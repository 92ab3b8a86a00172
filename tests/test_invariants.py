"""Properties of the matching on generated feeds: pair counts, side symmetry, monotone flags.

The feeds are made up by Hypothesis: a few loan and customer numbers (nulls
included) so that keys repeat, with whole and fractional amounts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cuadre.operators.reconcile import reconcile
from cuadre.sources.schemas import LEDGER_SCHEMA, ORIGINATIONS_SCHEMA
from tests.oracle import rows_of

T0 = dt.datetime(2026, 12, 1, 5, 0)
keys = st.one_of(st.none(), st.integers(1, 4))
amounts = st.one_of(st.none(), st.decimals(min_value=-3000, max_value=3000, places=2, allow_nan=False))
origination = st.tuples(keys, keys, amounts)
ledger_row = st.tuples(keys, keys, amounts)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, orig, led):
    o = spark.createDataFrame(
        [(a, b, dt.date(2026, 1, 1), m, "A", T0) for a, b, m in orig], ORIGINATIONS_SCHEMA
    )
    lg = spark.createDataFrame([(a, b, dt.date(2026, 2, 1), m, "Norte", T0) for a, b, m in led], LEDGER_SCHEMA)
    return o, lg


def brute_force(orig, led):
    """Pairs with null equal to null, plus unpaired rows of each side."""
    out = []
    for a, b, m in orig:
        partners = [(c, d, n) for c, d, n in led if c == a and d == b]
        for _, _, n in partners:
            out.append(((m or Decimal(0)) - (n or Decimal(0)), "both"))
        if not partners:
            out.append((m or Decimal(0), "left_only"))
    for c, d, n in led:
        if not any(a == c and b == d for a, b, _ in orig):
            out.append((-(n or Decimal(0)), "right_only"))
    return sorted(out)


@SETTINGS
@given(orig=st.lists(origination, max_size=8), led=st.lists(ledger_row, max_size=8))
def test_matches_brute_force(spark, orig, led):
    o, lg = frames(spark, orig, led)
    got = sorted((r.difference, r._merge) for r in reconcile(o, lg).collect())
    assert got == brute_force(orig, led)


@SETTINGS
@given(orig=st.lists(origination, max_size=8), led=st.lists(ledger_row, max_size=8))
def test_hot_key_split_changes_nothing(spark, orig, led):
    o, lg = frames(spark, orig, led)
    plain = reconcile(o, lg).collect()
    split = reconcile(o.repartition(3), lg, hot_key_rows=2).collect()
    assert rows_of(plain) == rows_of(split)


@SETTINGS
@given(orig=st.lists(origination, max_size=8), led=st.lists(ledger_row, max_size=8))
def test_swapping_sides_negates_differences(spark, orig, led):
    o, lg = frames(spark, orig, led)
    forward = sorted((r.difference, r._merge) for r in reconcile(o, lg).collect())
    swapped_o = lg.select("LoanID", "ClienteID", "Fecha", lg.SaldoContable.alias("ImporteAprobado"))
    swapped_l = o.select("LoanID", "ClienteID", "FechaDesembolso", o.ImporteAprobado.alias("SaldoContable"))
    flip = {"both": "both", "left_only": "right_only", "right_only": "left_only"}
    backward = sorted((-r.difference, flip[r._merge]) for r in reconcile(swapped_o, swapped_l).collect())
    assert forward == backward


@SETTINGS
@given(orig=st.lists(origination, max_size=8), led=st.lists(ledger_row, max_size=8))
def test_higher_tolerance_never_adds_mismatches(spark, orig, led):
    o, lg = frames(spark, orig, led)
    low = {i for i, r in enumerate(reconcile(o, lg, tolerance=Decimal("100")).orderBy("LoanID", "ClienteID", "difference").collect()) if r.mismatch}
    high = {i for i, r in enumerate(reconcile(o, lg, tolerance=Decimal("1000")).orderBy("LoanID", "ClienteID", "difference").collect()) if r.mismatch}
    assert high <= low


def test_split_hot_keys_give_the_same_enriched_rows(spark, odd_dir):
    from cuadre.plans.core import enriched_from
    from cuadre.sources.feeds import read_feeds

    feeds = read_feeds(spark, odd_dir)
    plain = enriched_from(*feeds, hot_key_rows=None).collect()
    # The odd tables hold null-loan groups of up to a few dozen rows per customer.
    split = enriched_from(*feeds, hot_key_rows=3).collect()
    assert rows_of(plain) == rows_of(split)
