"""Loss quantiles against closed forms and full enumeration; all loans are made up for the tests."""

from __future__ import annotations

from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from cuadre.operators.credit_loss import default_rates, loss_quantiles
from cuadre.plans.capital import latest_risk, portfolio_loss_distribution
from tests.feeds import D, edge_feeds

CONFIDENCES = (0.95, 0.99, 0.999)
N = NormalDist()


def test_many_equal_loans_follow_the_limit_formula(spark):
    loans = spark.range(200_000).selectExpr("0.02D as probability", "50D as loss")
    for c, q in zip(CONFIDENCES, loss_quantiles(loans, CONFIDENCES, 0.15)):
        # share of loans that default in a year that only 1 - c of all years are worse than
        share = N.cdf((N.inv_cdf(0.02) + 0.15**0.5 * N.inv_cdf(c)) / 0.85**0.5)
        assert q == pytest.approx(share * 200_000 * 50, rel=0.04)


@pytest.mark.parametrize(
    "loans",
    [
        [(0.02, 1e9), (0.004, 1e12), (0.3, 5.0), (1.0, 7.0), (0.0, 1e15), (0.1, 0.0)],
        [(0.05, 100.0 * i) for i in range(1, 11)],
        [(0.0005, 10.0)],
        [],
    ],
)
def test_few_loans_match_every_combination_of_defaults(spark, loans):
    found = loss_quantiles(spark.createDataFrame(loans, "probability double, loss double"), CONFIDENCES, 0.15)
    z = np.linspace(-8, 8, 2001)
    weight = np.exp(-(z**2) / 2)
    rates = np.array([default_rates(np.array([p for p, _ in loans]), v, 0.15) for v in z]).reshape(len(z), -1)
    losses, chances = [], []
    for falls in product([False, True], repeat=len(loans)):
        losses.append(sum(loss for (_, loss), f in zip(loans, falls) if f))
        chances.append((np.where(falls, rates, 1 - rates).prod(1) * weight).sum() / weight.sum())
    losses, chances = np.array(losses), np.array(chances)
    for c, q in zip(CONFIDENCES, found):
        slack = 1e-9 * max(q, 1)
        assert chances[losses > q + slack].sum() <= 1.5 * (1 - c)
        assert chances[losses >= q - slack].sum() >= 0.5 * (1 - c)


def test_small_and_large_loans_together_match_plain_simulation(spark):
    rng = np.random.default_rng(3)
    probability, loss = rng.uniform(0.001, 0.08, 3000), np.exp(rng.normal(8, 2, 3000))
    rows = list(zip(probability.tolist(), loss.tolist()))
    found = loss_quantiles(spark.createDataFrame(rows, "probability double, loss double"), CONFIDENCES, 0.15)
    threshold = np.array([N.inv_cdf(p) for p in probability.tolist()])
    totals = []
    for _ in range(80):
        z, e = rng.standard_normal((500, 1)), rng.standard_normal((500, 3000))
        totals.append((0.15**0.5 * z + 0.85**0.5 * e < threshold) @ loss)
    totals = np.concatenate(totals)
    for c, q in zip(CONFIDENCES, found):
        assert 0.6 * (1 - c) <= (totals > q).mean() <= 1.4 * (1 - c)


def test_latest_usable_risk_row_of_each_loan(spark):
    rows = {r["LoanID"]: r for r in latest_risk(*edge_feeds(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 9]
    assert rows[5]["PD"] is None and rows[9]["PD"] is None and rows[4]["EAD"] == D("100.00")


def test_report_has_one_row_per_confidence(spark, odd_dir):
    rows = portfolio_loss_distribution(spark, odd_dir).collect()
    assert [r["confidence"] for r in rows] == [0.95, 0.99, 0.999]
    assert rows[0]["num_loans"] > 0 and rows[0]["loss_quantile"] <= rows[1]["loss_quantile"] <= rows[2]["loss_quantile"]
