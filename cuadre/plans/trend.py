"""The reconciliation as it stood at the end of every past day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_TOLERANCE, HOT_KEY_ROWS
from cuadre.functions.columns import decimal_lit, money_sum_or_zero, ratio, utc_date
from cuadre.operators.reconcile import reconcile
from cuadre.session import materialize
from cuadre.sources.feeds import read_feeds

KEYS = ["LoanID", "ClienteID"]
COUNTS = ["num_rows", "num_not_booked", "num_not_originated", "num_mismatches", "total_loans"]
TOTALS = ["total_approved", "total_ledger", "total_abs_difference"]


def _arrivals(feed: DataFrame, amount: str) -> DataFrame:
    """Rows of a feed by key, arrival day and amount: re-sent copies are counted, not paired again and again."""
    filled = F.coalesce(amount, F.lit(0).cast("decimal(18,2)")).alias(amount)
    return feed.select(*KEYS, filled, utc_date(F.col("extracted_at")).alias("day")).groupBy(*KEYS, amount, "day").agg(F.count("*").alias("n"))


def _times(amount: Column, n: Column) -> Column:
    return amount * n.cast("decimal(18,0)")


def reconciliation_trend(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """The reconciliation's key figures for every day on which a row of either feed arrived, as known at its end.

    No day is reconciled anew. A matched pair is there from the day its later row
    arrives. A row without a partner is there from its own arrival until the first
    partner's. These changes are summed by day, and added up over the days.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    approved = materialize(_arrivals(originations, "ImporteAprobado"), "trend-originations")
    booked = materialize(_arrivals(ledger, "SaldoContable"), "trend-ledger")

    pairs = reconcile(approved, booked, tolerance=tolerance, how="inner", hot_key_rows=HOT_KEY_ROWS)
    n = F.col("n_orig") * F.col("n_cont")
    matched = pairs.select(
        F.greatest("day_orig", "day_cont").alias("day"),
        n.alias("num_rows"),
        F.when(F.col("mismatch"), n).alias("num_mismatches"),
        _times(F.col("ImporteAprobado"), n).alias("total_approved"),
        _times(F.col("SaldoContable"), n).alias("total_ledger"),
        _times(F.col("abs_difference"), n).alias("total_abs_difference"),
    )

    def by_day(rows: DataFrame, amount: str, count: str, total: str) -> DataFrame:
        size, n = F.abs(amount), F.col("n")
        return rows.groupBy(*KEYS, "day").agg(
            F.sum("n").alias("num_rows"),
            F.sum("n").alias(count),
            F.sum(F.when(size > decimal_lit(tolerance), n)).alias("num_mismatches"),
            F.sum(_times(F.col(amount), n)).alias(total),
            F.sum(_times(size, n)).alias("total_abs_difference"),
        )

    # at most one row per key, day and feed, so no key is large
    alone = by_day(approved, "ImporteAprobado", "num_not_booked", "total_approved").unionByName(
        by_day(booked, "SaldoContable", "num_not_originated", "total_ledger"), allowMissingColumns=True
    )
    key, of_ledger = Window.partitionBy(*KEYS), F.col("num_not_booked").isNull()
    first_booked, first_approved = F.min(F.when(of_ledger, F.col("day"))).over(key), F.min(F.when(~of_ledger, F.col("day"))).over(key)
    alone = alone.withColumn("partner", F.when(of_ledger, first_approved).otherwise(first_booked))
    counts = F.when(F.col("partner").isNull() | (F.col("day") < F.col("partner")), 1).otherwise(0)
    comes = F.struct(F.col("day"), counts.alias("sign"))
    goes = F.struct(F.col("partner").alias("day"), (-counts).alias("sign"))
    values = [c for c in alone.columns if c not in (*KEYS, "day", "partner")]
    alone = alone.select(F.explode(F.array(comes, goes)).alias("at"), *values).where("at.day is not null")
    alone = alone.select("at.day", *[(F.col(c) * F.col("at.sign")).alias(c) for c in values])

    loans = approved.select("LoanID", "day").unionByName(booked.select("LoanID", "day")).where("LoanID is not null")
    loans = loans.groupBy("LoanID").agg(F.min("day").alias("day")).select("day", F.lit(1).alias("total_loans"))

    changes = matched.unionByName(alone, allowMissingColumns=True).unionByName(loans, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS] + [money_sum_or_zero(F.col(c)).alias(c) for c in TOTALS]
    # one row per day from here on
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = changes.groupBy("day").agg(*sums)
    days = days.select(
        F.col("day").alias("run_date"),
        *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
        *[F.sum(c).over(so_far).cast("decimal(38,2)").alias(c) for c in TOTALS],
    )
    share = ratio(F.col("num_mismatches"), F.col("total_loans")).alias("pct_mismatches")
    return days.select("run_date", *COUNTS, share, *TOTALS)


# Every day is reconciled anew.
RECONCILIATION_TREND_SQL = """
WITH a AS (SELECT LoanID, ClienteID, COALESCE(ImporteAprobado, 0) AS x, CAST(timezone('UTC', extracted_at) AS DATE) AS day FROM loan_originations),
b AS (SELECT LoanID, ClienteID, COALESCE(SaldoContable, 0) AS y, CAST(timezone('UTC', extracted_at) AS DATE) AS day FROM ledger_balances),
days AS (SELECT day AS d FROM a UNION SELECT day FROM b),
o AS (SELECT d, a.* FROM days JOIN a ON day <= d),
l AS (SELECT d, b.* FROM days JOIN b ON day <= d),
r AS (
  SELECT COALESCE(o.d, l.d) AS d, COALESCE(o.LoanID, l.LoanID) AS LoanID, o.d IS NULL AS no_o, l.d IS NULL AS no_l, COALESCE(x, 0) AS x, COALESCE(y, 0) AS y
  FROM o FULL JOIN l ON o.d = l.d AND o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID)
SELECT d AS run_date, COUNT(*) AS num_rows, COUNT_IF(no_l) AS num_not_booked, COUNT_IF(no_o) AS num_not_originated,
       COUNT_IF(ABS(x - y) > 1000.00) AS num_mismatches, COUNT(DISTINCT LoanID) AS total_loans,
       COALESCE(COUNT_IF(ABS(x - y) > 1000.00) / NULLIF(COUNT(DISTINCT LoanID), 0), 0.0) AS pct_mismatches,
       CAST(SUM(x) AS DECIMAL(38,2)) AS total_approved, CAST(SUM(y) AS DECIMAL(38,2)) AS total_ledger,
       CAST(SUM(ABS(x - y)) AS DECIMAL(38,2)) AS total_abs_difference
FROM r GROUP BY d
"""
