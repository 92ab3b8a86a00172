"""Reconciliation beyond exact keys: one verdict per loan, and proposals for rows without a partner."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_TOLERANCE, HOT_KEY_ROWS
from cuadre.functions.columns import decimal_lit, money_sum_or_zero
from cuadre.operators.reconcile import enrich, reconcile
from cuadre.plans.core import RECONCILED_SQL
from cuadre.plans.current_state import ORIGINATION_ORDER, ORIGINATIONS_CURRENT_STATE_MERGE_SQL
from cuadre.plans.reconciliation import UNBOOKED_LEDGER_ROWS_SQL, UNMATCHED_ORIGINATIONS_SQL, unbooked_ledger_rows, unmatched_originations
from cuadre.sources.feeds import read_feeds


def loan_level_reconciliation(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per loan: its current origination against the sum of its distinct ledger bookings.

    ``row_mismatch`` tells whether the row-by-row reconciliation has a mismatch for
    the loan. That needs no join: among rows of one loan and customer, some pair
    differs by more than the tolerance exactly if the extreme amounts do.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    originations, ledger = originations.where("LoanID is not null"), ledger.where("LoanID is not null").distinct()
    current = F.struct(*[F.col(c) for c in dict.fromkeys([*ORIGINATION_ORDER, *originations.columns])])
    approved = originations.select("LoanID", "ClienteID", current.alias("current"), F.coalesce("ImporteAprobado", F.lit(0).cast("decimal(18,2)")).alias("approved"))
    booked = ledger.select("LoanID", "ClienteID", F.coalesce("SaldoContable", F.lit(0).cast("decimal(18,2)")).alias("booked"))
    rows = approved.unionByName(booked, allowMissingColumns=True)
    ends = [f(c).alias(f"{name}_{c}") for c in ("approved", "booked") for name, f in (("min", F.min), ("max", F.max))]
    pairs = rows.groupBy("LoanID", "ClienteID").agg(F.max("current").alias("current"), F.sum("booked").alias("balance"), *ends)

    def beyond(amount: Column) -> Column:
        return F.abs(amount) > decimal_lit(tolerance)

    zero = F.lit(0)
    widest = [F.coalesce(f"max_{a}", zero) - F.coalesce(f"min_{b}", zero) for a, b in (("approved", "booked"), ("booked", "approved"))]
    loans = pairs.groupBy("LoanID").agg(
        F.max("current").alias("current"),
        money_sum_or_zero(F.col("balance")).alias("ledger_balance"),
        F.bool_or(F.col("min_approved").isNotNull()).alias("originated"),
        F.bool_or(F.col("min_booked").isNotNull()).alias("in_ledger"),
        F.bool_or(beyond(widest[0]) | beyond(widest[1])).alias("row_mismatch"),
    )
    loans = loans.withColumn("approved", F.coalesce("current.ImporteAprobado", zero).cast("decimal(18,2)"))
    difference = (F.col("approved") - F.col("ledger_balance")).cast("decimal(38,2)")
    merge = F.when(F.col("originated") & F.col("in_ledger"), "both").when(F.col("originated"), "left_only").otherwise("right_only")
    return loans.select("LoanID", "approved", "ledger_balance", difference.alias("difference"), beyond(difference).alias("mismatch"), merge.alias("_merge"), "row_mismatch")


LOAN_LEVEL_RECONCILIATION_SQL = f"""
WITH {RECONCILED_SQL.strip()},
current_state AS ({ORIGINATIONS_CURRENT_STATE_MERGE_SQL}),
booked AS (SELECT LoanID, SUM(SaldoContable) AS balance FROM (SELECT DISTINCT * FROM ledger_balances) WHERE LoanID IS NOT NULL GROUP BY LoanID),
flags AS (SELECT LoanID, BOOL_OR(mismatch) AS row_mismatch FROM reconciled GROUP BY LoanID),
sums AS (
  SELECT COALESCE(c.LoanID, b.LoanID) AS LoanID, CAST(COALESCE(ImporteAprobado, 0) AS DECIMAL(18,2)) AS approved,
         CAST(COALESCE(balance, 0) AS DECIMAL(38,2)) AS ledger_balance,
         CASE WHEN b.LoanID IS NULL THEN 'left_only' WHEN c.LoanID IS NULL THEN 'right_only' ELSE 'both' END AS _merge
  FROM current_state c FULL JOIN booked b ON b.LoanID = c.LoanID)
SELECT s.LoanID, approved, ledger_balance, CAST(approved - ledger_balance AS DECIMAL(38,2)) AS difference,
       ABS(approved - ledger_balance) > 1000.00 AS mismatch, _merge, row_mismatch
FROM sums s JOIN flags f ON f.LoanID = s.LoanID
"""


def mismatch_causes(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Every mismatch of the row-by-row reconciliation with its cause, so that only real errors need a look.

    The loan's own verdict tells both whether a one-sided row has its loan in the
    other feed, under another customer, and whether re-sent or split bookings add up.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    unknown = {"ImporteAprobado": "no_approved", "SaldoContable": "no_balance"}
    feeds = [f.withColumn(unknown[c], F.col(c).isNull()) for f, c in ((originations, "ImporteAprobado"), (ledger, "SaldoContable"))]
    rows = reconcile(*feeds, tolerance=tolerance, hot_key_rows=HOT_KEY_ROWS).where("mismatch")
    loans = loan_level_reconciliation(spark, data_dir, tolerance)
    loans = loans.select("LoanID", (F.col("_merge") == "both").alias("in_both"), (~F.col("mismatch")).alias("settled"))
    cause = (
        F.when(F.col("LoanID").isNull() | F.col("ClienteID").isNull(), "null_key")
        .when((F.col("_merge") != "both") & F.col("in_both"), "customer_conflict")
        .when(F.col("_merge") == "left_only", "not_booked")
        .when(F.col("_merge") == "right_only", "not_originated")
        .when(F.col("settled"), "resent_or_split")
        .when(F.col("no_approved") | F.col("no_balance"), "missing_amount")
        .when((F.col("ImporteAprobado") < 0) | (F.col("SaldoContable") < 0), "negative_amount")
        .when(F.col("SaldoContable") < F.col("ImporteAprobado"), "amortisation")
        .otherwise("excess_balance")
    )
    rows = rows.select("LoanID", "ClienteID", "_merge", "CentroCosto", "ImporteAprobado", "SaldoContable", "difference", *unknown.values())
    return enrich(rows, loans, always_suffix=()).withColumn("cause", cause).drop("in_both", "settled", *unknown.values())


# The loan's verdict and the amounts as stored are looked up row by row.
MISMATCH_CAUSES_SQL = f"""
WITH pairs AS (
  SELECT COALESCE(o.LoanID, l.LoanID) AS LoanID, COALESCE(o.ClienteID, l.ClienteID) AS ClienteID,
         CASE WHEN o.here AND l.here THEN 'both' WHEN o.here THEN 'left_only' ELSE 'right_only' END AS _merge,
         CentroCosto, ImporteAprobado AS a, SaldoContable AS s
  FROM (SELECT *, TRUE AS here FROM loan_originations) o FULL JOIN (SELECT *, TRUE AS here FROM ledger_balances) l
    ON o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID),
settled AS (SELECT LoanID FROM ({LOAN_LEVEL_RECONCILIATION_SQL}) WHERE NOT mismatch)
SELECT LoanID, ClienteID, _merge, CentroCosto, CAST(COALESCE(a, 0) AS DECIMAL(18,2)) AS ImporteAprobado,
       CAST(COALESCE(s, 0) AS DECIMAL(18,2)) AS SaldoContable, CAST(COALESCE(a, 0) - COALESCE(s, 0) AS DECIMAL(19,2)) AS difference,
       CASE WHEN LoanID IS NULL OR ClienteID IS NULL THEN 'null_key'
            WHEN _merge = 'left_only' AND LoanID IN (SELECT LoanID FROM ledger_balances WHERE LoanID IS NOT NULL) THEN 'customer_conflict'
            WHEN _merge = 'right_only' AND LoanID IN (SELECT LoanID FROM loan_originations WHERE LoanID IS NOT NULL) THEN 'customer_conflict'
            WHEN _merge = 'left_only' THEN 'not_booked' WHEN _merge = 'right_only' THEN 'not_originated'
            WHEN LoanID IN (SELECT LoanID FROM settled) THEN 'resent_or_split'
            WHEN a IS NULL OR s IS NULL THEN 'missing_amount' WHEN a < 0 OR s < 0 THEN 'negative_amount'
            WHEN s < a THEN 'amortisation' ELSE 'excess_balance' END AS cause
FROM pairs WHERE ABS(COALESCE(a, 0) - COALESCE(s, 0)) > 1000.00
"""


def second_pass_matches(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Propose an origination for each unbooked ledger row, by customer and nearest amount within the tolerance.

    No pairs are built. Amounts of a customer fall into bands a few tolerances wide;
    originations near a band's edge count in both. Within a band one sorted pass
    gives the number of originations up to each amount, and the next ones below and
    above it. A customer with very many loans is thus spread over many bands.
    """
    cents, reach = "cast(round({} * 100) as long)", int(tolerance * 100)
    width = max(4 * reach, 1)
    ledger = unbooked_ledger_rows(spark, data_dir).dropna(subset=["ClienteID", "SaldoContable"])
    ledger = ledger.select("LoanID", "ClienteID", "Fecha", "SaldoContable", "CentroCosto", F.expr(cents.format("SaldoContable")).alias("cents"))
    ledger = ledger.withColumn("band", F.expr(f"cast(floor(cents / {width}) as long)"))
    free = unmatched_originations(spark, data_dir).dropna(subset=["ClienteID", "ImporteAprobado"])
    # of equal amounts of a customer the smallest loan number is the best, and a missing one the last
    loan = F.struct(F.col("LoanID").isNull().alias("unnamed"), F.col("LoanID").alias("loan"))
    free = free.groupBy("ClienteID", "ImporteAprobado").agg(F.count("*").alias("copies"), F.min(loan).alias("first"))
    free = free.withColumn("cents", F.expr(cents.format("ImporteAprobado")))
    bands = F.expr(f"sequence(cast(floor((cents - {reach}) / {width}) as long), cast(floor((cents + {reach}) / {width}) as long))")
    found = F.struct("cents", "first", "ImporteAprobado").alias("found")
    free = free.select("ClienteID", "cents", "copies", found, F.explode(bands).alias("band"))

    rows = ledger.withColumn("asks", F.lit(True)).unionByName(free, allowMissingColumns=True)
    up = Window.partitionBy("ClienteID", "band").orderBy("cents")
    down = Window.partitionBy("ClienteID", "band").orderBy(F.desc("cents"))
    start = Window.unboundedPreceding
    count = F.coalesce(F.sum("copies").over(up.rangeBetween(start, reach)), F.lit(0)) - F.coalesce(F.sum("copies").over(up.rangeBetween(start, -reach - 1)), F.lit(0))
    rows = rows.withColumns(
        {"num_candidates": count, "below": F.max("found").over(up.rangeBetween(start, 0)), "above": F.min("found").over(down.rangeBetween(start, 0))}
    ).where("asks and num_candidates > 0")

    def option(side: str) -> Column:
        gap = F.abs(F.col("SaldoContable") - F.col(f"{side}.ImporteAprobado")).cast("decimal(19,2)")
        ranked = F.struct(gap.alias("gap"), F.col(f"{side}.first").alias("first"), (-F.col(f"{side}.ImporteAprobado")).alias("order"), F.col(f"{side}.ImporteAprobado").alias("amount"))
        return F.when(F.col(side).isNotNull(), ranked)

    best = rows.withColumn("best", F.least(option("below"), option("above")))
    return best.select(
        "LoanID", "ClienteID", "Fecha", "SaldoContable", "CentroCosto",
        F.col("best.first.loan").alias("suggested_loan_id"), F.col("best.amount").alias("ImporteAprobado"), F.col("best.gap").alias("abs_difference"), "num_candidates",
    )


SECOND_PASS_MATCHES_SQL = f"""
WITH unbooked AS (SELECT ROW_NUMBER() OVER () AS id, * FROM ({UNBOOKED_LEDGER_ROWS_SQL})),
free AS ({UNMATCHED_ORIGINATIONS_SQL})
SELECT l.LoanID, l.ClienteID, l.Fecha, l.SaldoContable, l.CentroCosto, o.LoanID AS suggested_loan_id, o.ImporteAprobado,
       CAST(ABS(o.ImporteAprobado - l.SaldoContable) AS DECIMAL(19,2)) AS abs_difference, COUNT(*) OVER (PARTITION BY l.id) AS num_candidates
FROM unbooked l JOIN free o ON o.ClienteID = l.ClienteID AND ABS(o.ImporteAprobado - l.SaldoContable) <= 1000.00
QUALIFY ROW_NUMBER() OVER (PARTITION BY l.id ORDER BY ABS(o.ImporteAprobado - l.SaldoContable), o.LoanID NULLS LAST, o.ImporteAprobado DESC) = 1
"""
