"""Jobs about the matching itself: reconciled rows, enrichment and join health.

Each job takes a Spark session and the folder holding the three feeds and
returns a DataFrame. The SQL constant beside each job states the same result
for an independent SQL engine over the feeds registered as views.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_TOLERANCE, HOT_KEY_ROWS, LEDGER, RISK
from cuadre.functions.columns import before_utc_midnight, col, decimal_lit, money_sum, ratio, utc_date, utc_day_start
from cuadre.operators.quantiles import _null_safe_join
from cuadre.operators.reconcile import enrich, reconcile
from cuadre.plans.core import ENRICHED_SQL, RECONCILED_SQL, enrich_reconciled, enriched, reconciled, with_sql
from cuadre.sources.feeds import feed_path, read_feed, read_feeds
from cuadre.sources.schemas import FEED_SCHEMAS


def reconcile_feeds(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Every origination row matched with the ledger rows of the same loan and customer.

    Unpaired rows of either feed appear once with the other side's columns null;
    amounts are zero-filled and differences above ``tolerance`` are flagged.
    """
    return reconciled(spark, data_dir, tolerance)


RECONCILE_FEEDS_SQL = with_sql(RECONCILED_SQL, "SELECT * FROM reconciled")


def enrich_with_risk(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Reconciled rows with PD, LGD, EAD and provision attached by loan number."""
    return enriched(spark, data_dir, tolerance)


ENRICH_WITH_RISK_SQL = with_sql(ENRICHED_SQL, "SELECT * FROM enriched")


def match_status_counts(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Rows, distinct loans, mismatches and absolute difference per match status."""
    return reconciled(spark, data_dir, tolerance).groupBy("_merge").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_distinct(col("LoanID")).alias("num_loans"),
        F.count_if(col("mismatch")).alias("num_mismatches"),
        money_sum(col("abs_difference")).alias("total_abs_difference"),
    )


MATCH_STATUS_COUNTS_SQL = with_sql(
    RECONCILED_SQL,
    """
SELECT _merge, COUNT(*) AS num_rows, COUNT(DISTINCT LoanID) AS num_loans,
       CAST(COUNT(*) FILTER (WHERE mismatch) AS BIGINT) AS num_mismatches,
       CAST(SUM(abs_difference) AS DECIMAL(38,2)) AS total_abs_difference
FROM reconciled GROUP BY _merge""",
)


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*[col(k).alias(f"__k_{k}") for k in keys]).distinct()


def unmatched_originations(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 31)
) -> DataFrame:
    """Origination rows with no ledger row of the same loan and customer.

    A null-safe left anti join: the ledger side is reduced to its distinct keys
    before the shuffle. ``days_since_disbursement`` counts days from the
    disbursement date to ``as_of``.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    keys = ["LoanID", "ClienteID"]
    booked = _keyed(ledger, keys)
    cond = originations["LoanID"].eqNullSafe(booked["__k_LoanID"]) & originations["ClienteID"].eqNullSafe(
        booked["__k_ClienteID"]
    )
    return originations.join(booked, cond, "left_anti").withColumn(
        "days_since_disbursement", F.datediff(F.lit(as_of), col("FechaDesembolso"))
    )


UNMATCHED_ORIGINATIONS_SQL = """
SELECT o.*, CAST(DATE '2026-12-31' - o.FechaDesembolso AS INTEGER) AS days_since_disbursement
FROM loan_originations o
WHERE NOT EXISTS (SELECT 1 FROM ledger_balances l
                  WHERE l.LoanID IS NOT DISTINCT FROM o.LoanID AND l.ClienteID IS NOT DISTINCT FROM o.ClienteID)
"""


def unbooked_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with no origination row of the same loan and customer.

    ``loan_known`` tells whether the loan number exists in originations under
    another customer number.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    keys = ["LoanID", "ClienteID"]
    disbursed = _keyed(originations, keys)
    cond = ledger["LoanID"].eqNullSafe(disbursed["__k_LoanID"]) & ledger["ClienteID"].eqNullSafe(
        disbursed["__k_ClienteID"]
    )
    unbooked = ledger.join(disbursed, cond, "left_anti")
    known = originations.where(col("LoanID").isNotNull()).select("LoanID").distinct().withColumn("__known", F.lit(True))
    out = enrich(unbooked, known, key="LoanID", always_suffix=())
    return out.select(*[col(c) for c in ledger.columns], F.coalesce(F.col("__known"), F.lit(False)).alias("loan_known"))


UNBOOKED_LEDGER_ROWS_SQL = """
SELECT l.*, (l.LoanID IS NOT NULL AND EXISTS (SELECT 1 FROM loan_originations o WHERE o.LoanID = l.LoanID)) AS loan_known
FROM ledger_balances l
WHERE NOT EXISTS (SELECT 1 FROM loan_originations o
                  WHERE o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID)
"""


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose customer number differs between originations and the ledger.

    Both feeds are first reduced to (LoanID, ClienteID) row counts, so a
    customer holding a third of all loans is pre-aggregated before the join on
    LoanID; every differing combination is reported.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)

    def counts(df: DataFrame, name: str, rows: str) -> DataFrame:
        return (
            df.where(col("LoanID").isNotNull() & col("ClienteID").isNotNull())
            .groupBy("LoanID", "ClienteID")
            .agg(F.count(F.lit(1)).alias(rows))
            .withColumnRenamed("ClienteID", name)
        )

    o = counts(originations, "orig_cliente_id", "num_orig_rows")
    lg = counts(ledger, "ledger_cliente_id", "num_ledger_rows")
    return (
        o.join(lg, "LoanID")
        .where(F.col("orig_cliente_id") != F.col("ledger_cliente_id"))
        .select("LoanID", "orig_cliente_id", "ledger_cliente_id", "num_orig_rows", "num_ledger_rows")
    )


CUSTOMER_ID_CONFLICTS_SQL = """
WITH o AS (SELECT LoanID, ClienteID, COUNT(*) AS n FROM loan_originations
           WHERE LoanID IS NOT NULL AND ClienteID IS NOT NULL GROUP BY ALL),
     l AS (SELECT LoanID, ClienteID, COUNT(*) AS n FROM ledger_balances
           WHERE LoanID IS NOT NULL AND ClienteID IS NOT NULL GROUP BY ALL)
SELECT o.LoanID, o.ClienteID AS orig_cliente_id, l.ClienteID AS ledger_cliente_id,
       o.n AS num_orig_rows, l.n AS num_ledger_rows
FROM o JOIN l ON o.LoanID = l.LoanID AND o.ClienteID <> l.ClienteID
"""


def orphan_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows whose loan number is in neither originations nor the ledger."""
    originations, ledger, risk = read_feeds(spark, data_dir)
    loans = originations.select("LoanID").unionByName(ledger.select("LoanID")).where(col("LoanID").isNotNull()).distinct()
    return risk.join(loans, "LoanID", "left_anti")


ORPHAN_RISK_ROWS_SQL = """
SELECT k.* FROM risk_parameters k
WHERE NOT EXISTS (SELECT 1 FROM loan_originations o WHERE o.LoanID = k.LoanID)
  AND NOT EXISTS (SELECT 1 FROM ledger_balances l WHERE l.LoanID = k.LoanID)
"""


def risk_fanout_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with more than one risk row, which multiply downstream totals."""
    risk = read_feed(spark, feed_path(data_dir, RISK), FEED_SCHEMAS[RISK])
    whole = risk.groupBy(*risk.columns).agg(F.count(F.lit(1)).alias("__c"))
    return (
        whole.groupBy("LoanID")
        .agg(
            F.sum("__c").cast("long").alias("num_rows"),
            F.count(F.lit(1)).alias("num_distinct_rows"),
            F.count_distinct("extracted_at").alias("num_runs"),
            F.max("extracted_at").alias("latest_extracted_at"),
        )
        .where(F.col("num_rows") > 1)
    )


RISK_FANOUT_LOANS_SQL = """
WITH whole AS (SELECT LoanID, PD, LGD, EAD, Provision, extracted_at, COUNT(*) AS c
               FROM risk_parameters GROUP BY ALL)
SELECT LoanID, CAST(SUM(c) AS BIGINT) AS num_rows, COUNT(*) AS num_distinct_rows,
       COUNT(DISTINCT extracted_at) AS num_runs, MAX(extracted_at) AS latest_extracted_at
FROM whole GROUP BY LoanID HAVING SUM(c) > 1
"""


def null_key_matches(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Reconciled rows with a null loan or customer number, and which key is null."""
    rows = reconciled(spark, data_dir, tolerance)
    loan_null, cust_null = col("LoanID").isNull(), col("ClienteID").isNull()
    return rows.where(loan_null | cust_null).select(
        "LoanID",
        "ClienteID",
        "_merge",
        "ImporteAprobado",
        "SaldoContable",
        "mismatch",
        F.when(loan_null & cust_null, F.lit("both"))
        .when(loan_null, F.lit("loan"))
        .otherwise(F.lit("customer"))
        .alias("null_key"),
    )


NULL_KEY_MATCHES_SQL = with_sql(
    RECONCILED_SQL,
    """
SELECT LoanID, ClienteID, _merge, ImporteAprobado, SaldoContable, mismatch,
       CASE WHEN LoanID IS NULL AND ClienteID IS NULL THEN 'both'
            WHEN LoanID IS NULL THEN 'loan' ELSE 'customer' END AS null_key
FROM reconciled WHERE LoanID IS NULL OR ClienteID IS NULL""",
)


def ledger_before_disbursement(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Matched rows whose ledger date lies before the disbursement date."""
    rows = reconciled(spark, data_dir, tolerance)
    return rows.where(
        (col("_merge") == "both") & (col("Fecha") < col("FechaDesembolso"))
    ).select(
        "LoanID",
        "ClienteID",
        "FechaDesembolso",
        "Fecha",
        F.datediff(col("FechaDesembolso"), col("Fecha")).alias("days_early"),
        "CentroCosto",
        "mismatch",
    )


LEDGER_BEFORE_DISBURSEMENT_SQL = with_sql(
    RECONCILED_SQL,
    """
SELECT LoanID, ClienteID, FechaDesembolso, Fecha, CAST(FechaDesembolso - Fecha AS INTEGER) AS days_early,
       CentroCosto, mismatch
FROM reconciled WHERE _merge = 'both' AND Fecha < FechaDesembolso""",
)


def risk_coverage_by_segment(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Share of reconciled rows per segment whose loan has risk data, before fan-out.

    The risk feed is reduced to one row per loan with its row count before the
    join, so enrichment's multiplication never happens here; the lookup join
    spreads null-loan rows over several tasks.
    """
    originations, ledger, risk = read_feeds(spark, data_dir)
    rows = reconcile(originations, ledger, tolerance=tolerance, hot_key_rows=HOT_KEY_ROWS)
    per_loan = risk.groupBy("LoanID").agg(F.count(F.lit(1)).alias("__risk_rows"))
    joined = enrich(rows, per_loan, key="LoanID", always_suffix=())
    return (
        joined.groupBy("RiesgoAsignado")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(F.col("__risk_rows").isNotNull()).alias("num_covered"),
            F.count_if(F.col("__risk_rows") >= 2).alias("num_multi_risk"),
        )
        .select(
            "RiesgoAsignado",
            "num_rows",
            "num_covered",
            ratio(F.col("num_covered"), F.col("num_rows")).alias("coverage"),
            "num_multi_risk",
        )
    )


RISK_COVERAGE_BY_SEGMENT_SQL = with_sql(
    RECONCILED_SQL,
    """,
per_loan AS (SELECT LoanID, COUNT(*) AS n FROM risk_parameters GROUP BY LoanID)
SELECT r.RiesgoAsignado, COUNT(*) AS num_rows,
       CAST(COUNT(*) FILTER (WHERE p.n IS NOT NULL) AS BIGINT) AS num_covered,
       CAST(COUNT(*) FILTER (WHERE p.n IS NOT NULL) AS DOUBLE) / COUNT(*) AS coverage,
       CAST(COUNT(*) FILTER (WHERE p.n >= 2) AS BIGINT) AS num_multi_risk
FROM reconciled r LEFT JOIN per_loan p ON r.LoanID = p.LoanID
GROUP BY r.RiesgoAsignado""",
)


def ead_ledger_gap(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Matched rows whose risk exposure differs from the ledger balance by more than ``tolerance``."""
    originations, ledger, risk = read_feeds(spark, data_dir)
    matched = reconcile(originations, ledger, tolerance=tolerance, how="inner", hot_key_rows=HOT_KEY_ROWS)
    rows = enrich_reconciled(matched, risk)
    gap = col("EAD") - col("SaldoContable")
    return (
        rows.where(col("EAD").isNotNull())
        .select("LoanID", "ClienteID", "SaldoContable", "EAD", gap.alias("ead_gap"), "CentroCosto")
        .where(F.abs(F.col("ead_gap")) > decimal_lit(tolerance))
    )


EAD_LEDGER_GAP_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT LoanID, ClienteID, SaldoContable, EAD, CAST(EAD - SaldoContable AS DECIMAL(19,2)) AS ead_gap, CentroCosto
FROM enriched WHERE _merge = 'both' AND EAD IS NOT NULL AND ABS(EAD - SaldoContable) > 1000.00""",
)


def _status(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("LoanID", "ClienteID").agg(
        F.when(F.max(col("mismatch").cast("int")) == 1, F.lit("mismatch")).otherwise(F.lit("match")).alias(name)
    )


def reconciliation_status_changes(
    spark: SparkSession,
    data_dir: str,
    before: dt.date = dt.date(2027, 1, 1),
    after: dt.date = dt.date(2027, 1, 9),
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Loan/customer pairs whose status differs between two cut-offs.

    The reconciliation is recomputed on the feed rows that had arrived before
    each cut-off (00:00 UTC). Status is 'mismatch' if any reconciled row of the
    pair mismatches, 'match' otherwise, null when the pair has no row.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)

    def as_of(day: dt.date) -> DataFrame:
        o = originations.where(before_utc_midnight(col("extracted_at"), day))
        lg = ledger.where(before_utc_midnight(col("extracted_at"), day))
        return reconcile(o, lg, tolerance=tolerance, hot_key_rows=HOT_KEY_ROWS)

    old = _status(as_of(before), "status_before")
    new = _status(as_of(after), "status_after")
    cond = old["LoanID"].eqNullSafe(new["LoanID"]) & old["ClienteID"].eqNullSafe(new["ClienteID"])
    out = old.join(new, cond, "full").select(
        F.coalesce(old["LoanID"], new["LoanID"]).alias("LoanID"),
        F.coalesce(old["ClienteID"], new["ClienteID"]).alias("ClienteID"),
        old["status_before"],
        new["status_after"],
    )
    return out.where(~F.col("status_before").eqNullSafe(F.col("status_after")))


RECONCILIATION_STATUS_CHANGES_SQL = """
WITH rec1 AS (
  SELECT COALESCE(o.LoanID, l.LoanID) AS LoanID, COALESCE(o.ClienteID, l.ClienteID) AS ClienteID,
         ABS(COALESCE(o.ImporteAprobado, 0) - COALESCE(l.SaldoContable, 0)) > 1000.00 AS mismatch
  FROM (SELECT * FROM loan_originations WHERE extracted_at < TIMESTAMPTZ '2027-01-01 00:00:00+00') o
  FULL OUTER JOIN (SELECT * FROM ledger_balances WHERE extracted_at < TIMESTAMPTZ '2027-01-01 00:00:00+00') l
    ON o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID),
rec2 AS (
  SELECT COALESCE(o.LoanID, l.LoanID) AS LoanID, COALESCE(o.ClienteID, l.ClienteID) AS ClienteID,
         ABS(COALESCE(o.ImporteAprobado, 0) - COALESCE(l.SaldoContable, 0)) > 1000.00 AS mismatch
  FROM (SELECT * FROM loan_originations WHERE extracted_at < TIMESTAMPTZ '2027-01-09 00:00:00+00') o
  FULL OUTER JOIN (SELECT * FROM ledger_balances WHERE extracted_at < TIMESTAMPTZ '2027-01-09 00:00:00+00') l
    ON o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID),
s1 AS (SELECT LoanID, ClienteID, CASE WHEN BOOL_OR(mismatch) THEN 'mismatch' ELSE 'match' END AS status_before
       FROM rec1 GROUP BY ALL),
s2 AS (SELECT LoanID, ClienteID, CASE WHEN BOOL_OR(mismatch) THEN 'mismatch' ELSE 'match' END AS status_after
       FROM rec2 GROUP BY ALL)
SELECT COALESCE(s1.LoanID, s2.LoanID) AS LoanID, COALESCE(s1.ClienteID, s2.ClienteID) AS ClienteID,
       s1.status_before, s2.status_after
FROM s1 FULL OUTER JOIN s2
  ON s1.LoanID IS NOT DISTINCT FROM s2.LoanID AND s1.ClienteID IS NOT DISTINCT FROM s2.ClienteID
WHERE s1.status_before IS DISTINCT FROM s2.status_after
"""


def late_ledger_rows(spark: SparkSession, data_dir: str, allowed_lag_days: int = 30) -> DataFrame:
    """Ledger rows that landed more than ``allowed_lag_days`` after their accounting date."""
    from cuadre.operators.history import late_rows

    ledger = read_feed(spark, feed_path(data_dir, LEDGER), FEED_SCHEMAS[LEDGER])
    return late_rows(ledger, "Fecha", allowed_lag_days)


LATE_LEDGER_ROWS_SQL = """
SELECT *, CAST(CAST(timezone('UTC', extracted_at) AS DATE) - Fecha AS INTEGER) AS lag_days
FROM ledger_balances
WHERE Fecha IS NOT NULL
  AND extracted_at > CAST(Fecha AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 30 DAY
"""


def _first_alone_mismatch(df: DataFrame, amount: str, tolerance: Decimal, name: str) -> DataFrame:
    """Per (LoanID, ClienteID): earliest arrival of a row whose amount alone exceeds the tolerance."""
    over = F.abs(F.coalesce(col(amount), F.lit(0).cast(dict(df.dtypes)[amount]))) > decimal_lit(tolerance)
    return df.where(over).groupBy("LoanID", "ClienteID").agg(F.min("extracted_at").alias(name))


def mismatch_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2027, 1, 8),
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """How long each loan/customer pair mismatched at ``as_of`` has been mismatched.

    The reconciliation of a run date D uses the feed rows that arrived before
    D+1 at 00:00 UTC, as the daily snapshot does. For every pair (null equal to
    null) mismatched on ``as_of``, ``days_mismatched`` counts the consecutive run
    dates ending at ``as_of`` on which it was mismatched, however many, and
    ``first_mismatched`` is the first of them.

    Rows never disappear, so a few arrival times per pair decide its status at
    any cut-off c. While only one side has arrived, the pair mismatches once a
    row over the tolerance on its own has arrived (earliest such arrival per
    feed). Once both sides have arrived, it mismatches once some mismatching
    pair of rows exists, i.e. from the later arrival of the earliest such pair
    (one reconciliation over all rows). The streak starts on the day of that
    arrival, or already on the day of the one-sided one if the run date before
    was still mismatched one-sided. No run date is reconciled again.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    rows = reconcile(originations, ledger, tolerance=tolerance, hot_key_rows=HOT_KEY_ROWS)
    both_mismatch = col("mismatch") & (col("_merge") == "both")
    per_pair = rows.groupBy("LoanID", "ClienteID").agg(
        F.min("extracted_at_orig").alias("first_o"),
        F.min("extracted_at_cont").alias("first_l"),
        F.min(F.when(both_mismatch, F.greatest("extracted_at_orig", "extracted_at_cont"))).alias("m_pair"),
    )
    keys = ["LoanID", "ClienteID"]
    per_pair = _null_safe_join(per_pair, _first_alone_mismatch(originations, "ImporteAprobado", tolerance, "m_o"), keys, "left")
    per_pair = _null_safe_join(per_pair, _first_alone_mismatch(ledger, "SaldoContable", tolerance, "m_l"), keys, "left")

    far = F.lit(dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc))
    fo, fl = F.coalesce(col("first_o"), far), F.coalesce(col("first_l"), far)
    mo, ml, mp = (F.coalesce(col(c), far) for c in ("m_o", "m_l", "m_pair"))
    cutoff = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc))

    def one_sided(c: Column) -> tuple[Column, Column]:
        return (c <= fl) & (c > mo), (c <= fo) & (c > ml)

    pair_day = utc_date(mp)
    alone_o, alone_l = one_sided(cutoff)
    before_o, before_l = one_sided(utc_day_start(pair_day))
    both_sides = (cutoff > fo) & (cutoff > fl) & (cutoff > mp)
    first = (
        F.when(alone_o | (both_sides & before_o), utc_date(mo))
        .when(alone_l | (both_sides & before_l), utc_date(ml))
        .when(both_sides, pair_day)
    )
    out = per_pair.withColumn("first_mismatched", first).where(F.col("first_mismatched").isNotNull())
    days = (F.datediff(F.lit(as_of), F.col("first_mismatched")) + 1).cast("int")
    return out.select("LoanID", "ClienteID", days.alias("days_mismatched"), "first_mismatched")


# The status of a pair is worked out anew at the end of every day on which a row of it arrived.
MISMATCH_AGING_SQL = """
WITH o AS (SELECT LoanID, ClienteID, COALESCE(ImporteAprobado, 0) AS amount, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS d
           FROM loan_originations),
l AS (SELECT LoanID, ClienteID, COALESCE(SaldoContable, 0) AS amount, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS d
      FROM ledger_balances),
days AS (SELECT DISTINCT LoanID, ClienteID, d FROM (SELECT * FROM o UNION ALL SELECT * FROM l) WHERE d <= DATE '2027-01-08'),
with_o AS (SELECT e.LoanID, e.ClienteID, e.d, COUNT(o.d) AS n, COALESCE(BOOL_OR(ABS(o.amount) > 1000.00), FALSE) AS over
           FROM days e LEFT JOIN o ON e.LoanID IS NOT DISTINCT FROM o.LoanID AND e.ClienteID IS NOT DISTINCT FROM o.ClienteID AND o.d <= e.d
           GROUP BY ALL),
with_l AS (SELECT e.LoanID, e.ClienteID, e.d, COUNT(l.d) AS n, COALESCE(BOOL_OR(ABS(l.amount) > 1000.00), FALSE) AS over
           FROM days e LEFT JOIN l ON e.LoanID IS NOT DISTINCT FROM l.LoanID AND e.ClienteID IS NOT DISTINCT FROM l.ClienteID AND l.d <= e.d
           GROUP BY ALL),
pairs AS (SELECT o.LoanID, o.ClienteID, MIN(GREATEST(o.d, l.d)) AS d
          FROM o JOIN l ON o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID
          WHERE ABS(o.amount - l.amount) > 1000.00 GROUP BY ALL),
status AS (
  SELECT a.LoanID, a.ClienteID, a.d,
         CASE WHEN a.n > 0 AND b.n > 0 THEN COALESCE(p.d <= a.d, FALSE) WHEN a.n > 0 THEN a.over ELSE b.over END AS bad
  FROM with_o a
  JOIN with_l b ON a.LoanID IS NOT DISTINCT FROM b.LoanID AND a.ClienteID IS NOT DISTINCT FROM b.ClienteID AND a.d = b.d
  LEFT JOIN pairs p ON a.LoanID IS NOT DISTINCT FROM p.LoanID AND a.ClienteID IS NOT DISTINCT FROM p.ClienteID),
good AS (SELECT *, MAX(CASE WHEN NOT bad THEN d END) OVER (PARTITION BY LoanID, ClienteID) AS last_good FROM status),
streak AS (SELECT LoanID, ClienteID, MIN(d) AS first_mismatched FROM good WHERE d > COALESCE(last_good, DATE '0001-01-01') GROUP BY ALL)
SELECT LoanID, ClienteID, CAST(DATE '2027-01-08' - first_mismatched + 1 AS INTEGER) AS days_mismatched, first_mismatched FROM streak
"""
