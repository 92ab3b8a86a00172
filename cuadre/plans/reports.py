"""Portfolio reports over the enriched rows: buckets, scores, anomalies, quality,
KPIs and concentration.

Each job takes a Spark session and the folder holding the three feeds. The SQL
constant beside a job states its result for an independent SQL engine.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_QUANTILE, DEFAULT_TOLERANCE, LEDGER, ORIGINATIONS, RISK
from cuadre.functions.columns import col, flag
from cuadre.operators.quality import ENRICHED_CHECKS, duplicate_keys, flag_counts, quality_flags, quality_report
from cuadre.operators.quantiles import _BROADCAST_ROWS, _null_safe_join, exact_quantiles
from cuadre.operators.reports import (
    concentration,
    concentration_dense,
    detail_report,
    issue_rates,
    mismatch_counts,
    mismatch_pivot,
    mismatched_only,
    portfolio_kpis as kpi_record,
    summary_metrics as summary_report,
)
from cuadre.operators.reconcile import enrich
from cuadre.operators.risk import add_anomaly, anomaly_threshold as threshold_of
from cuadre.plans.core import (
    DETAIL_SELECT_SQL,
    ENRICHED_SQL,
    FLAGGED_SQL,
    enriched,
    exact_quantile_sql,
    enriched_from,
    flagged,
    kpi_rows,
    scored,
    with_sql,
)
from cuadre.session import materialize
from cuadre.sources.feeds import read_feeds


def pd_bucket_assignment(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Each enriched row with its right-closed PD bucket label."""
    return scored(enriched(spark, data_dir, tolerance)).select("LoanID", "ClienteID", "_merge", "PD", "PD_bucket")


PD_BUCKET_ASSIGNMENT_SQL = with_sql(FLAGGED_SQL, "SELECT LoanID, ClienteID, _merge, PD, PD_bucket FROM scored")


def risk_mismatch_score(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Each enriched row scored by PD * LGD * absolute difference."""
    return scored(enriched(spark, data_dir, tolerance)).select(
        "LoanID", "ClienteID", "_merge", "PD", "LGD", "abs_difference", "Risk_Mismatch_Score"
    )


RISK_MISMATCH_SCORE_SQL = with_sql(
    FLAGGED_SQL, "SELECT LoanID, ClienteID, _merge, PD, LGD, abs_difference, Risk_Mismatch_Score FROM scored"
)


def anomaly_threshold(
    spark: SparkSession, data_dir: str, quantile: float = DEFAULT_QUANTILE, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """The exact quantile of the absolute difference over all enriched rows."""
    rows = enriched(spark, data_dir, tolerance)
    threshold, n = threshold_of(rows, "abs_difference", quantile)
    return spark.range(1).select(
        F.lit(threshold).cast("double").alias("threshold"), F.lit(n).cast("long").alias("num_values")
    )


ANOMALY_THRESHOLD_SQL = with_sql(
    ENRICHED_SQL,
    "SELECT value AS threshold, n AS num_values FROM " + exact_quantile_sql("enriched", "abs_difference", 0.99),
)


def anomaly_flags(
    spark: SparkSession, data_dir: str, quantile: float = DEFAULT_QUANTILE, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Each enriched row flagged when its absolute difference exceeds the exact quantile."""
    rows = enriched(spark, data_dir, tolerance).select("LoanID", "ClienteID", "_merge", "abs_difference", "mismatch")
    return add_anomaly(rows, quantile=quantile)


ANOMALY_FLAGS_SQL = with_sql(FLAGGED_SQL, "SELECT LoanID, ClienteID, _merge, abs_difference, mismatch, anomaly FROM flagged")


def anomaly_threshold_by_center(
    spark: SparkSession, data_dir: str, quantile: float = DEFAULT_QUANTILE, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Exact quantile of the absolute difference within each cost centre, and rows above it."""
    # Read twice (thresholds, then counts above them): write the two columns once.
    rows = materialize(enriched(spark, data_dir, tolerance).select("CentroCosto", "abs_difference"), "centre-differences")
    thresholds = exact_quantiles(
        rows, "abs_difference", [quantile], by=["CentroCosto"], materialize_input=False
    ).select(
        "CentroCosto", F.col("value").alias("threshold")
    )
    # One row per centre: broadcast only within the proven bound.
    joined = _null_safe_join(rows, thresholds, ["CentroCosto"], small_right=thresholds.count() <= _BROADCAST_ROWS)
    return joined.groupBy("CentroCosto").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.first("threshold").alias("threshold"),
        F.count_if(col("abs_difference").cast("double") > F.col("threshold")).alias("num_above"),
    )


ANOMALY_THRESHOLD_BY_CENTER_SQL = with_sql(
    ENRICHED_SQL,
    """,
t AS (SELECT CentroCosto, value AS threshold FROM """
    + exact_quantile_sql("enriched", "abs_difference", 0.99, ("CentroCosto",))
    + """)
SELECT e.CentroCosto, COUNT(*) AS num_rows, ANY_VALUE(t.threshold) AS threshold,
       CAST(COUNT(*) FILTER (WHERE CAST(e.abs_difference AS DOUBLE) > t.threshold) AS BIGINT) AS num_above
FROM enriched e JOIN t ON e.CentroCosto IS NOT DISTINCT FROM t.CentroCosto
GROUP BY e.CentroCosto""",
)


def approx_anomaly_threshold(
    spark: SparkSession,
    data_dir: str,
    quantile: float = DEFAULT_QUANTILE,
    rank_error: float = 0.001,
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Sketch-based quantile of the absolute difference with bounded rank error.

    One pass builds the mergeable rank sketch (accuracy ten times tighter than
    ``rank_error`` requires) and the exact count; a second counts rows above
    the estimate.
    """
    rows = materialize(enriched(spark, data_dir, tolerance).select(col("abs_difference").cast("double").alias("v")), "differences")
    accuracy = int(round(10 / rank_error))
    head = rows.agg(F.percentile_approx("v", quantile, accuracy).alias("t"), F.count(F.lit(1)).alias("n")).first()
    threshold, n = head["t"], head["n"]
    above = F.count_if(F.col("v") > F.lit(threshold)) if threshold is not None else F.lit(0)
    return rows.agg(above.cast("long").alias("num_anomalies")).select(
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(n).cast("long").alias("num_values"),
        "num_anomalies",
    )


def data_quality_report(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """The seven data-quality checks and their OR on every enriched row."""
    return quality_report(enriched(spark, data_dir, tolerance))


DATA_QUALITY_REPORT_SQL = with_sql(
    FLAGGED_SQL,
    """
SELECT LoanID, missing_PD, missing_LGD, missing_EAD, negative_saldo, negative_importe_aprobado,
       inconsistent_provision, missing_centro_costo, any_quality_issue
FROM flagged""",
)


def data_quality_summary(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Rows failing each quality check, always eight rows (seven checks and their OR)."""
    report = quality_report(enriched(spark, data_dir, tolerance))
    return flag_counts(report, list(ENRICHED_CHECKS) + ["any_quality_issue"])


DATA_QUALITY_SUMMARY_SQL = with_sql(
    FLAGGED_SQL,
    """,
long AS (
  UNPIVOT (SELECT missing_PD, missing_LGD, missing_EAD, negative_saldo, negative_importe_aprobado,
                  inconsistent_provision, missing_centro_costo, any_quality_issue FROM flagged)
  ON COLUMNS(*) INTO NAME "check" VALUE v)
SELECT c."check", COALESCE(SUM(CASE WHEN l.v THEN 1 ELSE 0 END), 0)::BIGINT AS num_flagged,
       (SELECT COUNT(*) FROM flagged) AS num_rows,
       CASE WHEN (SELECT COUNT(*) FROM flagged) = 0 THEN 0.0
            ELSE COALESCE(SUM(CASE WHEN l.v THEN 1 ELSE 0 END), 0) / (SELECT COUNT(*) FROM flagged) END AS fraction
FROM (VALUES ('missing_PD'), ('missing_LGD'), ('missing_EAD'), ('negative_saldo'), ('negative_importe_aprobado'),
             ('inconsistent_provision'), ('missing_centro_costo'), ('any_quality_issue')) c("check")
LEFT JOIN long l ON l."check" = c."check"
GROUP BY c."check\"""",
)


def duplicate_loans(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Loan numbers occurring more than once in each feed and in the enriched rows."""
    originations, ledger, risk = read_feeds(spark, data_dir)
    rows = materialize(enriched_from(originations, ledger, risk, tolerance), "enriched-rows")
    parts = [
        duplicate_keys(originations, source=ORIGINATIONS),
        duplicate_keys(ledger, source=LEDGER),
        duplicate_keys(risk, source=RISK),
        duplicate_keys(rows, source="enriched"),
    ]
    # with a shuffle of their own, the sources are not counted side by side in the same tasks
    parts = [part.hint("rebalance") for part in parts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("source", "LoanID", "num_rows", "num_distinct_rows")


def _duplicates_sql(source: str, relation: str) -> str:
    return f"""
SELECT '{source}' AS source, LoanID, CAST(SUM(c) AS BIGINT) AS num_rows, COUNT(*) AS num_distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM (SELECT * FROM {relation} WHERE LoanID IS NOT NULL) GROUP BY ALL)
GROUP BY LoanID HAVING SUM(c) > 1"""


DUPLICATE_LOANS_SQL = with_sql(
    ENRICHED_SQL,
    "\nUNION ALL\n".join(
        [
            _duplicates_sql(ORIGINATIONS, ORIGINATIONS),
            _duplicates_sql(LEDGER, LEDGER),
            _duplicates_sql(RISK, RISK),
            _duplicates_sql("enriched", "enriched"),
        ]
    ),
)


def dq_outlier_report(
    spark: SparkSession, data_dir: str, quantile: float = DEFAULT_QUANTILE, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """The quality report plus the percentile outlier and duplicate-loan flags.

    ``any_quality_issue`` keeps covering only the seven original checks.
    Duplicate loans are found by counting rows per loan (map-side combined) and
    joining the repeated loan numbers back with the null-key-spreading lookup
    join, so neither a repeated loan nor the null-loan rows gather in one task.
    """
    checked = quality_flags(enriched(spark, data_dir, tolerance))
    # only the reported columns are written before the threshold is searched
    rows = add_anomaly(checked.select("LoanID", *ENRICHED_CHECKS, "any_quality_issue", "abs_difference"), quantile=quantile)
    repeated = (
        rows.where(col("LoanID").isNotNull())
        .groupBy("LoanID")
        .count()
        .where(F.col("count") > 1)
        .select("LoanID", F.lit(True).alias("__repeated"))
    )
    return enrich(rows, repeated, key="LoanID", always_suffix=()).select(
        "LoanID",
        *ENRICHED_CHECKS,
        "any_quality_issue",
        flag(col("anomaly")).alias("outlier_abs_difference"),
        flag(col("__repeated")).alias("duplicate_loan_id"),
    )


DQ_OUTLIER_REPORT_SQL = with_sql(
    FLAGGED_SQL,
    """,
dup AS (SELECT LoanID FROM flagged WHERE LoanID IS NOT NULL GROUP BY LoanID HAVING COUNT(*) > 1)
SELECT f.LoanID, missing_PD, missing_LGD, missing_EAD, negative_saldo, negative_importe_aprobado,
       inconsistent_provision, missing_centro_costo, any_quality_issue,
       anomaly AS outlier_abs_difference, d.LoanID IS NOT NULL AS duplicate_loan_id
FROM flagged f LEFT JOIN dup d ON f.LoanID = d.LoanID""",
)


def dq_issue_rates_by_center(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Quality issues per cost centre relative to its row count."""
    return issue_rates(quality_flags(enriched(spark, data_dir, tolerance)), "CentroCosto")


DQ_ISSUE_RATES_BY_CENTER_SQL = with_sql(
    FLAGGED_SQL,
    """
SELECT CentroCosto, COUNT(*) AS num_rows,
       CAST(COUNT(*) FILTER (WHERE any_quality_issue) AS BIGINT) AS num_quality_issues,
       CAST(COUNT(*) FILTER (WHERE any_quality_issue) AS DOUBLE) / COUNT(*) AS issue_fraction,
       CAST(COUNT(*) FILTER (WHERE missing_PD) AS BIGINT) AS num_missing_risk
FROM flagged GROUP BY CentroCosto""",
)


def _flagged_rows(spark: SparkSession, data_dir: str, tolerance: Decimal, quantile: float) -> DataFrame:
    return flagged(enriched(spark, data_dir, tolerance), quantile)


def portfolio_kpis(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """The nine portfolio KPIs of one reconciliation run, as one row."""
    return kpi_record(kpi_rows(enriched(spark, data_dir, tolerance), quantile))


PORTFOLIO_KPIS_SQL = with_sql(
    FLAGGED_SQL,
    """
SELECT COUNT(DISTINCT LoanID) AS total_loans,
       CAST(COUNT(*) FILTER (WHERE mismatch) AS BIGINT) AS num_mismatches,
       CASE WHEN COUNT(DISTINCT LoanID) = 0 THEN 0.0
            ELSE COUNT(*) FILTER (WHERE mismatch) / COUNT(DISTINCT LoanID) END AS pct_mismatches,
       CAST(COUNT(*) FILTER (WHERE anomaly) AS BIGINT) AS num_anomalies,
       CAST(COALESCE(SUM(ImporteAprobado), 0) AS DECIMAL(38,2)) AS total_approved,
       CAST(COALESCE(SUM(SaldoContable), 0) AS DECIMAL(38,2)) AS total_ledger,
       CAST(COALESCE(SUM(abs_difference), 0) AS DECIMAL(38,2)) AS total_abs_difference,
       CAST(COUNT(*) FILTER (WHERE any_quality_issue) AS BIGINT) AS num_quality_issues,
       CASE WHEN COUNT(DISTINCT LoanID) = 0 THEN 0.0
            ELSE COUNT(*) FILTER (WHERE any_quality_issue) / COUNT(DISTINCT LoanID) END AS pct_quality_issues
FROM flagged""",
)


def summary_metrics(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Approved, ledger and absolute-difference sums per cost centre and mismatch flag."""
    return summary_report(enriched(spark, data_dir, tolerance), "CentroCosto")


SUMMARY_METRICS_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT CentroCosto, mismatch, COUNT(LoanID) AS num_loans,
       CAST(SUM(ImporteAprobado) AS DECIMAL(38,2)) AS total_approved,
       CAST(SUM(SaldoContable) AS DECIMAL(38,2)) AS total_ledger,
       CAST(SUM(abs_difference) AS DECIMAL(38,2)) AS total_abs_difference
FROM enriched GROUP BY CentroCosto, mismatch
ORDER BY CentroCosto ASC NULLS LAST, mismatch""",
)


def concentration_by_center(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Loans and absolute difference per cost centre and mismatch flag."""
    return concentration(enriched(spark, data_dir, tolerance), "CentroCosto")


def _concentration_sql(dimension: str, relation: str = "enriched") -> str:
    return f"""
SELECT {dimension}, mismatch, COUNT(LoanID) AS num_loans, CAST(SUM(abs_difference) AS DECIMAL(38,2)) AS total_abs_diff
FROM {relation} GROUP BY {dimension}, mismatch ORDER BY {dimension} ASC NULLS LAST, mismatch"""


CONCENTRATION_BY_CENTER_SQL = with_sql(ENRICHED_SQL, _concentration_sql("CentroCosto"))


def concentration_by_risk_segment(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Loans and absolute difference per assigned risk segment and mismatch flag."""
    return concentration(enriched(spark, data_dir, tolerance), "RiesgoAsignado")


CONCENTRATION_BY_RISK_SEGMENT_SQL = with_sql(ENRICHED_SQL, _concentration_sql("RiesgoAsignado"))


def concentration_by_pd_bucket(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Loans and absolute difference per PD bucket and mismatch flag, empty buckets included."""
    return concentration_dense(scored(enriched(spark, data_dir, tolerance)), "PD_bucket")


# Every bucket (plus the null bucket when it occurs) with every observed flag.
CONCENTRATION_BY_PD_BUCKET_SQL = with_sql(
    FLAGGED_SQL,
    """,
g AS (SELECT PD_bucket, mismatch, COUNT(LoanID) AS n, SUM(abs_difference) AS s FROM scored GROUP BY ALL),
levels AS (SELECT * FROM (VALUES ('[0-1%]', 1), ('(1-3%]', 2), ('(3-7%]', 3), ('(>7%)', 4)) v(PD_bucket, pos)
           UNION ALL SELECT NULL, 5 WHERE EXISTS (SELECT 1 FROM g WHERE PD_bucket IS NULL)),
flags AS (SELECT DISTINCT mismatch FROM g)
SELECT lv.PD_bucket, f.mismatch, COALESCE(g.n, 0) AS num_loans,
       CAST(COALESCE(g.s, 0) AS DECIMAL(38,2)) AS total_abs_diff
FROM levels lv CROSS JOIN flags f
LEFT JOIN g ON g.PD_bucket IS NOT DISTINCT FROM lv.PD_bucket AND g.mismatch = f.mismatch
ORDER BY lv.pos, f.mismatch""",
)


def mismatch_by_center(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Mismatched loans per non-null cost centre, smallest first."""
    return mismatch_counts(enriched(spark, data_dir, tolerance), "CentroCosto")


MISMATCH_BY_CENTER_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT CentroCosto, COUNT(LoanID) AS num_loans FROM enriched
WHERE mismatch AND CentroCosto IS NOT NULL GROUP BY CentroCosto ORDER BY num_loans, CentroCosto""",
)


def mismatch_pivot_by_center(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Matched and mismatched loan counts side by side per non-null cost centre."""
    return mismatch_pivot(summary_report(enriched(spark, data_dir, tolerance), "CentroCosto"), "CentroCosto")


MISMATCH_PIVOT_BY_CENTER_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT CentroCosto,
       CAST(COUNT(LoanID) FILTER (WHERE NOT mismatch) AS BIGINT) AS num_matched,
       CAST(COUNT(LoanID) FILTER (WHERE mismatch) AS BIGINT) AS num_mismatched
FROM enriched WHERE CentroCosto IS NOT NULL GROUP BY CentroCosto ORDER BY CentroCosto""",
)


def mismatch_by_risk_segment(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Mismatched loans per assigned risk segment (null segment kept)."""
    return mismatched_only(concentration(enriched(spark, data_dir, tolerance), "RiesgoAsignado"), "RiesgoAsignado")


MISMATCH_BY_RISK_SEGMENT_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT RiesgoAsignado, COUNT(LoanID) AS num_loans FROM enriched WHERE mismatch
GROUP BY RiesgoAsignado ORDER BY RiesgoAsignado ASC NULLS LAST""",
)


def mismatch_by_pd_bucket(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Mismatched loans per PD bucket in bucket order, empty buckets at 0."""
    return mismatched_only(concentration_dense(scored(enriched(spark, data_dir, tolerance)), "PD_bucket"), "PD_bucket")


MISMATCH_BY_PD_BUCKET_SQL = (
    CONCENTRATION_BY_PD_BUCKET_SQL.rsplit("SELECT lv.PD_bucket", 1)[0]
    + """SELECT lv.PD_bucket, COALESCE(g.n, 0) AS num_loans
FROM levels lv CROSS JOIN (SELECT * FROM flags WHERE mismatch) f
LEFT JOIN g ON g.PD_bucket IS NOT DISTINCT FROM lv.PD_bucket AND g.mismatch = f.mismatch
ORDER BY lv.pos
"""
)


def detail_rows(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """The 19-column detailed reconciliation report of one run."""
    return detail_report(_flagged_rows(spark, data_dir, tolerance, quantile))


DETAIL_ROWS_SQL = with_sql(FLAGGED_SQL, DETAIL_SELECT_SQL)


def mismatched_rows(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """Detail rows whose difference exceeds the tolerance, for investigation."""
    return detail_rows(spark, data_dir, tolerance, quantile).where(col("mismatch"))


MISMATCHED_ROWS_SQL = with_sql(FLAGGED_SQL, DETAIL_SELECT_SQL + " WHERE mismatch")
