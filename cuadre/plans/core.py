"""Shared stages of every portfolio job, and their SQL statement.

The stages are:

1. ``reconciled``: originations fully outer-matched with the ledger on
   (LoanID, ClienteID), null equal to null, amounts zero-filled and compared.
2. ``enriched``: reconciled rows left-joined with the risk feed on LoanID; NaN
   PD and LGD become null.
3. ``scored``: enriched rows with the PD bucket and the risk mismatch score.
4. ``flagged``: scored rows with the portfolio-wide anomaly flag and the seven
   quality flags.

The SQL constants state the same stages for an independent SQL engine over the
three feeds registered as views under their table names; the test suite checks
the Spark jobs against them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cuadre.config import DEFAULT_QUANTILE, DEFAULT_TOLERANCE, HOT_KEY_ROWS
from cuadre.functions.columns import col
from cuadre.operators.quality import quality_flags
from cuadre.operators.reconcile import COMPARISON, add_mismatch, enrich, reconcile
from cuadre.operators.risk import add_anomaly, add_pd_bucket, add_risk_score, normalize_nan
from cuadre.sources.feeds import read_feeds


def reconciled(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE, hot_key_rows: int | None = HOT_KEY_ROWS
) -> DataFrame:
    """Originations matched with the ledger (hot key groups split above ``hot_key_rows``)."""
    originations, ledger, _ = read_feeds(spark, data_dir)
    return reconcile(originations, ledger, tolerance=tolerance, hot_key_rows=hot_key_rows)


def enrich_reconciled(rows: DataFrame, risk: DataFrame) -> DataFrame:
    """Attach risk parameters; NaN PD and LGD become null."""
    return normalize_nan(enrich(rows, risk))


def enriched(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    originations, ledger, risk = read_feeds(spark, data_dir)
    return enriched_from(originations, ledger, risk, tolerance)


def enriched_from(
    originations: DataFrame,
    ledger: DataFrame,
    risk: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    hot_key_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Reconciled rows with risk parameters attached.

    What follows from the amounts is computed after the risk join, so it is not shuffled.
    """
    rows = reconcile(originations, ledger, tolerance=tolerance, hot_key_rows=hot_key_rows)
    joined = enrich_reconciled(rows.drop(*COMPARISON), risk)
    order = [*rows.columns, *[c for c in joined.columns if c not in rows.columns]]
    return add_mismatch(joined, tolerance=tolerance).select(*[col(c) for c in order])


def scored(rows: DataFrame) -> DataFrame:
    """Enriched rows plus ``PD_bucket`` and ``Risk_Mismatch_Score``."""
    return add_risk_score(add_pd_bucket(rows))


def flagged(rows: DataFrame, quantile: float = DEFAULT_QUANTILE) -> DataFrame:
    """Scored rows plus ``anomaly`` (portfolio-wide threshold) and quality flags.

    Computing the threshold runs its own small jobs over ``rows``; persist or
    checkpoint ``rows`` first when it is expensive to recompute.
    """
    return quality_flags(add_anomaly(scored(rows), quantile=quantile))


# What the KPIs of a portfolio or of its parts are computed from, besides the anomaly flag.
KPI_INPUTS = ["LoanID", "CentroCosto", "ImporteAprobado", "SaldoContable", "abs_difference", "mismatch", "any_quality_issue"]


def kpi_rows(rows: DataFrame, quantile: float = DEFAULT_QUANTILE) -> DataFrame:
    """Enriched rows reduced to what the KPIs need, with the anomaly flag.

    Only these columns are written before the threshold is searched.
    """
    return add_anomaly(quality_flags(rows).select(*KPI_INPUTS), quantile=quantile)


def exact_quantile_sql(relation: str, value: str, q: float, by: tuple[str, ...] = ()) -> str:
    """SQL subquery for the exact linear quantile ``v[i] + (h - i)(v[i+1] - v[i])``.

    ``h = (n - 1) q`` and the interpolation are computed in doubles, exactly as
    the Spark operator does. Columns: the ``by`` columns, ``n`` and ``value``.
    """
    keys = ", ".join(by)
    part = f"PARTITION BY {keys}" if by else ""
    lead = f"{keys}, " if by else ""
    group = f"GROUP BY {keys}" if by else ""
    return f"""(
  SELECT {lead}COALESCE(ANY_VALUE(n), 0) AS n,
         ANY_VALUE(vi) + (ANY_VALUE(h) - FLOOR(ANY_VALUE(h))) * (ANY_VALUE(vj) - ANY_VALUE(vi)) AS value
  FROM (
    SELECT {lead}n, h,
           MAX(x) FILTER (WHERE r = CAST(FLOOR(h) AS BIGINT)) OVER ({part}) AS vi,
           MAX(x) FILTER (WHERE r = LEAST(CAST(FLOOR(h) AS BIGINT) + 1, n - 1)) OVER ({part}) AS vj
    FROM (
      SELECT {lead}x, ROW_NUMBER() OVER ({part} ORDER BY x) - 1 AS r, COUNT(*) OVER ({part}) AS n,
             CAST(COUNT(*) OVER ({part}) - 1 AS DOUBLE) * CAST({q!r} AS DOUBLE) AS h
      FROM (SELECT {lead}CAST({value} AS DOUBLE) AS x FROM {relation}
            WHERE {value} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE)))))
  {group})"""


# Reconciled rows, for an SQL engine with the feeds as views.
RECONCILED_SQL = """
reconciled AS (
  SELECT COALESCE(o.LoanID, l.LoanID) AS LoanID,
         COALESCE(o.ClienteID, l.ClienteID) AS ClienteID,
         o.FechaDesembolso,
         CAST(COALESCE(o.ImporteAprobado, 0) AS DECIMAL(18,2)) AS ImporteAprobado,
         o.RiesgoAsignado,
         o.extracted_at AS extracted_at_orig,
         l.Fecha,
         CAST(COALESCE(l.SaldoContable, 0) AS DECIMAL(18,2)) AS SaldoContable,
         l.CentroCosto,
         l.extracted_at AS extracted_at_cont,
         CAST(COALESCE(o.ImporteAprobado, 0) - COALESCE(l.SaldoContable, 0) AS DECIMAL(19,2)) AS difference,
         CAST(ABS(COALESCE(o.ImporteAprobado, 0) - COALESCE(l.SaldoContable, 0)) AS DECIMAL(19,2)) AS abs_difference,
         ABS(COALESCE(o.ImporteAprobado, 0) - COALESCE(l.SaldoContable, 0)) > 1000.00 AS mismatch,
         CASE WHEN o.__o AND l.__l THEN 'both' WHEN o.__o THEN 'left_only' ELSE 'right_only' END AS _merge
  FROM (SELECT *, TRUE AS __o FROM loan_originations) o
  FULL OUTER JOIN (SELECT *, TRUE AS __l FROM ledger_balances) l
    ON o.LoanID IS NOT DISTINCT FROM l.LoanID AND o.ClienteID IS NOT DISTINCT FROM l.ClienteID
)"""

# Enriched rows: reconciled rows with the risk feed attached.
ENRICHED_SQL = (
    RECONCILED_SQL
    + """,
enriched AS (
  SELECT r.*,
         CASE WHEN isnan(k.PD) THEN NULL ELSE k.PD END AS PD,
         CASE WHEN isnan(k.LGD) THEN NULL ELSE k.LGD END AS LGD,
         k.EAD, k.Provision, k.extracted_at AS extracted_at_risk
  FROM reconciled r LEFT JOIN risk_parameters k ON r.LoanID = k.LoanID
)"""
)

# Enriched rows with PD bucket, score, anomaly and quality flags.
FLAGGED_SQL = (
    ENRICHED_SQL
    + """,
scored AS (
  SELECT e.*,
         CASE WHEN COALESCE(e.PD, 0.0) >= 0 AND COALESCE(e.PD, 0.0) <= 0.01 THEN '[0-1%]'
              WHEN COALESCE(e.PD, 0.0) > 0.01 AND COALESCE(e.PD, 0.0) <= 0.03 THEN '(1-3%]'
              WHEN COALESCE(e.PD, 0.0) > 0.03 AND COALESCE(e.PD, 0.0) <= 0.07 THEN '(3-7%]'
              WHEN COALESCE(e.PD, 0.0) > 0.07 AND COALESCE(e.PD, 0.0) <= 1.0 THEN '(>7%)'
         END AS PD_bucket,
         COALESCE(e.PD, 0.0) * COALESCE(e.LGD, 0.0) * CAST(e.abs_difference AS DOUBLE) AS Risk_Mismatch_Score
  FROM enriched e
),
threshold AS (
  SELECT value AS t FROM """
    + exact_quantile_sql("enriched", "abs_difference", 0.99)
    + """
),
flagged AS (
  SELECT s.*,
         COALESCE(CAST(s.abs_difference AS DOUBLE) > (SELECT t FROM threshold), FALSE) AS anomaly,
         s.PD IS NULL AS missing_PD,
         s.LGD IS NULL AS missing_LGD,
         s.EAD IS NULL AS missing_EAD,
         s.SaldoContable < 0 AS negative_saldo,
         s.ImporteAprobado < 0 AS negative_importe_aprobado,
         COALESCE(s.Provision < 0, TRUE) AS inconsistent_provision,
         s.CentroCosto IS NULL AS missing_centro_costo,
         (s.PD IS NULL OR s.LGD IS NULL OR s.EAD IS NULL OR s.SaldoContable < 0 OR s.ImporteAprobado < 0
          OR COALESCE(s.Provision < 0, TRUE) OR s.CentroCosto IS NULL) AS any_quality_issue
  FROM scored s
)"""
)

DETAIL_SELECT_SQL = """
SELECT LoanID, ClienteID, FechaDesembolso, ImporteAprobado, Fecha, SaldoContable, difference,
       abs_difference, mismatch, anomaly, Risk_Mismatch_Score, RiesgoAsignado, PD, LGD, EAD,
       Provision, CentroCosto, PD_bucket, _merge
FROM flagged"""


def with_sql(ctes: str, body: str) -> str:
    """A full statement from a CTE chain and a final query."""
    return f"WITH {ctes.strip()}\n{body.strip()}\n"
