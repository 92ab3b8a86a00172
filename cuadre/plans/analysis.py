"""Analyses of the reconciled portfolio for operations and risk teams.

Each job takes a Spark session and the folder holding the three feeds. The SQL
constant beside a job states its result where it is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_QUANTILE, DEFAULT_TOLERANCE, LEDGER, ORIGINATIONS, RISK
from cuadre.functions.columns import col, decimal_lit, money_sum, money_sum_or_zero, ratio
from cuadre.functions.text import canonical_code, canonical_name
from cuadre.operators.quantiles import approx_quantiles, exact_quantiles
from cuadre.operators.reports import kpis_by
from cuadre.plans.core import ENRICHED_SQL, FLAGGED_SQL, RECONCILED_SQL, enriched, exact_quantile_sql, flagged, kpi_rows, reconciled, with_sql
from cuadre.sources.feeds import feed_path, read_feed, read_feeds
from cuadre.sources.schemas import FEED_SCHEMAS

# Risk segment codes the origination system is meant to use.
VALID_SEGMENTS = ("A", "B", "C", "D")


def invalid_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment codes other than exactly A, B, C or D, with the repair a trim and upper-casing gives."""
    originations = read_feed(spark, feed_path(data_dir, ORIGINATIONS), FEED_SCHEMAS[ORIGINATIONS])
    valid = F.array(*[F.lit(s) for s in VALID_SEGMENTS])
    counts = (
        originations.where(col("RiesgoAsignado").isNull() | ~col("RiesgoAsignado").isin(*VALID_SEGMENTS))
        .groupBy("RiesgoAsignado")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )
    fixed = canonical_code(col("RiesgoAsignado"))
    return counts.select(
        "RiesgoAsignado",
        F.when(F.array_contains(valid, fixed), fixed).alias("repaired"),
        "num_rows",
    )


INVALID_RISK_SEGMENTS_SQL = """
SELECT RiesgoAsignado,
       CASE WHEN upper(trim(RiesgoAsignado)) IN ('A', 'B', 'C', 'D') THEN upper(trim(RiesgoAsignado)) END AS repaired,
       COUNT(*) AS num_rows
FROM loan_originations
WHERE RiesgoAsignado IS NULL OR RiesgoAsignado NOT IN ('A', 'B', 'C', 'D')
GROUP BY RiesgoAsignado
"""


def _range_issues(name: str, c) -> list:
    usable = c.isNotNull() & ~F.isnan(c)
    return [
        F.when(F.isnan(c), F.lit(f"{name}_nan")),
        F.when(usable & (c < 0), F.lit(f"{name}_negative")),
        F.when(usable & (c > 1), F.lit(f"{name}_above_one")),
    ]


def pd_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows whose PD or LGD is NaN, negative or above one; one row per issue."""
    risk = read_feed(spark, feed_path(data_dir, RISK), FEED_SCHEMAS[RISK])
    issues = F.filter(F.array(*_range_issues("pd", col("PD")), *_range_issues("lgd", col("LGD"))), lambda x: x.isNotNull())
    return risk.select("LoanID", "PD", "LGD", "extracted_at", F.explode(issues).alias("issue"))


# COALESCE keeps the NaN tests out of Parquet statistics pruning, whose min/max skip NaN.
PD_OUT_OF_RANGE_SQL = """
SELECT LoanID, PD, LGD, extracted_at, issue FROM (
  SELECT *, 'pd_nan' AS issue FROM risk_parameters WHERE COALESCE(isnan(PD), FALSE)
  UNION ALL SELECT *, 'pd_negative' FROM risk_parameters WHERE NOT COALESCE(isnan(PD), FALSE) AND PD < 0
  UNION ALL SELECT *, 'pd_above_one' FROM risk_parameters WHERE NOT COALESCE(isnan(PD), FALSE) AND PD > 1
  UNION ALL SELECT *, 'lgd_nan' FROM risk_parameters WHERE COALESCE(isnan(LGD), FALSE)
  UNION ALL SELECT *, 'lgd_negative' FROM risk_parameters WHERE NOT COALESCE(isnan(LGD), FALSE) AND LGD < 0
  UNION ALL SELECT *, 'lgd_above_one' FROM risk_parameters WHERE NOT COALESCE(isnan(LGD), FALSE) AND LGD > 1)
"""


def expected_loss_by_segment(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Exposure, expected loss (PD * LGD * EAD), provisions and their coverage per segment.

    Each row's product is a double; the products are summed as decimals with
    ten places, so the total does not depend on how rows are partitioned.
    """
    rows = enriched(spark, data_dir, tolerance)
    complete = col("PD").isNotNull() & col("LGD").isNotNull() & col("EAD").isNotNull()
    product = (col("PD") * col("LGD") * col("EAD").cast("double")).cast("decimal(38,10)")
    agg = rows.groupBy("RiesgoAsignado").agg(
        F.count(F.lit(1)).alias("num_rows"),
        money_sum_or_zero(col("EAD")).alias("total_ead"),
        F.coalesce(F.sum(F.when(complete, product)), F.lit(0)).cast("double").alias("expected_loss"),
        money_sum_or_zero(col("Provision")).alias("total_provision"),
        F.count_if(~complete).alias("num_incomplete"),
    )
    return agg.select(
        "RiesgoAsignado",
        "num_rows",
        "total_ead",
        "expected_loss",
        "total_provision",
        F.when(F.col("expected_loss") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("total_provision").cast("double") / F.col("expected_loss"))
        .alias("coverage"),
        "num_incomplete",
    )


EXPECTED_LOSS_BY_SEGMENT_SQL = with_sql(
    ENRICHED_SQL,
    """,
g AS (
  SELECT RiesgoAsignado, COUNT(*) AS num_rows,
         CAST(COALESCE(SUM(EAD), 0) AS DECIMAL(38,2)) AS total_ead,
         CAST(COALESCE(SUM(CAST(PD * LGD * CAST(EAD AS DOUBLE) AS DECIMAL(38,10)))
                       FILTER (WHERE PD IS NOT NULL AND LGD IS NOT NULL AND EAD IS NOT NULL), 0) AS DOUBLE) AS expected_loss,
         CAST(COALESCE(SUM(Provision), 0) AS DECIMAL(38,2)) AS total_provision,
         CAST(COUNT(*) FILTER (WHERE PD IS NULL OR LGD IS NULL OR EAD IS NULL) AS BIGINT) AS num_incomplete
  FROM enriched GROUP BY RiesgoAsignado)
SELECT RiesgoAsignado, num_rows, total_ead, expected_loss, total_provision,
       CASE WHEN expected_loss = 0 THEN NULL ELSE CAST(total_provision AS DOUBLE) / expected_loss END AS coverage,
       num_incomplete
FROM g""",
)


def top_customers_by_difference(
    spark: SparkSession, data_dir: str, k: int = 20, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """The ``k`` customers with the largest total absolute difference, ranked.

    Customer totals come from a map-side combined aggregation (a customer with
    a third of all loans is reduced before the shuffle); the top ``k`` are then
    taken with Spark's distributed top-k (per-partition heaps merged in one
    small step).
    """
    rows = enriched(spark, data_dir, tolerance).where(col("ClienteID").isNotNull())
    per_customer = rows.groupBy("ClienteID").agg(
        money_sum(col("abs_difference")).alias("total_abs_difference"),
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(col("mismatch")).alias("num_mismatches"),
        F.count_distinct(col("LoanID")).alias("num_loans"),
    )
    order = [F.desc("total_abs_difference"), F.asc("ClienteID")]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ClienteID",
        "total_abs_difference",
        "num_rows",
        "num_mismatches",
        "num_loans",
    )


TOP_CUSTOMERS_BY_DIFFERENCE_SQL = with_sql(
    ENRICHED_SQL,
    """,
c AS (SELECT ClienteID, CAST(SUM(abs_difference) AS DECIMAL(38,2)) AS total_abs_difference, COUNT(*) AS num_rows,
             CAST(COUNT(*) FILTER (WHERE mismatch) AS BIGINT) AS num_mismatches, COUNT(DISTINCT LoanID) AS num_loans
      FROM enriched WHERE ClienteID IS NOT NULL GROUP BY ClienteID)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_abs_difference DESC, ClienteID) AS INTEGER) AS rank, *
  FROM c) WHERE rank <= 20""",
)


def top_mismatches_per_center(
    spark: SparkSession, data_dir: str, k: int = 10, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """The ``k`` largest mismatched differences within each cost centre.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a centre holding a third of all rows sends only ``k`` rows
    per input partition.
    """
    rows = enriched(spark, data_dir, tolerance).where(col("mismatch"))
    order = Window.partitionBy("CentroCosto").orderBy(
        F.desc("abs_difference"), F.asc_nulls_last("LoanID"), F.asc_nulls_last("ClienteID")
    )
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "CentroCosto", "rank", "LoanID", "ClienteID", "_merge", "ImporteAprobado", "SaldoContable", "abs_difference"
    )


def mismatch_rate_by_vintage(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Mismatch counts and rates per disbursement month (null dates form one vintage)."""
    rows = enriched(spark, data_dir, tolerance)
    return (
        rows.groupBy(F.trunc(col("FechaDesembolso"), "month").alias("vintage"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(col("mismatch")).alias("num_mismatches"),
            money_sum(col("abs_difference")).alias("total_abs_difference"),
        )
        .select(
            "vintage",
            "num_rows",
            "num_mismatches",
            ratio(F.col("num_mismatches"), F.col("num_rows")).alias("mismatch_rate"),
            "total_abs_difference",
        )
    )


MISMATCH_RATE_BY_VINTAGE_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT CAST(date_trunc('month', FechaDesembolso) AS DATE) AS vintage, COUNT(*) AS num_rows,
       CAST(COUNT(*) FILTER (WHERE mismatch) AS BIGINT) AS num_mismatches,
       CAST(COUNT(*) FILTER (WHERE mismatch) AS DOUBLE) / COUNT(*) AS mismatch_rate,
       CAST(SUM(abs_difference) AS DECIMAL(38,2)) AS total_abs_difference
FROM enriched GROUP BY 1""",
)

# Tolerances (euros) compared by the sweep.
SWEEP_TOLERANCES = (0, 100, 500, 1000, 5000, 10000, 50000)


def tolerance_sweep(
    spark: SparkSession, data_dir: str, tolerances: Sequence[int | Decimal] = SWEEP_TOLERANCES
) -> DataFrame:
    """Mismatch counts and amounts for several tolerances, from one pass over the rows."""
    rows = reconciled(spark, data_dir)
    values = [Decimal(str(t)) for t in tolerances]
    wide = rows.agg(
        F.count_distinct(col("LoanID")).alias("total_loans"),
        *[F.count_if(col("abs_difference") > decimal_lit(t)).alias(f"__n{i}") for i, t in enumerate(values)],
        *[
            money_sum_or_zero(F.when(col("abs_difference") > decimal_lit(t), col("abs_difference"))).alias(f"__s{i}")
            for i, t in enumerate(values)
        ],
    )
    stacked = ", ".join(f"CAST({t} AS DECIMAL(18,2)), __n{i}, __s{i}" for i, t in enumerate(values))
    long = wide.selectExpr(
        f"stack({len(values)}, {stacked}) AS (tolerance, num_mismatches, mismatched_abs_difference)", "total_loans"
    )
    return long.select(
        "tolerance",
        F.col("num_mismatches").cast("long"),
        "total_loans",
        ratio(F.col("num_mismatches"), F.col("total_loans")).alias("pct_mismatches"),
        "mismatched_abs_difference",
    )


TOLERANCE_SWEEP_SQL = with_sql(
    RECONCILED_SQL,
    """,
t AS (SELECT CAST(v AS DECIMAL(18,2)) AS tolerance FROM (VALUES (0), (100), (500), (1000), (5000), (10000), (50000)) x(v)),
loans AS (SELECT COUNT(DISTINCT LoanID) AS total_loans FROM reconciled)
SELECT t.tolerance, CAST(COUNT(r.abs_difference) AS BIGINT) AS num_mismatches, ANY_VALUE(loans.total_loans) AS total_loans,
       CASE WHEN ANY_VALUE(loans.total_loans) = 0 THEN 0.0
            ELSE CAST(COUNT(r.abs_difference) AS DOUBLE) / ANY_VALUE(loans.total_loans) END AS pct_mismatches,
       CAST(COALESCE(SUM(r.abs_difference), 0) AS DECIMAL(38,2)) AS mismatched_abs_difference
FROM t CROSS JOIN loans LEFT JOIN reconciled r ON r.abs_difference > t.tolerance
GROUP BY t.tolerance""",
)


def kpis_by_center(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE, quantile: float = DEFAULT_QUANTILE
) -> DataFrame:
    """The nine KPIs per cost centre, with the anomaly threshold kept portfolio-wide."""
    return kpis_by(kpi_rows(enriched(spark, data_dir, tolerance), quantile), ["CentroCosto"])


KPIS_BY_CENTER_SQL = with_sql(
    FLAGGED_SQL,
    """
SELECT CentroCosto, COUNT(DISTINCT LoanID) AS total_loans,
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
FROM flagged GROUP BY CentroCosto""",
)


def normalized_center_concentration(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Concentration by cost centre after merging spelling variants of a centre name.

    Rows are first aggregated per stored name and flag (a handful of groups);
    only those few names go through the Unicode normalization, then the partial
    results are merged per normalized name.
    """
    rows = enriched(spark, data_dir, tolerance)
    per_name = rows.groupBy("CentroCosto", "mismatch").agg(
        F.count(col("LoanID")).alias("num_loans"), money_sum(col("abs_difference")).alias("total_abs_diff")
    )
    named = per_name.withColumn("center", canonical_name(col("CentroCosto")))
    return named.groupBy("center", "mismatch").agg(
        F.sum("num_loans").cast("long").alias("num_loans"),
        money_sum(F.col("total_abs_diff")).alias("total_abs_diff"),
        F.count_distinct("CentroCosto").alias("num_variants"),
    )


NORMALIZED_CENTER_CONCENTRATION_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT NULLIF(upper(trim(nfc_normalize(CentroCosto))), '') AS center, mismatch, COUNT(LoanID) AS num_loans,
       CAST(SUM(abs_difference) AS DECIMAL(38,2)) AS total_abs_diff, COUNT(DISTINCT CentroCosto) AS num_variants
FROM enriched GROUP BY 1, 2""",
)

# Quantiles of PD reported per segment.
SEGMENT_QUANTILES = (0.5, 0.9, 0.99)


def _wide_quantiles(long: DataFrame, by: str) -> DataFrame:
    names = {q: f"p{int(round(q * 100))}" for q in SEGMENT_QUANTILES}
    return long.groupBy(by).agg(
        F.max("num_values").alias("num_values"),
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(n) for q, n in names.items()],
    )


def pd_quantiles_by_segment(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Exact PD quantiles (p50, p90, p99) within each assigned risk segment."""
    rows = enriched(spark, data_dir, tolerance).select("RiesgoAsignado", "PD")
    return _wide_quantiles(exact_quantiles(rows, "PD", SEGMENT_QUANTILES, by=["RiesgoAsignado"]), "RiesgoAsignado")


PD_QUANTILES_BY_SEGMENT_SQL = with_sql(
    ENRICHED_SQL,
    """
SELECT a.RiesgoAsignado, a.n AS num_values, a.value AS p50, b.value AS p90, c.value AS p99
FROM """
    + exact_quantile_sql("enriched", "PD", 0.5, ("RiesgoAsignado",))
    + " a JOIN "
    + exact_quantile_sql("enriched", "PD", 0.9, ("RiesgoAsignado",))
    + " b ON a.RiesgoAsignado IS NOT DISTINCT FROM b.RiesgoAsignado JOIN "
    + exact_quantile_sql("enriched", "PD", 0.99, ("RiesgoAsignado",))
    + " c ON a.RiesgoAsignado IS NOT DISTINCT FROM c.RiesgoAsignado",
)


def approx_pd_quantiles_by_segment(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Sketch-based PD quantiles per segment; rank error at most n / ``accuracy``."""
    rows = enriched(spark, data_dir, tolerance)
    sketch = approx_quantiles(rows, "PD", SEGMENT_QUANTILES, by=["RiesgoAsignado"], accuracy=accuracy)
    return sketch.select(
        "RiesgoAsignado",
        "num_values",
        *[F.col("quantiles")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(SEGMENT_QUANTILES)],
    )


def approx_distinct_customers_by_center(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct customers per ledger cost centre."""
    ledger = read_feed(spark, feed_path(data_dir, LEDGER), FEED_SCHEMAS[LEDGER])
    return ledger.groupBy("CentroCosto").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.approx_count_distinct(col("ClienteID"), relative_error).alias("approx_customers"),
    )


def stratified_audit_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.01,
    seed: int = 7,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """A reproducible Bernoulli sample of mismatched detail rows, kept per cost centre.

    A row's identity is a hash of its content and its number among identical
    rows. It is kept when a seeded hash of that identity, read as a uniform
    number in [0, 1), falls below ``fraction``. Rows are therefore drawn
    independently, and the same seed and rows give the same sample wherever the
    files lie and however they are partitioned. Each centre's sample size follows
    a binomial law around ``fraction`` times its rows.
    """
    from cuadre.operators.sampling import bernoulli_keep
    from cuadre.operators.reports import detail_report
    from cuadre.plans.core import enriched_from

    rows = flagged(enriched_from(*read_feeds(spark, data_dir), tolerance), quantile).where(col("mismatch"))
    content = rows.withColumn("__content", F.xxhash64(*[col(c) for c in rows.columns]))
    number = F.row_number().over(Window.partitionBy("__content").orderBy("__content"))
    kept = content.withColumn("__number", number).where(bernoulli_keep([col("__content"), col("__number")], fraction, seed))
    return detail_report(kept)


def provision_coverage_by_center(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Provisions held against expected loss (PD * LGD * EAD) per cost centre.

    Over the enriched rows of each centre (null as one group): ``num_rows``;
    ``num_complete`` rows with PD, LGD and EAD all present; ``expected_loss``,
    the sum of PD * LGD * EAD over complete rows (per-row doubles summed as
    decimals, so independent of partitioning); ``total_provision``, the exact
    sum of provisions (0 when none); ``coverage`` = provision / expected loss
    (null when the expected loss is 0); ``shortfall``, the expected loss not
    covered by provisions (0 when covered).
    """
    rows = enriched(spark, data_dir, tolerance)
    complete = col("PD").isNotNull() & col("LGD").isNotNull() & col("EAD").isNotNull()
    product = (col("PD") * col("LGD") * col("EAD").cast("double")).cast("decimal(38,10)")
    agg = rows.groupBy("CentroCosto").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(complete).alias("num_complete"),
        F.coalesce(F.sum(F.when(complete, product)), F.lit(0)).cast("double").alias("expected_loss"),
        money_sum_or_zero(col("Provision")).alias("total_provision"),
    )
    provision = F.col("total_provision").cast("double")
    return agg.select(
        "CentroCosto",
        "num_rows",
        "num_complete",
        "expected_loss",
        "total_provision",
        F.when(F.col("expected_loss") == 0, F.lit(None).cast("double"))
        .otherwise(provision / F.col("expected_loss"))
        .alias("coverage"),
        F.greatest(F.col("expected_loss") - provision, F.lit(0.0)).alias("shortfall"),
    )


PROVISION_COVERAGE_BY_CENTER_SQL = with_sql(
    ENRICHED_SQL,
    """,
g AS (
  SELECT CentroCosto, COUNT(*) AS num_rows,
         CAST(COUNT(*) FILTER (WHERE PD IS NOT NULL AND LGD IS NOT NULL AND EAD IS NOT NULL) AS BIGINT) AS num_complete,
         CAST(COALESCE(SUM(CAST(PD * LGD * CAST(EAD AS DOUBLE) AS DECIMAL(38,10)))
                       FILTER (WHERE PD IS NOT NULL AND LGD IS NOT NULL AND EAD IS NOT NULL), 0) AS DOUBLE) AS expected_loss,
         CAST(COALESCE(SUM(Provision), 0) AS DECIMAL(38,2)) AS total_provision
  FROM enriched GROUP BY CentroCosto)
SELECT CentroCosto, num_rows, num_complete, expected_loss, total_provision,
       CASE WHEN expected_loss = 0 THEN NULL ELSE CAST(total_provision AS DOUBLE) / expected_loss END AS coverage,
       GREATEST(expected_loss - CAST(total_provision AS DOUBLE), 0.0) AS shortfall
FROM g""",
)


def latest_risk_per_loan(risk: DataFrame, originations: DataFrame, ledger: DataFrame) -> DataFrame:
    """One risk row per loan known to originations or the ledger: the latest run.

    The winner is the greatest (extracted_at, PD, LGD, EAD, Provision), a
    grouped maximum with map-side combine; NaN PD and LGD count as null, so a
    usable value of the same run wins.
    """
    from cuadre.operators.history import latest_per_key
    from cuadre.operators.risk import normalize_nan

    known = originations.select("LoanID").unionByName(ledger.select("LoanID")).where(col("LoanID").isNotNull()).distinct()
    kept = risk.join(known, "LoanID", "left_semi")
    return latest_per_key(normalize_nan(kept), ["LoanID"], ["extracted_at", "PD", "LGD", "EAD", "Provision"])


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio risk KPIs over each known loan's latest risk run, as one row.

    ``num_loans`` loans with a risk row; ``total_ead`` and ``total_provision``
    exact sums; ``expected_loss`` the sum of PD * LGD * EAD over rows with all
    three (doubles per row, summed as decimals); ``coverage`` provision over
    expected loss (null when 0); ``ead_weighted_pd`` the EAD-weighted mean PD
    over rows with both; ``high_risk_ead_share`` the share of EAD whose PD lies
    in the top bucket (above 0.07 up to 1).
    """
    originations, ledger, risk = read_feeds(spark, data_dir)
    rows = latest_risk_per_loan(risk, originations, ledger)
    ead = col("EAD").cast("double")
    complete = col("PD").isNotNull() & col("LGD").isNotNull() & col("EAD").isNotNull()
    product = (col("PD") * col("LGD") * ead).cast("decimal(38,10)")
    weighted = (col("PD") * ead).cast("decimal(38,10)")
    high = (col("PD") > 0.07) & (col("PD") <= 1.0)
    agg = rows.agg(
        F.count(F.lit(1)).alias("num_loans"),
        money_sum_or_zero(col("EAD")).alias("total_ead"),
        F.coalesce(F.sum(F.when(complete, product)), F.lit(0)).cast("double").alias("expected_loss"),
        money_sum_or_zero(col("Provision")).alias("total_provision"),
        F.sum(F.when(col("PD").isNotNull() & col("EAD").isNotNull(), weighted)).alias("__pd_ead"),
        F.sum(F.when(col("PD").isNotNull(), col("EAD"))).alias("__ead_with_pd"),
        F.sum(F.when(high, col("EAD"))).alias("__high_ead"),
    )
    total = F.col("total_ead").cast("double")
    return agg.select(
        "num_loans",
        "total_ead",
        "expected_loss",
        "total_provision",
        F.when(F.col("expected_loss") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("total_provision").cast("double") / F.col("expected_loss"))
        .alias("coverage"),
        F.when(F.coalesce(F.col("__ead_with_pd"), F.lit(0)) == 0, F.lit(None).cast("double"))
        .otherwise(F.col("__pd_ead").cast("double") / F.col("__ead_with_pd").cast("double"))
        .alias("ead_weighted_pd"),
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("__high_ead"), F.lit(0)).cast("double") / total)
        .alias("high_risk_ead_share"),
    )


RISK_KPIS_SQL = """
WITH known AS (SELECT LoanID FROM loan_originations WHERE LoanID IS NOT NULL
               UNION SELECT LoanID FROM ledger_balances WHERE LoanID IS NOT NULL),
ranked AS (
  SELECT k.*, ROW_NUMBER() OVER (PARTITION BY k.LoanID ORDER BY k.extracted_at DESC,
                                  CASE WHEN NOT isnan(k.PD) THEN k.PD END DESC NULLS LAST,
                                  CASE WHEN NOT isnan(k.LGD) THEN k.LGD END DESC NULLS LAST, k.EAD DESC NULLS LAST, k.Provision DESC NULLS LAST) AS rn
  FROM risk_parameters k WHERE k.LoanID IN (SELECT LoanID FROM known)),
latest AS (
  SELECT LoanID, CASE WHEN isnan(PD) THEN NULL ELSE PD END AS PD, CASE WHEN isnan(LGD) THEN NULL ELSE LGD END AS LGD,
         EAD, Provision FROM ranked WHERE rn = 1),
g AS (
  SELECT COUNT(*) AS num_loans,
         CAST(COALESCE(SUM(EAD), 0) AS DECIMAL(38,2)) AS total_ead,
         CAST(COALESCE(SUM(CAST(PD * LGD * CAST(EAD AS DOUBLE) AS DECIMAL(38,10)))
                       FILTER (WHERE PD IS NOT NULL AND LGD IS NOT NULL AND EAD IS NOT NULL), 0) AS DOUBLE) AS expected_loss,
         CAST(COALESCE(SUM(Provision), 0) AS DECIMAL(38,2)) AS total_provision,
         SUM(CAST(PD * CAST(EAD AS DOUBLE) AS DECIMAL(38,10))) FILTER (WHERE PD IS NOT NULL AND EAD IS NOT NULL) AS pd_ead,
         SUM(EAD) FILTER (WHERE PD IS NOT NULL) AS ead_with_pd,
         SUM(EAD) FILTER (WHERE PD > 0.07 AND PD <= 1.0) AS high_ead
  FROM latest)
SELECT num_loans, total_ead, expected_loss, total_provision,
       CASE WHEN expected_loss = 0 THEN NULL ELSE CAST(total_provision AS DOUBLE) / expected_loss END AS coverage,
       CASE WHEN COALESCE(ead_with_pd, 0) = 0 THEN NULL ELSE CAST(pd_ead AS DOUBLE) / CAST(ead_with_pd AS DOUBLE) END
         AS ead_weighted_pd,
       CASE WHEN CAST(total_ead AS DOUBLE) = 0 THEN NULL
            ELSE CAST(COALESCE(high_ead, 0) AS DOUBLE) / CAST(total_ead AS DOUBLE) END AS high_risk_ead_share
FROM g
"""
