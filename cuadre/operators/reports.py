"""Grouped reports over enriched rows.

Every report is one ``groupBy().agg()`` (map-side partial aggregation, then one
shuffle of partial results), so a dimension value holding a third of the rows
costs no more than any other. Grouping keeps a null key as its own group.
``num_loans`` counts rows with a non-null ``LoanID``; money sums are exact
decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.config import DETAIL_COLUMNS, PD_BUCKET_LABELS
from cuadre.functions.columns import col, money_sum, money_sum_or_zero, pd_bucket_order, ratio


def report_order(dimension: str) -> list:
    """Sort order of the grouped reports: dimension ascending, null last, false first."""
    return [F.asc_nulls_last(col(dimension)), F.asc(col("mismatch"))]


def concentration(df: DataFrame, dimension: str) -> DataFrame:
    """Loans and absolute difference per (dimension, mismatch) that occurs."""
    return (
        df.groupBy(col(dimension), col("mismatch"))
        .agg(
            F.count(col("LoanID")).alias("num_loans"),
            money_sum(col("abs_difference")).alias("total_abs_diff"),
        )
        .orderBy(*report_order(dimension))
    )


def densify_levels(
    grouped: DataFrame, dimension: str = "PD_bucket", levels: Sequence[str] = PD_BUCKET_LABELS
) -> DataFrame:
    """List every level with every observed mismatch value in a grouped report.

    ``grouped`` holds ``dimension, mismatch, num_loans, total_abs_diff``, one row
    per combination that occurs. Levels with no rows get 0 loans and 0
    difference. A null level is listed (for every observed flag) only when some
    row has it. The grouped report has a handful of rows, so this adds no pass
    over the data.
    """
    g = grouped.select(
        col(dimension).alias("__level"), col("mismatch").alias("__flag"), F.col("num_loans").alias("__n"),
        F.col("total_abs_diff").alias("__s"),
    )
    seen = g.agg(
        F.collect_set("__flag").alias("__flags"),
        F.max(F.col("__level").isNull()).alias("__has_null"),
    )
    listed = F.array(*[F.lit(v) for v in levels])
    with_null = F.concat(listed, F.array(F.lit(None).cast("string")))
    frame = seen.select(
        F.explode("__flags").alias("mismatch"),
        F.when(F.col("__has_null"), with_null).otherwise(listed).alias("__levels"),
    ).select(F.explode("__levels").alias(dimension), "mismatch")
    joined = frame.join(
        g, frame[dimension].eqNullSafe(g["__level"]) & (frame["mismatch"] == g["__flag"]), "left"
    )
    return joined.select(
        col(dimension),
        col("mismatch"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("num_loans"),
        F.coalesce(F.col("__s"), F.lit(0).cast("decimal(38,2)")).alias("total_abs_diff"),
    ).orderBy(pd_bucket_order(col(dimension)), col("mismatch"))


def concentration_dense(df: DataFrame, dimension: str = "PD_bucket", levels: Sequence[str] = PD_BUCKET_LABELS) -> DataFrame:
    """Concentration listing every level with every observed mismatch value."""
    grouped = df.groupBy(col(dimension), col("mismatch")).agg(
        F.count(col("LoanID")).alias("num_loans"), money_sum(col("abs_difference")).alias("total_abs_diff")
    )
    return densify_levels(grouped, dimension, levels)


def summary_metrics(df: DataFrame, dimension: str = "CentroCosto") -> DataFrame:
    """Count plus approved, ledger and absolute-difference sums per (dimension, mismatch)."""
    return (
        df.groupBy(col(dimension), col("mismatch"))
        .agg(
            F.count(col("LoanID")).alias("num_loans"),
            money_sum(col("ImporteAprobado")).alias("total_approved"),
            money_sum(col("SaldoContable")).alias("total_ledger"),
            money_sum(col("abs_difference")).alias("total_abs_difference"),
        )
        .orderBy(*report_order(dimension))
    )


def kpi_columns(
    loan: str = "LoanID", anomaly: str | None = "anomaly", issue: str = "any_quality_issue"
) -> list:
    """Aggregate expressions of the nine KPIs (before the two fractions)."""
    anomalies = F.count_if(col(anomaly)) if anomaly else F.lit(0).cast("long")
    return [
        F.count_distinct(col(loan)).alias("total_loans"),
        F.count_if(col("mismatch")).alias("num_mismatches"),
        anomalies.alias("num_anomalies"),
        money_sum_or_zero(col("ImporteAprobado")).alias("total_approved"),
        money_sum_or_zero(col("SaldoContable")).alias("total_ledger"),
        money_sum_or_zero(col("abs_difference")).alias("total_abs_difference"),
        F.count_if(col(issue)).alias("num_quality_issues"),
    ]


KPI_COLUMNS = (
    "total_loans",
    "num_mismatches",
    "pct_mismatches",
    "num_anomalies",
    "total_approved",
    "total_ledger",
    "total_abs_difference",
    "num_quality_issues",
    "pct_quality_issues",
)


def _finish_kpis(agg: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return agg.select(
        *[col(k) for k in keys],
        F.col("total_loans").cast("long"),
        F.col("num_mismatches").cast("long"),
        ratio(F.col("num_mismatches"), F.col("total_loans")).alias("pct_mismatches"),
        F.col("num_anomalies").cast("long"),
        "total_approved",
        "total_ledger",
        "total_abs_difference",
        F.col("num_quality_issues").cast("long"),
        ratio(F.col("num_quality_issues"), F.col("total_loans")).alias("pct_quality_issues"),
    )


def portfolio_kpis(df: DataFrame, anomaly: str | None = "anomaly", issue: str = "any_quality_issue") -> DataFrame:
    """The nine KPIs as one row; every value is 0 on empty input.

    Counts of flags include every row (repeated and null-key rows too); the
    fractions divide by distinct non-null loans and may exceed 1.
    """
    if anomaly and anomaly not in df.columns:
        anomaly = None
    return _finish_kpis(df.agg(*kpi_columns(anomaly=anomaly, issue=issue)))


def kpis_by(df: DataFrame, by: Sequence[str], anomaly: str = "anomaly", issue: str = "any_quality_issue") -> DataFrame:
    """The nine KPIs per group of ``by``."""
    agg = df.groupBy(*[col(b) for b in by]).agg(*kpi_columns(anomaly=anomaly, issue=issue))
    return _finish_kpis(agg, by)


def mismatch_counts(df: DataFrame, dimension: str = "CentroCosto") -> DataFrame:
    """Mismatched rows per non-null dimension value, smallest count first."""
    return (
        df.where(col("mismatch") & col(dimension).isNotNull())
        .groupBy(col(dimension))
        .agg(F.count(col("LoanID")).alias("num_loans"))
        .orderBy(F.col("num_loans"), col(dimension))
    )


def mismatch_pivot(summary: DataFrame, dimension: str = "CentroCosto") -> DataFrame:
    """Matched and mismatched loan counts side by side per non-null dimension value.

    Conditional sums rather than ``pivot`` keep both columns present even when
    one flag never occurs.
    """
    return (
        summary.where(col(dimension).isNotNull())
        .groupBy(col(dimension))
        .agg(
            F.coalesce(F.sum(F.when(~col("mismatch"), col("num_loans"))), F.lit(0)).cast("long").alias("num_matched"),
            F.coalesce(F.sum(F.when(col("mismatch"), col("num_loans"))), F.lit(0)).cast("long").alias("num_mismatched"),
        )
        .orderBy(col(dimension))
    )


def mismatched_only(report: DataFrame, dimension: str) -> DataFrame:
    """The mismatch-true rows of a concentration report: dimension and num_loans."""
    ordered = (
        [pd_bucket_order(col(dimension))] if dimension == "PD_bucket" else [F.asc_nulls_last(col(dimension))]
    )
    return report.where(col("mismatch")).select(col(dimension), col("num_loans")).orderBy(*ordered)


def detail_report(df: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS, ordered: bool = False) -> DataFrame:
    """The detail columns that exist in ``df``, in report order.

    With ``ordered`` the rows are sorted by loan and customer number (a
    range-partitioned distributed sort), for readers who page through the file.
    """
    present = {c.lower() for c in df.columns}
    out = df.select(*[col(c) for c in columns if c.lower() in present])
    return out.orderBy(F.asc_nulls_last("LoanID"), F.asc_nulls_last("ClienteID")) if ordered else out


def issue_rates(df: DataFrame, dimension: str) -> DataFrame:
    """Rows, quality issues, their fraction and rows lacking risk data per group."""
    return df.groupBy(col(dimension)).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(col("any_quality_issue")).alias("num_quality_issues"),
        F.count_if(col("missing_PD")).alias("num_missing_risk"),
    ).select(
        col(dimension),
        "num_rows",
        "num_quality_issues",
        ratio(F.col("num_quality_issues"), F.col("num_rows")).alias("issue_fraction"),
        "num_missing_risk",
    )
