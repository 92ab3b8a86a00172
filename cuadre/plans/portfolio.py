"""The daily portfolio run: three feeds in, every report out.

``run_portfolio`` reconciles, enriches and scores the feeds once, writes the
enriched rows to the shared working folder (so every report reads the same
materialised rows and a lost executor never forces the joins to run again),
and derives all reports from that table:

- the detailed reconciliation report and the data-quality report (row level),
- the KPIs (one row, written as indented JSON and as CSV),
- summary metrics and the three concentration reports, computed together by
  one grouping-sets aggregation (one scan, one small shuffle),
- the four chart tables derived from those aggregates.

Row-level reports are written as multi-file CSV folders; aggregated reports,
whose size does not grow with the portfolio, as one file each. Every write
replaces earlier contents, so a rerun leaves one copy of every report.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.config import (
    DEFAULT_QUANTILE,
    DEFAULT_TOLERANCE,
    DETAIL_COLUMNS,
    LEDGER,
    ORIGINATIONS,
    PD_BUCKET_LABELS,
    RISK,
)
from cuadre.functions.columns import before_utc_midnight, col, money_sum
from cuadre.operators.quality import quality_flags, quality_report
from cuadre.operators.reports import (
    KPI_COLUMNS,
    densify_levels,
    detail_report,
    mismatch_pivot,
    mismatched_only,
    portfolio_kpis,
    report_order,
)
from cuadre.operators.reconcile import COMPARISON, add_mismatch
from cuadre.operators.risk import anomaly_threshold, flag_above
from cuadre.plans.core import DETAIL_SELECT_SQL, FLAGGED_SQL, enriched_from, kpi_rows, scored, with_sql
from cuadre.session import fresh_work_dir, shared_root
from cuadre.sources.feeds import read_feeds
from cuadre.sources.sinks import publish_table, read_csv_report, read_json_record, write_csv, write_json_record

# Reports with one row per enriched row, written as multi-file folders.
ROW_REPORTS = ("reconciliation_report", "data_quality_report")

# Columns of the reports that follow from others and are computed when staged rows are read.
DERIVED = (*COMPARISON, "anomaly", "Risk_Mismatch_Score", "PD_bucket")

# Names of the reports a run writes.
REPORTS = (
    "reconciliation_report",
    "summary_metrics",
    "data_quality_report",
    "kpis_json",
    "kpis_csv",
    "concentration_by_center",
    "concentration_by_risk_segment",
    "concentration_by_pd_bucket",
    "mismatch_by_center",
    "mismatch_pivot_by_center",
    "mismatch_by_risk_segment",
    "mismatch_by_pd_bucket",
)

KPI_SCHEMA = T.StructType(
    [
        T.StructField("total_loans", T.LongType()),
        T.StructField("num_mismatches", T.LongType()),
        T.StructField("pct_mismatches", T.DoubleType()),
        T.StructField("num_anomalies", T.LongType()),
        T.StructField("total_approved", T.DecimalType(38, 2)),
        T.StructField("total_ledger", T.DecimalType(38, 2)),
        T.StructField("total_abs_difference", T.DecimalType(38, 2)),
        T.StructField("num_quality_issues", T.LongType()),
        T.StructField("pct_quality_issues", T.DoubleType()),
    ]
)


@dataclass
class PortfolioRun:
    """Frames of one run; ``rows`` are the flagged enriched rows read from the staged table."""

    rows: DataFrame
    threshold: float | None
    reports: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def detail(self) -> DataFrame:
        return detail_report(self.rows)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps read the written table instead of recomputing the plan, and the
    lineage is cut there.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def grouped_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """Summary, concentration and chart tables from one grouping-sets aggregation."""
    dims = ["CentroCosto", "RiesgoAsignado", "PD_bucket"]
    sets = [[d, "mismatch"] for d in dims]
    agg = (
        rows.groupingSets(sets, *dims, "mismatch")
        .agg(
            F.grouping_id().alias("__gid"),
            F.count(col("LoanID")).alias("num_loans"),
            money_sum(col("ImporteAprobado")).alias("total_approved"),
            money_sum(col("SaldoContable")).alias("total_ledger"),
            money_sum(col("abs_difference")).alias("total_abs_difference"),
        )
        .cache()
    )
    # grouping_id sets one bit per grouping column left out, first column highest.
    bits = {d: sum(1 << (3 - i) for i, other in enumerate(dims) if other != d) for d in dims}

    def part(dim: str) -> DataFrame:
        return agg.where(F.col("__gid") == bits[dim])

    summary = part("CentroCosto").select(
        "CentroCosto", "mismatch", "num_loans", "total_approved", "total_ledger", "total_abs_difference"
    ).orderBy(*report_order("CentroCosto"))

    def concentration_of(dim: str) -> DataFrame:
        return part(dim).select(
            dim, "mismatch", "num_loans", F.col("total_abs_difference").alias("total_abs_diff")
        ).orderBy(*report_order(dim))

    by_bucket = densify_levels(concentration_of("PD_bucket"), "PD_bucket", PD_BUCKET_LABELS)
    by_center = concentration_of("CentroCosto")
    by_segment = concentration_of("RiesgoAsignado")
    return {
        "summary_metrics": summary,
        "concentration_by_center": by_center,
        "concentration_by_risk_segment": by_segment,
        "concentration_by_pd_bucket": by_bucket,
        "mismatch_by_center": by_center.where(col("mismatch") & col("CentroCosto").isNotNull())
        .select("CentroCosto", "num_loans")
        .orderBy("num_loans", "CentroCosto"),
        "mismatch_pivot_by_center": mismatch_pivot(summary),
        "mismatch_by_risk_segment": mismatched_only(by_segment, "RiesgoAsignado"),
        "mismatch_by_pd_bucket": mismatched_only(by_bucket, "PD_bucket"),
    }


def run_portfolio(
    originations: DataFrame,
    ledger: DataFrame,
    risk: DataFrame,
    work_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> PortfolioRun:
    """Reconcile, enrich, score and flag the feeds; stage the rows; build every report (lazily).

    Only columns that the reports need and that do not follow from others are shuffled and staged.
    """
    feeds = [df.drop("extracted_at") for df in (originations, ledger, risk)]
    kept = [col(c) for c in DETAIL_COLUMNS if c not in DERIVED]
    staged = stage(enriched_from(*feeds, tolerance).select(*kept), f"{work_dir}/enriched")
    staged = scored(add_mismatch(staged, tolerance=tolerance))
    threshold, _ = anomaly_threshold(staged, "abs_difference", quantile, materialize_input=False)
    rows = quality_flags(flag_above(staged, "abs_difference", threshold))
    run = PortfolioRun(rows=rows, threshold=threshold)
    run.reports = {
        "reconciliation_report": run.detail,
        "data_quality_report": quality_report(staged),
        "kpis": portfolio_kpis(rows),
        **grouped_reports(rows),
    }
    return run


def write_reports(run: PortfolioRun, output_dir: str, parallel_writes: int = 4) -> dict[str, int]:
    """Write the twelve reports of a run into ``output_dir``; return data rows per report."""
    run.reports["kpis"] = run.reports["kpis"].cache()

    small = [name for name in REPORTS if name not in ROW_REPORTS and not name.startswith("kpis_")]
    # Row counts of the small reports in one job; they come from cached aggregates.
    counted = [run.reports[n].groupBy().count().select(F.lit(n).alias("report"), "count") for n in small]
    tally = counted[0]
    for part in counted[1:]:
        tally = tally.unionByName(part)
    counts = {r.report: r["count"] for r in tally.collect()}

    def write(name: str) -> None:
        if name == "kpis_json":
            write_json_record(run.reports["kpis"], f"{output_dir}/kpis.json")
        elif name == "kpis_csv":
            write_csv(run.reports["kpis"], f"{output_dir}/kpis.csv", single_file=True)
        else:
            write_csv(run.reports[name], f"{output_dir}/{name}", single_file=name not in ROW_REPORTS)

    # Row-level reports are big jobs that use the whole cluster; the aggregated
    # ones are small and latency-bound, so they are submitted concurrently.
    for name in ROW_REPORTS:
        write(name)
    # Both row-level reports hold one row per staged enriched row; counting the
    # staged Parquet reads only its footers.
    counts.update(dict.fromkeys(ROW_REPORTS, run.rows.count()))
    rest = [name for name in REPORTS if name not in ROW_REPORTS]
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(write, rest))
    counts.update({"kpis_json": 1, "kpis_csv": 1})
    run.reports["kpis"].unpersist()
    return {name: counts[name] for name in REPORTS}


def portfolio_reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """The daily run: write every report to ``output_dir`` and return the detail rows.

    Without ``output_dir`` the reports go to ``cuadre-reports`` under the shared
    working folder, where each run replaces those of the run before.
    """
    work = fresh_work_dir(spark, "portfolio-run")
    originations, ledger, risk = read_feeds(spark, data_dir)
    run = run_portfolio(originations, ledger, risk, work, tolerance, quantile)
    write_reports(run, output_dir or f"{shared_root(spark)}/cuadre-reports")
    return run.detail


def csv_portfolio_run(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """The daily run from headed CSV extracts to CSV reports; returns the detailed report read back from its files.

    The report is written in order of loan and customer, missing ones last: its part
    files follow each other by name. Reports of an earlier run are replaced.
    """
    originations, ledger, risk = read_feeds(spark, csv_dir, "csv")
    run = run_portfolio(originations, ledger, risk, fresh_work_dir(spark, "csv-run"), tolerance, quantile)
    # rows are sorted before what follows from other columns is added, so it is not shuffled
    kept = [c for c in DETAIL_COLUMNS if c not in DERIVED]
    in_order = run.rows.select(*kept, "anomaly").orderBy(F.asc_nulls_last("LoanID"), F.asc_nulls_last("ClienteID"))
    run.reports["reconciliation_report"] = detail_report(scored(add_mismatch(in_order, tolerance=tolerance)))
    write_reports(run, output_dir)
    written = read_csv_report(spark, f"{output_dir}/reconciliation_report", run.detail.schema)
    return written.orderBy(F.asc_nulls_last("LoanID"), F.asc_nulls_last("ClienteID"))


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Write every report of one run into an output folder; list reports and rows written."""
    work = fresh_work_dir(spark, "report-bundle")
    originations, ledger, risk = read_feeds(spark, data_dir)
    run = run_portfolio(originations, ledger, risk, work, tolerance, quantile)
    counts = write_reports(run, output_dir or f"{shared_root(spark)}/cuadre-report-bundle")
    return spark.createDataFrame([(name, counts[name]) for name in REPORTS], "report string, num_rows bigint")


def export_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Write the nine KPIs as indented JSON and one-row CSV; return the JSON read back."""
    target = output_dir or fresh_work_dir(spark, "kpis")
    originations, ledger, risk = read_feeds(spark, data_dir)
    kpis = portfolio_kpis(kpi_rows(enriched_from(originations, ledger, risk, tolerance), quantile)).cache()
    write_json_record(kpis, f"{target}/kpis.json")
    write_csv(kpis, f"{target}/kpis.csv", single_file=True)
    kpis.unpersist()
    return read_json_record(spark, f"{target}/kpis.json", KPI_SCHEMA).select(*KPI_COLUMNS)


def publish_enriched_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "reconciliation_enriched",
    location: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Replace a catalog table's contents with the run's detail rows; return the table.

    The table's files live at ``location`` (by default a fixed folder per table
    under the shared working folder), so reruns overwrite the same files.
    """
    work = fresh_work_dir(spark, "publish")
    originations, ledger, risk = read_feeds(spark, data_dir)
    run = run_portfolio(originations, ledger, risk, work, tolerance, quantile)
    path = location or f"{shared_root(spark)}/cuadre-tables/{table}"
    return publish_table(run.detail, table, path).select(*DETAIL_COLUMNS)


# Run dates of the snapshot job when none are given.
SNAPSHOT_DATES = (dt.date(2026, 12, 30), dt.date(2026, 12, 31), dt.date(2027, 1, 8))


def snapshot_date(
    originations: DataFrame,
    ledger: DataFrame,
    risk: DataFrame,
    run_date: dt.date,
    table_path: str,
    work_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> None:
    """Write the run as known at the end of ``run_date`` into that date's partition only.

    Each feed is cut at 00:00 UTC of the next day. The partition folder is
    overwritten as a whole, so a rerun, a rerun after a stop, or a date with no
    rows leaves exactly that date's current rows and touches no other date.
    """
    cutoff = run_date + dt.timedelta(days=1)

    def known(df: DataFrame) -> DataFrame:
        return df.where(before_utc_midnight(col("extracted_at"), cutoff))

    run = run_portfolio(known(originations), known(ledger), known(risk), f"{work_dir}/{run_date}", tolerance, quantile)
    run.detail.write.mode("overwrite").option("compression", "zstd").parquet(f"{table_path}/run_date={run_date.isoformat()}")


def read_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    """The snapshot table with ``run_date`` first."""
    df = spark.read.option("basePath", table_path).parquet(f"{table_path}/run_date=*")
    return df.select(col("run_date").cast("date").alias("run_date"), *DETAIL_COLUMNS)


def daily_enriched_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[dt.date, ...] = SNAPSHOT_DATES,
    table_path: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    quantile: float = DEFAULT_QUANTILE,
) -> DataFrame:
    """Snapshot every run date once, rerun the first date, and return the table."""
    work = fresh_work_dir(spark, "snapshots")
    path = table_path or f"{work}/reconciliation_snapshots"
    originations, ledger, risk = read_feeds(spark, data_dir)
    for day in (*run_dates, run_dates[0]):
        snapshot_date(originations, ledger, risk, day, path, f"{work}/stage", tolerance, quantile)
    return read_snapshots(spark, path)


def _count_sql(report: str, relation: str) -> str:
    return f"SELECT '{report}' AS report, CAST(COUNT(*) AS BIGINT) AS num_rows FROM {relation}"


# Rows each report of a run holds.
REPORT_BUNDLE_SQL = with_sql(
    FLAGGED_SQL,
    "\nUNION ALL\n".join(
        [
            _count_sql("reconciliation_report", "flagged"),
            _count_sql("summary_metrics", "(SELECT DISTINCT CentroCosto, mismatch FROM flagged)"),
            _count_sql("data_quality_report", "flagged"),
            "SELECT 'kpis_json', CAST(1 AS BIGINT)",
            "SELECT 'kpis_csv', CAST(1 AS BIGINT)",
            _count_sql("concentration_by_center", "(SELECT DISTINCT CentroCosto, mismatch FROM flagged)"),
            _count_sql("concentration_by_risk_segment", "(SELECT DISTINCT RiesgoAsignado, mismatch FROM flagged)"),
            "SELECT 'concentration_by_pd_bucket', CAST((4 + (SELECT COUNT(*) > 0 FROM flagged WHERE PD_bucket IS NULL)::INT)"
            " * (SELECT COUNT(DISTINCT mismatch) FROM flagged) AS BIGINT)",
            _count_sql(
                "mismatch_by_center", "(SELECT DISTINCT CentroCosto FROM flagged WHERE mismatch AND CentroCosto IS NOT NULL)"
            ),
            _count_sql("mismatch_pivot_by_center", "(SELECT DISTINCT CentroCosto FROM flagged WHERE CentroCosto IS NOT NULL)"),
            _count_sql("mismatch_by_risk_segment", "(SELECT DISTINCT RiesgoAsignado FROM flagged WHERE mismatch)"),
            "SELECT 'mismatch_by_pd_bucket', CAST((4 + (SELECT COUNT(*) > 0 FROM flagged WHERE PD_bucket IS NULL)::INT)"
            " * (SELECT COUNT(*) > 0 FROM flagged WHERE mismatch)::INT AS BIGINT)",
        ]
    ),
)


def snapshot_sql(run_dates: tuple[dt.date, ...] = SNAPSHOT_DATES) -> str:
    """SQL of the snapshot table: each date's detail rows from the feeds as known then."""
    parts = []
    for day in run_dates:
        cutoff = (day + dt.timedelta(days=1)).isoformat()
        ctes = FLAGGED_SQL
        for feed in (ORIGINATIONS, LEDGER, RISK):
            ctes = re.sub(
                rf"\b{feed}\b",
                f"(SELECT * FROM {feed} WHERE extracted_at < TIMESTAMPTZ '{cutoff} 00:00:00+00')",
                ctes,
            )
        parts.append(f"SELECT DATE '{day.isoformat()}' AS run_date, * FROM ({with_sql(ctes, DETAIL_SELECT_SQL)})")
    return "\nUNION ALL\n".join(parts)


DAILY_ENRICHED_SNAPSHOT_SQL = snapshot_sql()
