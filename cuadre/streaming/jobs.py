"""Streaming jobs over a ledger landing folder, each run until the landed files are consumed.

Every job takes the landing folder and a working folder on shared storage
(holding its checkpoint and sinks), runs its query with an available-now
trigger, and returns the sink's content read back as a batch frame. Started
again with the same working folder, a job picks up only files that landed
since, so it can run on a schedule or after a stop.
"""

from __future__ import annotations

import time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_TOLERANCE
from cuadre.plans.validation import QUARANTINE_COLUMNS, ledger_rules, split_valid
from cuadre.streaming.ledger import (
    arrival_day_loans,
    arrival_day_totals,
    daily_extract_kpis,
    dedupe_ledger,
    late_ledger_alerts,
    latest_batch,
    ledger_stream,
    mismatch_counts_by_center,
    per_batch_folder,
    reconcile_ledger_stream,
    run_batches,
    run_to_files,
    windowed_accounting_counts,
)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ledger_reconciliation(
    spark: SparkSession,
    landing_dir: str,
    originations: DataFrame,
    work_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reconcile landed ledger rows against the originations; append results to a file sink."""
    stream, static = reconcile_ledger_stream(ledger_stream(spark, landing_dir, max_files_per_trigger), originations, tolerance)
    run_to_files(stream, f"{work_dir}/sink", f"{work_dir}/checkpoint").awaitTermination()
    static.unpersist()
    return _files(spark, f"{work_dir}/sink")


def ledger_reconciliation_stop_and_resume(
    spark: SparkSession,
    landing_dir: str,
    originations: DataFrame,
    work_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    wait_seconds: float = 120.0,
) -> DataFrame:
    """Start the reconciliation stream, stop it once a batch is committed, then resume it.

    The first run uses a continuous trigger and is stopped as soon as its
    progress shows a committed batch; the second run restarts from the same
    checkpoint and sink and runs until the landed files are consumed. The
    file sink's commit log makes each output row appear exactly once.
    """
    stream, static = reconcile_ledger_stream(ledger_stream(spark, landing_dir, 1), originations, tolerance)
    first = run_to_files(stream, f"{work_dir}/sink", f"{work_dir}/checkpoint", available_now=False)
    deadline, committed = time.monotonic() + wait_seconds, False
    try:
        while not committed and time.monotonic() < deadline:
            first.awaitTermination(0.2)
            committed = any(p["numInputRows"] > 0 for p in first.recentProgress)
    finally:
        first.stop()
        static.unpersist()
    if not committed:
        raise TimeoutError(f"no batch was committed within {wait_seconds:g} seconds")
    return ledger_reconciliation(spark, landing_dir, originations, work_dir, tolerance)


def mismatch_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    originations: DataFrame,
    work_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-centre running counts; every micro-batch publishes the updated counts."""
    reconciled, static = reconcile_ledger_stream(ledger_stream(spark, landing_dir, max_files_per_trigger), originations, tolerance)
    counts = mismatch_counts_by_center(reconciled)
    run_batches(counts, per_batch_folder(f"{work_dir}/counts"), f"{work_dir}/checkpoint", "complete").awaitTermination()
    static.unpersist()
    return latest_batch(spark, f"{work_dir}/counts").select(
        "CentroCosto",
        "num_rows",
        "num_mismatches",
        F.col("total_abs_difference").cast("decimal(38,2)").alias("total_abs_difference"),
    )


def daily_extract_kpis_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    state_retention: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per UTC arrival day: rows, distinct loans, rows without balance and balance total.

    Two stateful queries share the landing folder: one keeps the additive
    totals per day, the other the distinct (day, loan) pairs. By default every
    row counts however late it lands, so no watermark drops state; see
    :func:`cuadre.streaming.ledger.arrival_day_loans` for ``state_retention``.
    """
    ledger = ledger_stream(spark, landing_dir, max_files_per_trigger)
    run_batches(arrival_day_totals(ledger), per_batch_folder(f"{work_dir}/totals"), f"{work_dir}/checkpoint-totals", "complete").awaitTermination()
    ledger = ledger_stream(spark, landing_dir, max_files_per_trigger)
    loans = arrival_day_loans(ledger, state_retention)
    run_batches(loans, per_batch_folder(f"{work_dir}/loans"), f"{work_dir}/checkpoint-loans", "complete").awaitTermination()
    return daily_extract_kpis(latest_batch(spark, f"{work_dir}/totals"), latest_batch(spark, f"{work_dir}/loans"))


def late_ledger_alerts_stream(
    spark: SparkSession, landing_dir: str, work_dir: str, allowed_lag_days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts for ledger rows landing more than ``allowed_lag_days`` after their accounting date."""
    alerts = late_ledger_alerts(ledger_stream(spark, landing_dir, max_files_per_trigger), allowed_lag_days)
    run_to_files(alerts, f"{work_dir}/alerts", f"{work_dir}/checkpoint").awaitTermination()
    return _files(spark, f"{work_dir}/alerts")


def dedupe_ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    allowed_delay: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each distinct landed ledger row once, in a file sink."""
    unique = dedupe_ledger(ledger_stream(spark, landing_dir, max_files_per_trigger), allowed_delay)
    run_to_files(unique, f"{work_dir}/unique", f"{work_dir}/checkpoint").awaitTermination()
    return _files(spark, f"{work_dir}/unique")


def quarantine_ledger_stream(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate landed ledger rows; clean rows and quarantined rows go to separate sinks."""

    def route(batch: DataFrame, batch_id: int) -> None:
        clean, bad = split_valid(batch, "ledger_balances", ledger_rules())
        clean.write.mode("overwrite").parquet(f"{work_dir}/clean/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch_id={batch_id}")

    run_batches(ledger_stream(spark, landing_dir, max_files_per_trigger), route, f"{work_dir}/checkpoint").awaitTermination()
    return _files(spark, f"{work_dir}/quarantine").select(*QUARANTINE_COLUMNS)


def windowed_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    window: str = "1 day",
    allowed_delay: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows per accounting day in arrival windows closed by the watermark; final windows only."""
    counts = windowed_accounting_counts(ledger_stream(spark, landing_dir, max_files_per_trigger), window, allowed_delay)
    run_to_files(counts, f"{work_dir}/windows", f"{work_dir}/checkpoint").awaitTermination()
    return _files(spark, f"{work_dir}/windows")
