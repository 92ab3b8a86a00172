"""Structured Streaming jobs over the ledger landing folder.

Ledger extracts land as Parquet files in a landing folder. Each job reads that
folder as a stream (``maxFilesPerTrigger`` bounds a micro-batch), keeps its
progress, and its state where it has any, in a checkpoint folder, and writes to
a sink whose commits are tied to the checkpoint:

- file sinks (append) are exactly-once through the sink's own commit log;
- ``foreachBatch`` sinks write each micro-batch into a folder named after its
  batch id with overwrite, so a batch replayed after a failure replaces its
  own output instead of adding to it.

Checkpoint and sink folders must be on storage shared by the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.config import DEFAULT_TOLERANCE
from cuadre.functions.columns import col, money_sum, money_sum_or_zero, utc_date, utc_day_start
from cuadre.operators.history import late_rows
from cuadre.operators.reconcile import reconcile_stream
from cuadre.sources.schemas import LEDGER_SCHEMA


def ledger_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger landing folder as a stream with the declared schema.

    A micro-batch takes all files that have landed, unless ``max_files_per_trigger`` bounds it.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def reconcile_ledger_stream(
    ledger: DataFrame, originations: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Each streamed ledger row matched with the static originations.

    A stream-static right outer join: every ledger row pairs with all
    origination rows of equal (LoanID, ClienteID), null equal to null, or stays
    alone as 'right_only'. The columns equal the batch reconciliation's.
    Returns the stream and the persisted static side, to unpersist once the
    query has stopped.
    """
    return reconcile_stream(originations, ledger, tolerance=tolerance)


def run_to_files(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet sink; with ``available_now`` run until the input is consumed."""
    writer = df.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.outputMode("append").start()


def run_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run a stream until its input is consumed, handing each micro-batch to ``handle``."""
    return (
        df.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def per_batch_folder(root: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer: each batch replaces ``<root>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows written by the most recent micro-batch of :func:`per_batch_folder`."""
    written = spark.read.parquet(root)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).drop("batch_id")


def mismatch_counts_by_center(reconciled: DataFrame) -> DataFrame:
    """Running per-centre counts of streamed reconciled rows (state kept in the checkpoint)."""
    return reconciled.groupBy("CentroCosto").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(col("mismatch")).alias("num_mismatches"),
        money_sum(col("abs_difference")).alias("total_abs_difference"),
    )


def arrival_day_totals(ledger: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows without balance and balance total (stateful)."""
    day = utc_date(col("extracted_at"))
    return ledger.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(col("SaldoContable").isNull()).alias("num_null_balance"),
        money_sum_or_zero(col("SaldoContable")).alias("total_balance"),
    )


def arrival_day_loans(ledger: DataFrame, state_retention: str | None = None) -> DataFrame:
    """Per UTC arrival day: distinct non-null loans, by de-duplicating (day, loan) in state.

    By default every (day, loan) pair stays in the state, so rows count however
    late they land and the state grows with the stream. With
    ``state_retention`` (for example ``"3 days"``) pairs are forgotten once the
    newest arrival is that far ahead, which bounds the state; rows landing more
    than ``state_retention`` behind the newest arrival are then not counted.
    """
    day = utc_date(col("extracted_at"))
    loans = ledger.where(col("LoanID").isNotNull()).select(col("extracted_at"), day.alias("day"), col("LoanID"))
    if state_retention:
        unique = loans.withWatermark("extracted_at", state_retention).dropDuplicatesWithinWatermark(["day", "LoanID"])
    else:
        unique = loans.dropDuplicates(["day", "LoanID"])
    return unique.groupBy("day").agg(F.count(F.lit(1)).alias("num_loans"))


def daily_extract_kpis(totals: DataFrame, loans: DataFrame) -> DataFrame:
    """Join the two per-day states into one row per arrival-day window."""
    joined = totals.join(loans, "day", "left")
    return joined.select(
        utc_day_start(F.col("day")).alias("window_start"),
        utc_day_start(F.date_add(F.col("day"), 1)).alias("window_end"),
        "num_rows",
        F.coalesce(F.col("num_loans"), F.lit(0)).cast("long").alias("num_loans"),
        "num_null_balance",
        "total_balance",
    )


def late_ledger_alerts(ledger: DataFrame, allowed_lag_days: int = 30) -> DataFrame:
    """Rows landing more than ``allowed_lag_days`` after their accounting date; stateless."""
    return late_rows(ledger, "Fecha", allowed_lag_days)


def dedupe_ledger(ledger: DataFrame, allowed_delay: str | None = None) -> DataFrame:
    """First occurrence of each distinct ledger row, in whatever order files land.

    Every distinct row stays in the state, which grows with the stream; sessions
    of :func:`cuadre.session.build_session` keep it on disk. ``allowed_delay``
    bounds it by a watermark on ``extracted_at``, at a price: rows that land
    further behind the newest arrival are then lost.
    """
    rows = ledger.withWatermark("extracted_at", allowed_delay) if allowed_delay else ledger
    return rows.dropDuplicates(list(ledger.columns))


def windowed_accounting_counts(ledger: DataFrame, window: str = "1 day", allowed_delay: str = "2 days") -> DataFrame:
    """Ledger rows per accounting day within arrival-time windows closed by a watermark.

    A window of ``extracted_at`` is emitted once the watermark (newest arrival
    minus ``allowed_delay``) passes its end; rows arriving behind the watermark
    are dropped as too late.
    """
    windowed = ledger.withWatermark("extracted_at", allowed_delay).groupBy(
        F.window(col("extracted_at"), window).alias("w"), col("Fecha")
    )
    return windowed.agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("Fecha").alias("accounting_date"),
        "num_rows",
    )

