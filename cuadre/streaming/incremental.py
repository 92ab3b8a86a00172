"""Keep the reconciled table current while both feeds arrive.

A new row can change only rows of its own loan and customer: what stood alone
gives way to pairs, and pairs multiply. So each batch reconciles the keys it
names, over all rows received for them so far, and writes the result as a part
of its own. Reading takes every key from the newest part that has it. Other keys are neither
read back nor written again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.config import DEFAULT_TOLERANCE, HOT_KEY_ROWS, LEDGER, MATCH_KEYS, ORIGINATIONS
from cuadre.operators.reconcile import COMPARISON, add_mismatch, reconcile
from cuadre.session import materialize
from cuadre.sources.schemas import FEED_SCHEMAS


def _same_key(a: DataFrame, b: DataFrame) -> Column:
    first, second = (a[k].eqNullSafe(b[f"__{k}"]) for k in MATCH_KEYS)
    return first & second


class ReconciledTable:
    """The reconciled table under one folder, updated batch by batch.

    Every batch writes its own subfolders, named by its number, and lists its keys
    last; a part counts once its keys are there. Running a batch again replaces what
    it wrote, so neither that nor a stop in between changes the table. One job
    writes a table at a time, with rising batch numbers. What follows from the two
    amounts is not stored but computed on reading.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance: Decimal = DEFAULT_TOLERANCE, hot_key_rows: int | None = HOT_KEY_ROWS) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.tolerance, self.hot_key_rows = tolerance, hot_key_rows

    def _write(self, rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path}/{part}")

    def _received(self, feed: str, arrived: DataFrame, batch: int) -> DataFrame:
        """Store a feed's new rows and return all received up to this batch."""
        folder = f"{self.path}/received-{feed}"
        self._write(arrived, f"received-{feed}/batch={batch}")
        return self.spark.read.schema(T.StructType([*FEED_SCHEMAS[feed], T.StructField("batch", T.LongType())])).parquet(folder).where(F.col("batch") <= batch).drop("batch")

    def update(self, originations: DataFrame, ledger: DataFrame, batch: int) -> None:
        """Take in the new rows of both feeds; either may be empty."""
        keys = originations.select(*MATCH_KEYS).unionByName(ledger.select(*MATCH_KEYS)).distinct()
        keys = materialize(keys.select([F.col(k).alias(f"__{k}") for k in MATCH_KEYS]), "touched-keys")
        left, right = (
            rows.join(keys, _same_key(rows, keys), "left_semi")
            for rows in (self._received(ORIGINATIONS, originations, batch), self._received(LEDGER, ledger, batch))
        )
        rows = reconcile(left, right, tolerance=self.tolerance, hot_key_rows=self.hot_key_rows).drop(*COMPARISON)
        self._write(rows, f"parts/batch={batch}")
        self._write(keys, f"keys/batch={batch}")

    def read(self) -> DataFrame | None:
        """The reconciled rows as of the last batch; None before the first."""
        try:
            keys = self.spark.read.parquet(f"{self.path}/keys")
        except AnalysisException:
            return None
        last = keys.agg(F.max("batch")).first()[0]
        newest = keys.groupBy(*[f"__{k}" for k in MATCH_KEYS]).agg(F.max("batch").alias("__newest"))
        parts = self.spark.read.parquet(f"{self.path}/parts")
        # nothing replaces the last batch's rows, so they need no look at the keys
        older = parts.where(F.col("batch") < last)
        current = older.join(newest, _same_key(older, newest) & (older["batch"] == newest["__newest"]))
        current = current.select([older[c] for c in parts.columns]).unionByName(parts.where(F.col("batch") == last))
        compared = add_mismatch(current.drop("batch"), tolerance=self.tolerance)
        return compared.select(*[c for c in compared.columns if c != "_merge"], "_merge")


def incremental_reconciliation(
    spark: SparkSession,
    originations_dir: str,
    ledger_dir: str,
    work_dir: str,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in everything that has landed in both folders since the last run, then return the table.

    The two feeds form one stream, so a batch may hold rows of either or both.
    """
    table = ReconciledTable(spark, f"{work_dir}/table", tolerance)

    def landed(feed: str, folder: str) -> DataFrame:
        reader = spark.readStream.schema(FEED_SCHEMAS[feed])
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader
        return reader.parquet(folder).select(F.struct("*").alias(feed))

    def take(rows: DataFrame, batch: int) -> None:
        rows.persist()
        table.update(*[rows.where(F.col(feed).isNotNull()).select(f"{feed}.*") for feed in (ORIGINATIONS, LEDGER)], batch)
        rows.unpersist()

    both = landed(ORIGINATIONS, originations_dir).unionByName(landed(LEDGER, ledger_dir), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(take).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read()
