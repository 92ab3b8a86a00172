"""Arrival-time logic: late rows and current-state tables built from arrivals.

Feeds land as extracts stamped with ``extracted_at``. A current-state table
keeps, per key, the row that wins under a total order (latest arrival first,
then tie-breakers). Because "keep the greatest row per key" is associative,
commutative and idempotent, merging arrivals day by day, in bigger batches, or
merging the same batch twice all give the same table; a rerun after a stop
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import MICROS_PER_DAY, col, utc_date
from cuadre.session import materialize


def late_rows(df: DataFrame, date_column: str, allowed_lag_days: int = 30, arrival: str = "extracted_at") -> DataFrame:
    """Rows that arrived strictly more than ``allowed_lag_days`` after 00:00 UTC of their date.

    Adds ``lag_days``: the UTC calendar date of arrival minus the row's date.
    """
    day_start = F.unix_date(col(date_column)).cast("long") * F.lit(MICROS_PER_DAY)
    limit = day_start + F.lit(allowed_lag_days * MICROS_PER_DAY)
    return df.where(col(date_column).isNotNull() & (F.unix_micros(col(arrival)) > limit)).withColumn(
        "lag_days", F.datediff(utc_date(col(arrival)), col(date_column))
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per key (null equal to null): the row greatest by ``order``.

    ``order`` lists columns compared in turn, descending, nulls lowest. The
    winner is found with ``max`` over a struct of the order columns followed by
    the whole row, an aggregation with map-side combine, so a key held by a
    third of all rows is reduced before the shuffle. Exact repeats collapse.
    """
    rows = df
    if drop_null_keys:
        cond: Column = F.lit(True)
        for k in keys:
            cond = cond & col(k).isNotNull()
        rows = df.where(cond)
    payload = list(df.columns)
    ranked = F.struct(
        *[col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        *[col(c).alias(f"__p{i}") for i, c in enumerate(payload)],
    )
    best = rows.groupBy(*[col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col(f"__best.__p{i}").alias(c) for i, c in enumerate(payload)])


class CurrentStateTable:
    """A current-state table kept as the winners of each arrival day, in one folder.

    ``merge`` folds arrivals into the winning rows of their arrival day, each in its
    own partition, so its cost follows the arrivals and not the table, and merging
    rows again changes nothing. ``read`` folds the parts into one row per key.
    ``compact`` folds all parts so far into a base, which counts once its marker is
    written; days merged later, even old ones again, go to a new set of parts and
    are folded with the base on read. Folding the same rows twice changes nothing,
    so no stop or rerun does. One job writes a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        drop_null_keys: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.drop_null_keys = drop_null_keys

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def base_version(self) -> int:
        """Number of the newest complete base; 0 if there is none."""
        markers = self._read(f"{self.path}/bases")
        return 0 if markers is None else markers.agg(F.max("version")).first()[0]

    def _parts(self, version: int) -> DataFrame | None:
        return self._read(f"{self.path}/after-{version}")

    def days(self) -> list[dt.date]:
        """Arrival days merged since the newest base."""
        parts = self._parts(self.base_version())
        return [] if parts is None else sorted(r[0] for r in parts.select("arrival_day").distinct().collect())

    def newest_day(self) -> dt.date | None:
        """The last arrival day that the table holds rows of."""
        days, version = self.days(), self.base_version()
        if days or not version:
            return days[-1] if days else None
        return self._read(f"{self.path}/base-{version}").agg(F.max(utc_date(col("extracted_at")))).first()[0]

    def merge(self, arrivals: DataFrame) -> None:
        """Fold arrivals into the parts of their days, all days in one job.

        A day may be delivered in several pieces: its part keeps the winners of all
        of them. Days that do not change are not written.
        """
        day, version = "arrival_day", self.base_version()
        rows = arrivals.withColumn(day, utc_date(col("extracted_at")))
        if self.drop_null_keys:
            rows = rows.dropna(subset=self.keys)
        winners = latest_per_key(rows, [*self.keys, day], self.order)
        parts = self._parts(version)
        if parts is not None:
            winners = materialize(winners, "arrivals")
            # one row per day, so both lists of days stay small
            present = parts.join(F.broadcast(winners.select(day).distinct()), day, "left_semi").select(*winners.columns)
            winners = materialize(latest_per_key(present.unionByName(winners), [*self.keys, day], self.order), "folded-days")
            changed = winners.exceptAll(present).select(day).distinct()
            winners = materialize(winners.join(F.broadcast(changed), day, "left_semi"), "changed-days")
            if winners.isEmpty():
                return
        (
            winners.hint("rebalance", day)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day)
            .parquet(f"{self.path}/after-{version}")
        )

    def read(self) -> DataFrame | None:
        """One row per key: the winner over the base and all later parts."""
        version = self.base_version()
        parts = self._parts(version)
        base = self._read(f"{self.path}/base-{version}") if version else None
        rows = parts.drop("arrival_day") if parts is not None else None
        if base is not None:
            rows = base if rows is None else base.unionByName(rows)
        return None if rows is None else latest_per_key(rows, self.keys, self.order)

    def compact(self) -> None:
        """Fold everything merged so far into a new base."""
        current, version = self.read(), self.base_version() + 1
        if current is not None:
            current.write.mode("overwrite").parquet(f"{self.path}/base-{version}")
            marker = self.spark.createDataFrame([(version,)], "version int")
            marker.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/bases/n={version}")
