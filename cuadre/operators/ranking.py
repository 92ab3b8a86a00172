"""A rank over a whole table without one task that sorts it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.session import materialize

# Row numbers within a task's partition take the low bits of ``monotonically_increasing_id``.
_ROW_BITS = 33


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order``, which should leave no ties.

    Ranges of rows are sorted side by side and written with their row numbers; only
    the number of rows in each range is collected, to give it its offset.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "ranked")
    part = F.shiftright("_at", _ROW_BITS)
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    starts = [0, *accumulate(n for _, n in sizes)]
    offsets = df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "_part long, _offset long")
    row = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, F.col("_offset") + row + 1).drop("_part", "_offset", "_at")
