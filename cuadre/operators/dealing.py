"""Deals rows out to tasks by key, so that what one task holds does not grow with the table.

A map-side aggregation over keys that hardly repeat keeps nearly every row of its
input in memory. Here such rows go to their key's task as they are, in parts of
about ``ROWS_PER_TASK`` rows. Keys that hold very many rows would load one task; they
are told apart by counting rows in a fixed number of buckets, which takes little
memory at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.config import HOT_KEY_ROWS
from cuadre.functions.columns import col

ROWS_PER_TASK = 400_000

_BUCKETS = 4096


def key_bucket(keys: Sequence[str]) -> Column:
    """The bucket of a key; all rows of a key are in one."""
    return F.pmod(F.xxhash64(*[col(k) for k in keys]), F.lit(_BUCKETS))


def parts_by_key(df: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS) -> tuple[int, Column | None]:
    """In how many parts to deal out ``df`` by ``key``, and which rows to reduce before.

    The condition holds for the rows of buckets with ``hot_key_rows`` rows or more; it
    is None if there are none.
    """
    sizes = df.groupBy(key_bucket([key]).alias("bucket")).count()
    crowded = F.collect_list(F.when(F.col("count") >= hot_key_rows, F.col("bucket")))
    total, buckets = sizes.agg(F.sum("count"), crowded).first()
    parts = max(1, -(-(total or 0) // ROWS_PER_TASK))
    return parts, key_bucket([key]).isin(buckets) if buckets else None
