"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python in the row path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.config import MONEY_SUM_TYPE, PD_BUCKET_EDGES, PD_BUCKET_LABELS

MICROS_PER_DAY = 86_400_000_000


def col(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def flag(condition: Column) -> Column:
    """A two-valued flag: a null condition counts as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(flags: Sequence[Column]) -> Column:
    """Row-wise OR of never-null flags."""
    return reduce(lambda a, b: a | b, flags)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def money_sum(c: Column) -> Column:
    """Exact decimal sum, typed wide enough for any portfolio total."""
    return F.sum(c).cast(MONEY_SUM_TYPE)


def money_sum_or_zero(c: Column) -> Column:
    """Exact decimal sum that is 0 rather than null over no values."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY_SUM_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )


def decimal_lit(value: Decimal | float | int, scale: int = 2) -> Column:
    """An exact decimal literal, so amount comparisons never go through doubles."""
    d = Decimal(str(value))
    digits = max(len(d.as_tuple().digits), scale + 1)
    return F.lit(d).cast(T.DecimalType(min(38, digits + scale), scale))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: Column) -> Column:
    """The instant 00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def before_utc_midnight(ts: Column, day: dt.date) -> Column:
    """True when ``ts`` lies before 00:00 UTC of ``day``; a plain comparison, so file scans can skip by it."""
    return ts < F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def pd_bucket(pd_col: Column) -> Column:
    """PD bucket label; null or NaN PD reads as 0, values outside [0, 1] get null.

    Bins are right-closed and the lowest bin includes 0, so a PD exactly on an
    edge belongs to the lower bucket.
    """
    p = F.when(pd_col.isNull() | F.isnan(pd_col), F.lit(0.0)).otherwise(pd_col)
    low = PD_BUCKET_EDGES[0]
    expr = F.when((p >= F.lit(low)) & (p <= F.lit(PD_BUCKET_EDGES[1])), F.lit(PD_BUCKET_LABELS[0]))
    for lower, upper, label in zip(PD_BUCKET_EDGES[1:-1], PD_BUCKET_EDGES[2:], PD_BUCKET_LABELS[1:]):
        expr = expr.when((p > F.lit(lower)) & (p <= F.lit(upper)), F.lit(label))
    return expr


def pd_bucket_order(bucket: Column) -> Column:
    """Sort position of a bucket label: bin order, null last."""
    position = F.array_position(F.array(*[F.lit(b) for b in PD_BUCKET_LABELS]), bucket)
    return F.coalesce(position, F.lit(len(PD_BUCKET_LABELS) + 1))


def zero_if_missing(c: Column) -> Column:
    """Null or NaN read as 0.0, other doubles unchanged."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c.cast("double"))


def risk_mismatch_score(pd_col: Column, lgd_col: Column, abs_difference: Column) -> Column:
    """PD * LGD * absolute difference as a double; missing factors read as 0."""
    return (
        zero_if_missing(pd_col)
        * zero_if_missing(lgd_col)
        * F.coalesce(abs_difference.cast("double"), F.lit(0.0))
    )
