"""Column expressions used across the operators."""

from cuadre.functions.columns import (
    any_of,
    before_utc_midnight,
    col,
    decimal_lit,
    flag,
    money_sum,
    money_sum_or_zero,
    nan_to_null,
    pd_bucket,
    pd_bucket_order,
    ratio,
    risk_mismatch_score,
    utc_date,
    utc_day_start,
    zero_if_missing,
)

__all__ = [
    "any_of",
    "before_utc_midnight",
    "col",
    "decimal_lit",
    "flag",
    "money_sum",
    "money_sum_or_zero",
    "nan_to_null",
    "pd_bucket",
    "pd_bucket_order",
    "ratio",
    "risk_mismatch_score",
    "utc_date",
    "utc_day_start",
    "zero_if_missing",
]
