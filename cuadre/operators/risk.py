"""Risk columns on enriched rows: PD bucket, mismatch score and anomaly flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.config import DEFAULT_QUANTILE
from cuadre.functions.columns import col, flag, nan_to_null, pd_bucket, risk_mismatch_score
from cuadre.operators.quantiles import exact_quantile_value
from cuadre.session import materialize


def normalize_nan(df: DataFrame, columns: Sequence[str] = ("PD", "LGD")) -> DataFrame:
    """Replace NaN by null in the given double columns."""
    return df.withColumns({c: nan_to_null(col(c)) for c in columns})


def add_pd_bucket(df: DataFrame, pd_column: str = "PD", name: str = "PD_bucket") -> DataFrame:
    """Add the PD bucket label (null or NaN PD in the lowest bucket)."""
    return df.withColumn(name, pd_bucket(col(pd_column)))


def add_risk_score(
    df: DataFrame,
    pd_column: str = "PD",
    lgd_column: str = "LGD",
    amount_column: str = "abs_difference",
    name: str = "Risk_Mismatch_Score",
) -> DataFrame:
    """Add PD * LGD * absolute difference, each missing factor read as 0."""
    return df.withColumn(
        name, risk_mismatch_score(col(pd_column), col(lgd_column), col(amount_column))
    )


def anomaly_threshold(
    df: DataFrame, value: str = "abs_difference", quantile: float = DEFAULT_QUANTILE, materialize_input: bool = True
) -> tuple[float | None, int]:
    """Exact quantile of ``value`` over all rows and the number of values."""
    return exact_quantile_value(df, value, quantile, materialize_input=materialize_input)


def flag_above(df: DataFrame, value: str, threshold: float | None, name: str = "anomaly") -> DataFrame:
    """Add a never-null flag: ``value`` as a double strictly above ``threshold``."""
    if threshold is None:
        return df.withColumn(name, F.lit(False))
    return df.withColumn(name, flag(col(value).cast("double") > F.lit(float(threshold))))


def add_anomaly(
    df: DataFrame,
    value: str = "abs_difference",
    quantile: float = DEFAULT_QUANTILE,
    name: str = "anomaly",
    materialize_input: bool = True,
) -> DataFrame:
    """Flag rows whose ``value`` lies strictly above its exact ``quantile``.

    Equal values are not anomalies; with no values every flag is false. The
    rows are read twice (threshold, then flags), so they are first written to
    the shared folder, unless ``materialize_input`` is false because ``df`` is
    already a scan of written rows.
    """
    rows = materialize(df, "anomaly-rows") if materialize_input else df
    threshold, _ = anomaly_threshold(rows, value, quantile, materialize_input=False)
    return flag_above(rows, value, threshold, name)
