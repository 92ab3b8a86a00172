"""Small hand-made feeds for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.schemas import LEDGER_SCHEMA, ORIGINATIONS_SCHEMA, RISK_SCHEMA

D = Decimal
T0 = dt.datetime(2024, 3, 1, 6, 0)


def edge_feeds(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Eleven reconciled rows that exercise null keys, fan-out, boundaries and one-sided loans."""
    originations = spark.createDataFrame(
        [
            (1, 10, dt.date(2024, 1, 1), D("10000.00"), "A", T0),
            (2, 20, dt.date(2024, 1, 2), D("1024.13"), "A", T0),
            (3, 30, dt.date(2024, 1, 3), D("10000.00"), "B", T0),
            (4, 40, dt.date(2024, 1, 4), D("500.00"), "B", T0),
            (6, 60, dt.date(2024, 1, 6), D("2000.00"), "C", T0),
            (7, 70, dt.date(2024, 1, 7), D("3000.00"), "D", T0),
            (None, 80, dt.date(2024, 1, 8), D("-200.00"), "D", T0),
            (9, 90, dt.date(2024, 1, 9), None, "A", T0),
        ],
        ORIGINATIONS_SCHEMA,
    )
    ledger = spark.createDataFrame(
        [
            (1, 10, dt.date(2024, 2, 1), D("10000.00"), "Norte", T0),
            (2, 20, dt.date(2024, 2, 1), D("24.13"), "Norte", T0),
            (3, 30, dt.date(2024, 2, 1), D("11000.01"), "León", T0),
            (5, 50, dt.date(2024, 2, 1), D("7000.00"), "León", T0),
            (6, 61, dt.date(2024, 2, 1), D("2000.00"), "Norte", T0),
            (7, 70, dt.date(2024, 2, 1), D("3000.00"), "Sur", T0),
            (7, 70, dt.date(2024, 2, 2), D("-100.00"), "Sur", T0),
            (None, 80, dt.date(2024, 2, 1), D("-200.00"), "Sur", T0),
            (9, 90, dt.date(2024, 2, 1), D("300.00"), "Norte", T0),
        ],
        LEDGER_SCHEMA,
    )
    risk = spark.createDataFrame(
        [
            (1, 0.0, 0.5, D("100.00"), D("0.00"), T0),
            (2, 0.01, 0.5, D("100.00"), D("1.00"), T0),
            (3, 0.03, 0.5, D("100.00"), D("1.00"), T0),
            (4, 0.07, 0.5, D("100.00"), D("1.00"), T0),
            (6, 0.2, 0.5, D("100.00"), D("1.00"), T0),
            (7, 1.5, 0.5, D("100.00"), D("-1.00"), T0),
            (9, None, 0.5, D("100.00"), D("1.00"), T0),
            (99, 0.5, 0.5, D("100.00"), D("1.00"), T0),
        ],
        RISK_SCHEMA,
    )
    return originations, ledger, risk


def empty_feeds(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame([], ORIGINATIONS_SCHEMA),
        spark.createDataFrame([], LEDGER_SCHEMA),
        spark.createDataFrame([], RISK_SCHEMA),
    )
