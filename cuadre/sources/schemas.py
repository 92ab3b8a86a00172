"""Declared schemas of the three feeds and of the ledger's month-end history.

Column names are the source systems' own. Every column may be null; no key is
unique in any feed.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORIGINATIONS_SCHEMA = T.StructType(
    [
        T.StructField("LoanID", T.LongType()),
        T.StructField("ClienteID", T.LongType()),
        T.StructField("FechaDesembolso", T.DateType()),
        T.StructField("ImporteAprobado", MONEY),
        T.StructField("RiesgoAsignado", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("LoanID", T.LongType()),
        T.StructField("ClienteID", T.LongType()),
        T.StructField("Fecha", T.DateType()),
        T.StructField("SaldoContable", MONEY),
        T.StructField("CentroCosto", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

RISK_SCHEMA = T.StructType(
    [
        T.StructField("LoanID", T.LongType()),
        T.StructField("PD", T.DoubleType()),
        T.StructField("LGD", T.DoubleType()),
        T.StructField("EAD", MONEY),
        T.StructField("Provision", MONEY),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("LoanID", T.LongType()),
        T.StructField("Fecha", T.DateType()),
        T.StructField("SaldoContable", MONEY),
        T.StructField("CentroCosto", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

FEED_SCHEMAS = {
    "loan_originations": ORIGINATIONS_SCHEMA,
    "ledger_balances": LEDGER_SCHEMA,
    "risk_parameters": RISK_SCHEMA,
    "ledger_history": HISTORY_SCHEMA,
}
