"""Validation of raw feed rows before reconciliation.

Each feed has named rules; a row breaking any rule goes to the quarantine with
the sorted names of the rules it broke, every other row goes unchanged to its
feed's clean table. The same ledger rules serve the streaming validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.config import LEDGER, ORIGINATIONS, RISK
from cuadre.functions.columns import col
from cuadre.operators.quality import reasons
from cuadre.session import fresh_work_dir
from cuadre.sources.feeds import read_feeds


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _outside_unit(c: Column) -> Column:
    return ~F.isnan(c) & ((c < 0) | (c > 1))


def origination_rules() -> dict[str, Column]:
    return {
        "null_loan_id": col("LoanID").isNull(),
        "null_cliente_id": col("ClienteID").isNull(),
        "null_date": col("FechaDesembolso").isNull(),
        "missing_amount": col("ImporteAprobado").isNull(),
        "negative_amount": col("ImporteAprobado") < 0,
        "missing_segment": col("RiesgoAsignado").isNull(),
    }


def ledger_rules() -> dict[str, Column]:
    return {
        "null_loan_id": col("LoanID").isNull(),
        "null_cliente_id": col("ClienteID").isNull(),
        "null_date": col("Fecha").isNull(),
        "missing_amount": col("SaldoContable").isNull(),
        "negative_amount": col("SaldoContable") < 0,
        "missing_cost_center": col("CentroCosto").isNull(),
    }


def risk_rules() -> dict[str, Column]:
    return {
        "missing_pd": _missing(col("PD")),
        "missing_lgd": _missing(col("LGD")),
        "pd_out_of_range": _outside_unit(col("PD")),
        "lgd_out_of_range": _outside_unit(col("LGD")),
        "missing_ead": col("EAD").isNull(),
        "inconsistent_provision": col("Provision").isNull() | (col("Provision") < 0),
    }


FEED_RULES = {ORIGINATIONS: origination_rules, LEDGER: ledger_rules, RISK: risk_rules}

QUARANTINE_COLUMNS = ("source", "LoanID", "extracted_at", "reasons")


def split_valid(df: DataFrame, source: str, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with source, LoanID, extracted_at, reasons)."""
    checked = df.withColumn("__reasons", reasons(rules))
    clean = checked.where(F.size("__reasons") == 0).select(*[col(c) for c in df.columns])
    bad = checked.where(F.size("__reasons") > 0).select(
        F.lit(source).alias("source"), col("LoanID"), col("extracted_at"), F.col("__reasons").alias("reasons")
    )
    return clean, bad


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a clean table per feed and one quarantine table; return the quarantine."""
    target = output_dir or fresh_work_dir(spark, "validation")
    feeds = dict(zip((ORIGINATIONS, LEDGER, RISK), read_feeds(spark, data_dir)))
    quarantined = []
    for name, df in feeds.items():
        clean, bad = split_valid(df, name, FEED_RULES[name]())
        clean.write.mode("overwrite").parquet(f"{target}/clean/{name}")
        quarantined.append(bad)
    union = quarantined[0].unionByName(quarantined[1]).unionByName(quarantined[2])
    union.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine").select(*QUARANTINE_COLUMNS)


def _reasons_sql(checks: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN COALESCE({cond}, FALSE) THEN '{name}' END" for name, cond in sorted(checks.items()))
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_ORIGINATION_CHECKS_SQL = {
    "null_loan_id": "LoanID IS NULL",
    "null_cliente_id": "ClienteID IS NULL",
    "null_date": "FechaDesembolso IS NULL",
    "missing_amount": "ImporteAprobado IS NULL",
    "negative_amount": "ImporteAprobado < 0",
    "missing_segment": "RiesgoAsignado IS NULL",
}
_LEDGER_CHECKS_SQL = {
    "null_loan_id": "LoanID IS NULL",
    "null_cliente_id": "ClienteID IS NULL",
    "null_date": "Fecha IS NULL",
    "missing_amount": "SaldoContable IS NULL",
    "negative_amount": "SaldoContable < 0",
    "missing_cost_center": "CentroCosto IS NULL",
}
_RISK_CHECKS_SQL = {
    "missing_pd": "PD IS NULL OR isnan(PD)",
    "missing_lgd": "LGD IS NULL OR isnan(LGD)",
    "pd_out_of_range": "NOT isnan(PD) AND (PD < 0 OR PD > 1)",
    "lgd_out_of_range": "NOT isnan(LGD) AND (LGD < 0 OR LGD > 1)",
    "missing_ead": "EAD IS NULL",
    "inconsistent_provision": "Provision IS NULL OR Provision < 0",
}


def _quarantine_sql(source: str, checks: dict[str, str]) -> str:
    return f"""SELECT * FROM (SELECT '{source}' AS source, LoanID, extracted_at, {_reasons_sql(checks)} AS reasons
FROM {source}) WHERE len(reasons) > 0"""


LEDGER_QUARANTINE_SQL = _quarantine_sql(LEDGER, _LEDGER_CHECKS_SQL)

QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(
    [
        _quarantine_sql(ORIGINATIONS, _ORIGINATION_CHECKS_SQL),
        LEDGER_QUARANTINE_SQL,
        _quarantine_sql(RISK, _RISK_CHECKS_SQL),
    ]
)
