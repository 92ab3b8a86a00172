"""Data-quality rules as named column expressions.

A rule set is an ordered mapping from flag name to a boolean ``Column``. One
``select`` evaluates all rules on every row; flags are never null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.config import HOT_KEY_ROWS
from cuadre.functions.columns import any_of, col, flag
from cuadre.operators.dealing import parts_by_key


def enriched_rules() -> dict[str, Column]:
    """The seven checks on enriched rows, in report order.

    Amounts are compared after the reconciliation's zero fill, so a missing
    amount raises no flag; PD or LGD outside [0, 1] is not checked here.
    """
    return {
        "missing_PD": col("PD").isNull(),
        "missing_LGD": col("LGD").isNull(),
        "missing_EAD": col("EAD").isNull(),
        "negative_saldo": flag(col("SaldoContable") < 0),
        "negative_importe_aprobado": flag(col("ImporteAprobado") < 0),
        "inconsistent_provision": flag(col("Provision") < 0) | col("Provision").isNull(),
        "missing_centro_costo": col("CentroCosto").isNull(),
    }


# Names of the seven checks, in report order (the keys of ``enriched_rules``).
ENRICHED_CHECKS = (
    "missing_PD",
    "missing_LGD",
    "missing_EAD",
    "negative_saldo",
    "negative_importe_aprobado",
    "inconsistent_provision",
    "missing_centro_costo",
)
ANY_ISSUE = "any_quality_issue"


def quality_flags(df: DataFrame, rules: Mapping[str, Column] | None = None, any_name: str = ANY_ISSUE) -> DataFrame:
    """Add one never-null flag per rule and their OR, keeping all columns."""
    rules = dict(rules or enriched_rules())
    flags = {name: flag(rule) for name, rule in rules.items()}
    out = df.withColumns(flags)
    return out.withColumn(any_name, any_of([col(n) for n in flags]))


def quality_report(
    df: DataFrame, rules: Mapping[str, Column] | None = None, key: str = "LoanID", any_name: str = ANY_ISSUE
) -> DataFrame:
    """One row per input row: the key, every rule flag and their OR."""
    rules = dict(rules or enriched_rules())
    flags = [flag(rule).alias(name) for name, rule in rules.items()]
    return df.select(col(key), *flags).withColumn(
        any_name, any_of([col(n) for n in rules])
    )


def flag_counts(report: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Per check: rows flagged, total rows and fraction, one row per check.

    A single pass aggregates every check; the wide row is then turned into one
    row per check with ``stack``.
    """
    counts = report.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(col(c)).alias(f"__n{i}") for i, c in enumerate(checks)],
    )
    stacked = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(checks))
    long = counts.selectExpr(
        f"stack({len(checks)}, {stacked}) as (check, num_flagged)", "__rows as num_rows"
    )
    return long.select(
        "check",
        F.col("num_flagged").cast("long"),
        F.col("num_rows").cast("long"),
        F.when(F.col("num_rows") == 0, F.lit(0.0))
        .otherwise(F.col("num_flagged") / F.col("num_rows"))
        .alias("fraction"),
    )


def reasons(rules: Mapping[str, Column]) -> Column:
    """Names of the broken rules, sorted ascending, as an array (empty if none)."""
    names = sorted(rules)
    hits = F.array(*[F.when(flag(rules[n]), F.lit(n)) for n in names])
    return F.array_sort(F.filter(hits, lambda x: x.isNotNull()))


def duplicate_keys(
    df: DataFrame, key: str = "LoanID", source: str | None = None, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Non-null keys occurring in more than one row, with row counts.

    ``num_rows`` counts every row; ``num_distinct_rows`` counts distinct whole
    rows among them (null equals null; NaN equals NaN, as Spark groups them).
    Rows are dealt out by key, and only those of repeated keys are compared as a
    whole. Keys with very many rows are pre-aggregated before any shuffle instead.
    ``df`` is read twice, so it should be a scan of written rows.
    """

    def per_key(rows: DataFrame) -> DataFrame:
        whole = rows.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__c"))
        return whole.groupBy(col(key)).agg(
            F.sum("__c").cast("long").alias("num_rows"),
            F.count(F.lit(1)).cast("long").alias("num_distinct_rows"),
        ).where(F.col("num_rows") > 1)

    rows = df.where(col(key).isNotNull())
    parts, crowded = parts_by_key(rows, key, hot_key_rows)
    dealt = (rows if crowded is None else rows.where(~crowded)).repartition(parts, col(key))
    rows_of_key = F.count(F.lit(1)).over(Window.partitionBy(col(key)))
    found = per_key(dealt.withColumn("__rows", rows_of_key).where("__rows > 1").drop("__rows"))
    if crowded is not None:
        found = found.unionByName(per_key(rows.where(crowded)))
    if source is None:
        return found
    return found.select(F.lit(source).alias("source"), "*")
