"""Customer entities: customer numbers the two systems use for the same loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import col, money_sum
from cuadre.operators.graph import connected_components
from cuadre.operators.ranking import with_global_rank
from cuadre.session import materialize
from cuadre.sources.feeds import read_feeds


def customer_links(originations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Edges between customer numbers carried by the same loan, in either feed.

    Each customer of a loan is linked to the loan's smallest customer number
    (a star per loan), which connects the same customers as linking every pair
    while emitting one edge per (loan, customer) instead of all pairs.
    """
    pairs = (
        originations.select("LoanID", "ClienteID")
        .unionByName(ledger.select("LoanID", "ClienteID"))
        .where(col("LoanID").isNotNull() & col("ClienteID").isNotNull())
        .distinct()
    )
    smallest = pairs.groupBy("LoanID").agg(F.min("ClienteID").alias("dst"))
    return (
        pairs.join(smallest, "LoanID")
        .where(F.col("ClienteID") != F.col("dst"))
        .select(F.col("ClienteID").alias("src"), "dst")
    )


def customer_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linked customer number with its entity (smallest member) and entity size."""
    originations, ledger, _ = read_feeds(spark, data_dir)
    components = connected_components(customer_links(originations, ledger))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("ClienteID"), F.col("component").alias("entity_id"), "entity_size"
    )


def customer_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of connected customers by ledger balance, largest first, with their share of the portfolio.

    Re-sent copies of a ledger row count once. Balances are summed per customer and
    loan before customers are mapped to groups, so the customer that holds a large
    part of the portfolio is small by then.
    """
    originations, ledger, _ = read_feeds(spark, data_dir)
    rows = ledger.dropna(subset=["ClienteID", "SaldoContable"]).distinct()
    accounts = rows.groupBy("ClienteID", "LoanID").agg(money_sum(F.col("SaldoContable")).alias("balance"))
    components = connected_components(customer_links(originations, ledger)).select(F.col("node").alias("ClienteID"), "component")
    grouped = accounts.join(components, "ClienteID", "left").withColumn("group_id", F.coalesce("component", "ClienteID"))
    groups = grouped.groupBy("group_id").agg(
        F.count_distinct("ClienteID").alias("num_customers"), F.count_distinct("LoanID").alias("num_loans"), money_sum(F.col("balance")).alias("exposure")
    )
    groups = materialize(groups, "customer-groups")
    total = groups.agg(F.sum("exposure")).first()[0]
    share = F.col("exposure").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    ranked = with_global_rank(groups, [F.desc("exposure"), F.asc("group_id")])
    return ranked.select("rank", "group_id", "num_customers", "num_loans", "exposure", share.alias("share"))


CUSTOMER_GROUP_EXPOSURE_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT LoanID, ClienteID FROM (SELECT LoanID, ClienteID FROM loan_originations UNION ALL SELECT LoanID, ClienteID FROM ledger_balances)
  WHERE LoanID IS NOT NULL AND ClienteID IS NOT NULL),
edges AS (
  SELECT DISTINCT a.ClienteID AS a, b.ClienteID AS b FROM pairs a JOIN pairs b USING (LoanID) WHERE a.ClienteID <> b.ClienteID),
reach AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
groups AS (SELECT a AS ClienteID, LEAST(a, MIN(b)) AS group_id FROM reach GROUP BY a),
rows AS (SELECT DISTINCT * FROM ledger_balances WHERE ClienteID IS NOT NULL AND SaldoContable IS NOT NULL),
sums AS (
  SELECT COALESCE(group_id, ClienteID) AS group_id, COUNT(DISTINCT ClienteID) AS num_customers, COUNT(DISTINCT LoanID) AS num_loans,
         CAST(SUM(SaldoContable) AS DECIMAL(38,2)) AS exposure
  FROM rows LEFT JOIN groups USING (ClienteID) GROUP BY 1)
SELECT ROW_NUMBER() OVER (ORDER BY exposure DESC, group_id) AS rank, *, CAST(exposure AS DOUBLE) / NULLIF(CAST(SUM(exposure) OVER () AS DOUBLE), 0) AS share
FROM sums
"""
