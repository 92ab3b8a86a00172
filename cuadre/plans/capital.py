"""Credit loss of the whole portfolio, as a basis for its capital."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import nan_to_null
from cuadre.operators.credit_loss import loss_quantiles
from cuadre.session import materialize
from cuadre.sources.feeds import read_feeds

CONFIDENCES = (0.95, 0.99, 0.999)


def latest_risk(originations: DataFrame, ledger: DataFrame, risk: DataFrame) -> DataFrame:
    """PD, LGD and EAD of every known loan from its latest risk run; null where there is none."""
    known = originations.select("LoanID").unionByName(ledger.select("LoanID")).where("LoanID is not null").distinct()
    run = F.struct("extracted_at", nan_to_null(F.col("PD")).alias("PD"), nan_to_null(F.col("LGD")).alias("LGD"), "EAD")
    return known.join(risk.groupBy("LoanID").agg(F.max(run).alias("run")), "LoanID", "left").select("LoanID", "run.PD", "run.LGD", "run.EAD")


def portfolio_loss_distribution(
    spark: SparkSession, data_dir: str, correlation: float = 0.15, confidences: Sequence[float] = CONFIDENCES
) -> DataFrame:
    """How large the portfolio's credit loss can become when defaults move together, one row per confidence.

    Loans without usable risk figures are counted as excluded.
    """
    usable = F.coalesce(F.col("PD").between(0, 1) & F.col("LGD").between(0, 1) & (F.col("EAD") >= 0), F.lit(False))
    loans = latest_risk(*read_feeds(spark, data_dir)).select(
        usable.alias("usable"), F.col("PD").alias("probability"), (F.col("LGD") * F.col("EAD").cast("double")).alias("loss")
    )
    loans = materialize(loans, "loan-losses")
    expected = F.coalesce(F.sum(F.when(F.col("usable"), F.col("probability") * F.col("loss"))), F.lit(0.0))
    totals = loans.agg(F.count_if("usable").alias("loans"), F.count_if(~F.col("usable")).alias("excluded"), expected.alias("expected")).first()
    quantiles = loss_quantiles(loans.where("usable").drop("usable"), confidences, correlation)
    rows = [(c, totals["loans"], totals["excluded"], totals["expected"], q, q - totals["expected"]) for c, q in zip(confidences, quantiles)]
    return spark.createDataFrame(
        rows, "confidence double, num_loans long, num_excluded long, expected_loss double, loss_quantile double, unexpected_loss double"
    )
