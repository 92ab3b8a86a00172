"""Portfolio defaults: column names, tolerance, quantile and PD buckets."""

from __future__ import annotations

from decimal import Decimal

# Absolute difference (euros) above which an origination/ledger pair is a mismatch.
DEFAULT_TOLERANCE = Decimal("1000.00")

# Quantile of the absolute difference above which a row is an anomaly.
DEFAULT_QUANTILE = 0.99

# PD bucket edges and labels: right-closed bins [0, 0.01], (0.01, 0.03], (0.03, 0.07],
# (0.07, 1.0]; the lowest bin includes 0, values outside [0, 1] get no bucket.
PD_BUCKET_EDGES = (0.0, 0.01, 0.03, 0.07, 1.0)
PD_BUCKET_LABELS = ("[0-1%]", "(1-3%]", "(3-7%]", "(>7%)")

# Feed table names as they land in a data folder.
ORIGINATIONS = "loan_originations"
LEDGER = "ledger_balances"
RISK = "risk_parameters"
LEDGER_HISTORY = "ledger_history"

# Join keys of the reconciliation and of the risk enrichment.
MATCH_KEYS = ("LoanID", "ClienteID")
RISK_KEY = "LoanID"

# Column names of the amounts on each side of the reconciliation.
APPROVED = "ImporteAprobado"
BALANCE = "SaldoContable"

# Suffixes for non-key columns present in both origination and ledger feeds,
# and for risk-feed columns that collide with reconciled columns.
MATCH_SUFFIXES = ("_orig", "_cont")
RISK_SUFFIX = "_risk"

# Columns of the detailed reconciliation report, in report order.
DETAIL_COLUMNS = (
    "LoanID",
    "ClienteID",
    "FechaDesembolso",
    "ImporteAprobado",
    "Fecha",
    "SaldoContable",
    "difference",
    "abs_difference",
    "mismatch",
    "anomaly",
    "Risk_Mismatch_Score",
    "RiesgoAsignado",
    "PD",
    "LGD",
    "EAD",
    "Provision",
    "CentroCosto",
    "PD_bucket",
    "_merge",
)

# Key groups with at least this many rows on one side of the reconciliation are
# matched apart (salted) so that no single task receives them.
HOT_KEY_ROWS = 1_000_000

# Money sums are reported with this type so that no total overflows.
MONEY_SUM_TYPE = "decimal(38,2)"
