"""DataFrame-to-DataFrame operators of the reconciliation.

- ``reconcile``: null-safe outer match of two feeds with amount comparison, hot-key splitting.
- ``risk``: PD bucket, risk score, anomaly flags from exact quantiles.
- ``quantiles``: exact quantiles by histogram rounds; sketch quantiles.
- ``quality``: named quality rules, reports, per-check counts, duplicate keys.
- ``reports``: grouped reports, KPIs, chart tables, detail report.
- ``history``: late rows and versioned current-state tables.
- ``graph``: connected components (large-star / small-star).
- ``credit_loss``: loss quantiles of a portfolio with correlated defaults.
- ``sampling``: reproducible Bernoulli sampling by row identity.
- ``models``: propensity and outlier models with Spark ML.
"""
