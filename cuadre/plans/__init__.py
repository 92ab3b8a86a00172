"""Named jobs: each reads the three feeds from a data folder and returns one result.

- ``core``: the shared stages (reconciled, enriched, scored, flagged rows) and their SQL.
- ``reconciliation``: the match itself and join-health views.
- ``reports``: buckets, scores, anomalies, quality, KPIs, concentration and chart tables.
- ``analysis``: operations and risk analyses.
- ``portfolio``: the daily run with all reports, KPI export, catalog table, dated snapshots.
- ``validation``: feed validation with a quarantine.
- ``current_state``: current-state tables from daily arrivals.
- ``entities``: customer entities across both systems.
- ``matching``: one verdict per loan, causes of mismatches, proposals for rows without a partner.
- ``trend``: the reconciliation at the end of every past day.
- ``ledger_history``: movements, gaps and wrong bookings in the month-end extracts.
- ``capital``: distribution of the portfolio's credit loss.
- ``models``: learned mismatch propensity and outlier scores.
"""
