"""Command line: the daily portfolio run and the per-date snapshot.

    python -m cuadre run --data /feeds --output /reports/2026-12-31
    python -m cuadre snapshot --data /feeds --date 2026-12-31 --table /tables/reconciliation_snapshots

Both take the Spark settings of the launching environment (for example
``spark-submit --conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from decimal import Decimal

from cuadre.config import DEFAULT_QUANTILE, DEFAULT_TOLERANCE
from cuadre.session import build_session, fresh_work_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cuadre", description="Credit-portfolio reconciliation on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="reconcile the feeds and write every report")
    run.add_argument("--data", required=True, help="folder holding the three feeds")
    run.add_argument("--output", required=True, help="folder the reports are written to (replaced)")
    snap = sub.add_parser("snapshot", help="write one run date's reconciliation into its partition")
    snap.add_argument("--data", required=True, help="folder holding the three feeds")
    snap.add_argument("--date", required=True, type=dt.date.fromisoformat, help="run date, YYYY-MM-DD")
    snap.add_argument("--table", required=True, help="folder of the partitioned snapshot table")
    run.add_argument("--ordered", action="store_true", help="sort the detail report by loan and customer")
    for p in (run, snap):
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="how the feeds are stored")
        p.add_argument("--tolerance", type=Decimal, default=DEFAULT_TOLERANCE)
        p.add_argument("--quantile", type=float, default=DEFAULT_QUANTILE)
    args = parser.parse_args(argv)

    from cuadre.operators.reports import detail_report
    from cuadre.plans import portfolio
    from cuadre.sources.feeds import read_feeds

    spark = build_session()
    originations, ledger, risk = read_feeds(spark, args.data, args.format)
    if args.command == "run":
        result = portfolio.run_portfolio(
            originations, ledger, risk, fresh_work_dir(spark, "cli-run"), args.tolerance, args.quantile
        )
        if args.ordered:
            result.reports["reconciliation_report"] = detail_report(result.rows, ordered=True)
        counts = portfolio.write_reports(result, args.output)
        print(json.dumps({"output": args.output, "rows": counts}))
    else:
        portfolio.snapshot_date(
            originations, ledger, risk, args.date, args.table, fresh_work_dir(spark, "cli-snapshot"),
            args.tolerance, args.quantile,
        )
        print(json.dumps({"table": args.table, "run_date": args.date.isoformat()}))


if __name__ == "__main__":
    main()
