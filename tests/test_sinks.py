"""Reports written by a run read back equal to the jobs; reruns replace; snapshots stay per date."""

from __future__ import annotations

import datetime as dt
import glob
import json

from cuadre.operators.reports import concentration
from cuadre.plans import portfolio as run
from cuadre.plans.core import enriched_from, flagged
from cuadre.plans.reports import concentration_by_center, portfolio_kpis, summary_metrics
from cuadre.sources.feeds import read_feeds
from cuadre.sources.sinks import read_csv_report, write_csv
from tests.feeds import edge_feeds
from tests.oracle import rows_of


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_report_bundle_round_trip_and_rerun(spark, odd_dir, scratch):
    out = f"{scratch}/reports"
    first = {r.report: r.num_rows for r in run.report_bundle(spark, odd_dir, output_dir=out).collect()}
    assert set(first) == set(run.REPORTS)
    back = read_csv_report(spark, f"{out}/summary_metrics", summary_metrics(spark, odd_dir).schema)
    assert rows_of(back.collect()) == rows_of(summary_metrics(spark, odd_dir).collect())
    conc = read_csv_report(spark, f"{out}/concentration_by_center", concentration_by_center(spark, odd_dir).schema)
    assert conc.count() == first["concentration_by_center"]
    again = {r.report: r.num_rows for r in run.report_bundle(spark, odd_dir, output_dir=out).collect()}
    assert again == first
    assert spark.read.option("header", True).csv(f"{out}/reconciliation_report").count() == first["reconciliation_report"]


def test_kpi_json_is_one_indented_object(spark, odd_dir, scratch):
    out = f"{scratch}/kpis"
    back = run.export_kpis(spark, odd_dir, output_dir=out).first().asDict()
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{_local(out)}/kpis.json/part-*"))
    record = json.loads(text)
    assert list(record) == list(run.KPI_SCHEMA.names)
    assert text.splitlines()[1].startswith('  "total_loans"')
    assert back == portfolio_kpis(spark, odd_dir).first().asDict()
    assert isinstance(record["total_loans"], int)


def test_money_is_written_in_plain_notation(spark, scratch):
    rows = flagged(enriched_from(*edge_feeds(spark)))
    big = rows.withColumn("abs_difference", rows.abs_difference * 10**9)
    path = f"{scratch}/conc"
    write_csv(concentration(big, "CentroCosto"), path, single_file=True)
    text = open(glob.glob(f"{_local(path)}/part-*")[0], encoding="utf-8").read()
    assert "E" not in text.replace("León", "")


def test_snapshot_rerun_replaces_only_its_date(spark, odd_dir, scratch):
    originations, ledger, risk = read_feeds(spark, odd_dir)
    table = f"{scratch}/snapshots"
    days = [dt.date(2026, 12, 30), dt.date(2027, 1, 8)]
    for day in days:
        run.snapshot_date(originations, ledger, risk, day, table, f"{scratch}/stage")
    before = {d: run.read_snapshots(spark, table).where(f"run_date = '{d}'").count() for d in days}
    run.snapshot_date(originations.limit(0), ledger.limit(0), risk.limit(0), days[0], table, f"{scratch}/stage2")
    after = {d: run.read_snapshots(spark, table).where(f"run_date = '{d}'").count() for d in days}
    assert before[days[0]] > 0 and after[days[0]] == 0
    assert after[days[1]] == before[days[1]]
