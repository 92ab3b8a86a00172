"""The command line writes every report and one snapshot partition."""

from __future__ import annotations

import json

from cuadre.__main__ import main
from cuadre.plans.portfolio import REPORTS, read_snapshots


def test_run_and_snapshot(spark, odd_dir, scratch, capsys):
    main(["run", "--data", odd_dir, "--output", f"{scratch}/reports"])
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert list(printed["rows"]) == list(REPORTS)
    main(["snapshot", "--data", odd_dir, "--date", "2026-12-31", "--table", f"{scratch}/snap"])
    snap = read_snapshots(spark, f"{scratch}/snap")
    assert snap.select("run_date").distinct().count() == 1
    assert snap.count() > 0
