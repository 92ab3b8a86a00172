"""CSV extracts bind by header name, null the missing-value tokens and fail on bad values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cuadre.operators.reports import detail_report
from cuadre.sources.feeds import read_feed_csv, read_feeds, scan_csv_files
from cuadre.sources.schemas import LEDGER_SCHEMA, RISK_SCHEMA
from cuadre.sources.sinks import read_csv_report, write_csv


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def _local(scratch: str) -> str:
    return scratch.removeprefix("file:")


def test_columns_bind_by_name_and_tokens_become_null(spark, scratch):
    # Made-up ledger rows; columns in a shuffled order, decomposed accent kept as written.
    folder = _write(
        _local(scratch),
        "ledger.csv",
        "CentroCosto,extracted_at,SaldoContable,Fecha,ClienteID,LoanID\n"
        "Atlántico ,2026-12-02T04:00:00.000001Z,100.50,2026-12-01,7,1\n"
        "N/A,2026-12-03T04:00:00Z,NA,NaN,null,2\n"
        '"",2026-12-03T04:00:00Z,,2026-12-02,8,\n',
    )
    rows = read_feed_csv(spark, folder, LEDGER_SCHEMA).orderBy("extracted_at", F.asc_nulls_last("LoanID")).collect()
    assert rows[0].LoanID == 1 and rows[0].ClienteID == 7 and str(rows[0].SaldoContable) == "100.50"
    assert rows[0].CentroCosto == "Atlántico "
    assert rows[1].CentroCosto is None and rows[1].SaldoContable is None and rows[1].Fecha is None
    assert rows[1].ClienteID is None
    assert rows[2].LoanID is None and rows[2].CentroCosto is None
    assert [f.name for f in read_feed_csv(spark, folder, LEDGER_SCHEMA).schema] == LEDGER_SCHEMA.names


def test_nan_becomes_null_in_doubles(spark, scratch):
    folder = _write(
        _local(scratch),
        "risk.csv",
        "LoanID,PD,LGD,EAD,Provision,extracted_at\n1,NaN,0.1234567890123,10.00,1.00,2026-11-30T23:00:00Z\n",
    )
    row = read_feed_csv(spark, folder, RISK_SCHEMA).first()
    assert row.PD is None and row.LGD == 0.1234567890123


def test_missing_column_fails_before_reading(spark, scratch):
    folder = _write(_local(scratch), "risk.csv", "LoanID,PD,EAD,Provision,extracted_at\n1,0.1,1.00,1.00,2026-01-01T00:00:00Z\n")
    with pytest.raises(ValueError, match="LGD"):
        read_feed_csv(spark, folder, RISK_SCHEMA)


def test_unparsable_value_fails(spark, scratch):
    folder = _write(
        _local(scratch), "risk.csv", "LoanID,PD,LGD,EAD,Provision,extracted_at\nabc,0.1,0.2,1.00,1.00,2026-01-01T00:00:00Z\n"
    )
    with pytest.raises(Exception, match="cannot parse LoanID"):
        read_feed_csv(spark, folder, RISK_SCHEMA).collect()


RISK_HEADER = "LoanID,PD,LGD,EAD,Provision,extracted_at\n"


def test_doubled_quotes_commas_and_line_breaks_in_text(spark, scratch):
    folder = _write(
        _local(scratch),
        "ledger.csv",
        "LoanID,ClienteID,Fecha,SaldoContable,CentroCosto,extracted_at\n"
        '1,7,2026-12-01,1.00,"Centro ""Sur"" alta",2026-12-02T04:00:00Z\n'
        '2,7,2026-12-01,1.00,"a ""b"", c\nd",2026-12-02T04:00:00Z\n',
    )
    rows = read_feed_csv(spark, folder, LEDGER_SCHEMA).orderBy("LoanID").collect()
    assert [r.CentroCosto for r in rows] == ['Centro "Sur" alta', 'a "b", c\nd']


def test_each_file_binds_by_its_own_header(spark, scratch):
    folder = _write(_local(scratch), "a.csv", RISK_HEADER + "1,0.1,0.2,10.00,1.00,2026-01-01T00:00:00Z\n")
    _write(folder, "b.csv", "extracted_at,Provision,EAD,LGD,PD,LoanID\n2026-01-01T00:00:00Z,3.00,30.00,0.4,0.3,2\n")
    rows = read_feed_csv(spark, folder, RISK_SCHEMA).orderBy("LoanID").collect()
    assert [(r.LoanID, r.PD, r.LGD, str(r.EAD), str(r.Provision)) for r in rows] == [(1, 0.1, 0.2, "10.00", "1.00"), (2, 0.3, 0.4, "30.00", "3.00")]


def test_more_decimals_than_the_column_holds_fail(spark, scratch):
    folder = _write(_local(scratch), "risk.csv", RISK_HEADER + "1,0.1,0.2,1.005,1.000,2026-01-01T00:00:00Z\n")
    with pytest.raises(Exception, match="cannot parse EAD"):
        read_feed_csv(spark, folder, RISK_SCHEMA).collect()


def test_written_text_reads_back_equal(spark, scratch):
    rows = [("a", 'say "no", or\nnot'), ("b", ""), ("c", None), ("d", ' "" ')]
    df = spark.createDataFrame(rows, "k string, v string")
    write_csv(df, f"{scratch}/report", single_file=True)
    assert sorted(tuple(r) for r in read_csv_report(spark, f"{scratch}/report", df.schema).collect()) == rows


def test_large_files_are_split_and_quoted_line_breaks_kept(spark, scratch):
    # made-up ledger rows; the second file has other columns first and a line break inside quotes
    plain = "LoanID,ClienteID,Fecha,SaldoContable,CentroCosto,extracted_at\r\n" + "".join(f'{i},7,2026-12-01,{i}.50,"A ""b"", c",2026-12-02T04:00:00Z\r\n' for i in range(4000))
    broken = 'CentroCosto,LoanID,ClienteID,Fecha,SaldoContable,extracted_at\n"North\nwing",9001,7,2026-12-01,1.00,2026-12-02T04:00:00Z\n'
    folder = _write(_local(scratch), "plain.csv", plain)
    _write(folder, "broken.csv", broken)
    assert [(h[0], b) for _, h, b in scan_csv_files(spark, folder)] == [("CentroCosto", True), ("LoanID", False)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        rows = read_feed_csv(spark, folder, LEDGER_SCHEMA)
        assert rows.rdd.getNumPartitions() > 5
        found = {r.LoanID: r.CentroCosto for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {**dict.fromkeys(range(4000), 'A "b", c'), 9001: "North\nwing"}


def test_ordered_report_reads_back_in_order(spark, small_dir, scratch):
    originations, _, _ = read_feeds(spark, small_dir)
    rows = originations.select("LoanID", "ClienteID", "ImporteAprobado")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files even for a small report
    try:
        write_csv(detail_report(rows, ordered=True), scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(spark.read.text(scratch).inputFiles())
    assert len(files) > 1
    found = [tuple(r) for f in files for r in read_csv_report(spark, f, rows.schema).coalesce(1).collect()]
    key = [(r[0] is None, r[0] or 0, r[1] is None, r[1] or 0) for r in found]
    assert len(found) == rows.count() and key == sorted(key)
