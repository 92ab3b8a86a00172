"""Current-state tables of the feeds, maintained from daily arrivals.

Each UTC day of ``extracted_at`` is one batch with its own committed part (see
:class:`cuadre.operators.history.CurrentStateTable`). The winner per key is
fixed by a total order, so rerunning a day or resuming after a stop changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.config import LEDGER, ORIGINATIONS
from cuadre.functions.columns import before_utc_midnight
from cuadre.operators.history import CurrentStateTable
from cuadre.session import fresh_work_dir
from cuadre.sources.feeds import feed_path, read_feed
from cuadre.sources.schemas import FEED_SCHEMAS

# Keys and winner order (compared in turn, greatest wins, nulls lowest) per feed.
LEDGER_KEYS = ("LoanID", "ClienteID", "CentroCosto")
LEDGER_ORDER = ("extracted_at", "SaldoContable", "Fecha")
ORIGINATION_KEYS = ("LoanID",)
ORIGINATION_ORDER = ("extracted_at", "ImporteAprobado", "ClienteID")


# A table with more daily parts than this is compacted.
MAX_PARTS = 365


def _current_state(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    keys: Sequence[str],
    order: Sequence[str],
    drop_null_keys: bool,
    table_path: str | None,
) -> DataFrame:
    arrivals = read_feed(spark, feed_path(data_dir, feed), FEED_SCHEMAS[feed])
    table = CurrentStateTable(spark, table_path or fresh_work_dir(spark, f"{feed}-current"), keys, order, drop_null_keys)
    newest = table.newest_day()
    # rows are stamped as they land, so only the last day taken and later ones can hold new rows
    table.merge(arrivals if newest is None else arrivals.where(~before_utc_midnight(F.col("extracted_at"), newest)))
    if len(table.days()) > MAX_PARTS:
        table.compact()
    current = table.read()
    return current.select(*arrivals.columns) if current is not None else arrivals.limit(0)


def ledger_current_state_merge(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Current ledger: one row per (LoanID, ClienteID, CentroCosto), latest arrival winning."""
    return _current_state(spark, data_dir, LEDGER, LEDGER_KEYS, LEDGER_ORDER, False, table_path)


LEDGER_CURRENT_STATE_MERGE_SQL = """
SELECT LoanID, ClienteID, Fecha, SaldoContable, CentroCosto, extracted_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY LoanID, ClienteID, CentroCosto
                               ORDER BY extracted_at DESC, SaldoContable DESC NULLS LAST, Fecha DESC NULLS LAST) AS rn
  FROM ledger_balances)
WHERE rn = 1
"""


def originations_current_state_merge(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Current originations: one row per non-null LoanID, corrected re-sends replacing earlier ones."""
    return _current_state(
        spark, data_dir, ORIGINATIONS, ORIGINATION_KEYS, ORIGINATION_ORDER, True, table_path
    )


ORIGINATIONS_CURRENT_STATE_MERGE_SQL = """
SELECT LoanID, ClienteID, FechaDesembolso, ImporteAprobado, RiesgoAsignado, extracted_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY LoanID
                               ORDER BY extracted_at DESC, ImporteAprobado DESC NULLS LAST, ClienteID DESC NULLS LAST,
                                        FechaDesembolso DESC NULLS LAST, RiesgoAsignado DESC NULLS LAST) AS rn
  FROM loan_originations WHERE LoanID IS NOT NULL)
WHERE rn = 1
"""
