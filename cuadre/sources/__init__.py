"""Feed schemas, readers and report sinks."""

from cuadre.sources.feeds import (
    NULL_TOKENS,
    check_columns,
    conform,
    feed_path,
    read_feed,
    read_feed_csv,
    read_feeds,
)
from cuadre.sources.schemas import (
    FEED_SCHEMAS,
    LEDGER_SCHEMA,
    ORIGINATIONS_SCHEMA,
    RISK_SCHEMA,
)
from cuadre.sources.sinks import (
    publish_table,
    read_csv_report,
    read_json_record,
    write_csv,
    write_json_record,
)

__all__ = [
    "FEED_SCHEMAS",
    "LEDGER_SCHEMA",
    "NULL_TOKENS",
    "ORIGINATIONS_SCHEMA",
    "RISK_SCHEMA",
    "check_columns",
    "conform",
    "feed_path",
    "publish_table",
    "read_csv_report",
    "read_feed",
    "read_feed_csv",
    "read_feeds",
    "read_json_record",
    "write_csv",
    "write_json_record",
]
