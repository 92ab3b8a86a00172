"""Text clean-up helpers for codes typed by hand in the source systems."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Leading or trailing white space, Unicode-aware.
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode blank)."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def canonical_code(c: Column) -> Column:
    """Trimmed, upper-cased code (no Unicode normalization)."""
    return F.upper(strip_blanks(c))


def _canonical_name(value: str | None) -> str | None:
    if value is None:
        return None
    out = unicodedata.normalize("NFC", value).strip().upper()
    return out or None


@pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """NFC form, stripped and upper-cased; empty results become null.

    Composed and decomposed accents, case and surrounding blanks no longer
    distinguish names. Meant for few distinct values (apply it after an
    aggregation), as it runs in Python.
    """
    return names.map(_canonical_name)
